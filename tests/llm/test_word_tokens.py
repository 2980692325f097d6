"""Word tokens against the tokenizer library, on words made up for the test."""

from __future__ import annotations

import random

import numpy as np

from tallyspark.llm.text_batches import tokenizer_path
from tallyspark.llm.word_tokens import WordTokenizer

ODD = "aAbe!.'’?*#-ÉéΣσςİıßÅ日の०²①́\t\r\x0b\x1c\x85\xa0 　\x00😀👍🏽ǅŉΐ가𐐀sStLlr"


def test_tokens_of_odd_words_equal_the_library():
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = WordTokenizer(f.read())
    rnd = random.Random(4)
    words = ["".join(rnd.choices(rnd.choice([ODD, "!?.", "aehnt"]), k=rnd.randint(0, 20))) for _ in range(5000)]
    for some in (words, [*words, "x<|endoftext|>y", "<|startoftext|>"], ["<|endoftext|>"], [""]):
        ids, lengths = tokenizer.ids(some)
        expected = [tokenizer.library.encode(word, add_special_tokens=False).ids for word in some]
        assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == expected
