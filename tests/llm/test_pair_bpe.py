"""The pair index encoder against the tokenizer library, and its memory, on texts made up for the test."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyspark.llm.pair_bpe import PairIndexBpe
from tallyspark.llm.text_batches import tokenizer_path

ODD = ["a", "s", "'s", "'", " ", "  ", "\n", "\t", "\xa0", "　", "\x1c", "\x85", "\x00", "7", "½", "é", "日本", "😀", "!?", "word", " word"]


@pytest.fixture(scope="module")
def coder():
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        return PairIndexBpe(f.read())


def test_tokens_of_odd_texts_equal_the_library(coder):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    rnd = random.Random(5)
    for parts in (ODD, [*ODD, "<|endoftext|>"]):
        texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 25))) for _ in range(3000)]
        ids, offsets = coder.encode(pa.array(texts))
        assert len(offsets) == len(texts) + 1
        for text, own in zip(texts, np.split(ids, offsets[1:-1])):
            assert own.tolist() == library.encode(text, add_special_tokens=False).ids
            assert coder.decode(own.tolist()) == text


def test_many_new_words_take_little_memory(coder):
    rnd = random.Random(6)
    texts = pa.array([" ".join("".join(rnd.choices("abcdehilnorstu", k=8)) for _ in range(1000)) for _ in range(200)])
    tracemalloc.start()
    try:
        coder.encode(texts)
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()
