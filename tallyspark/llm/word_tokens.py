"""Encoding with tokenizers that drop white space, word by word.

Such a tokenizer never joins letters across a space, so the tokens of a text are
the tokens of its space-separated words in order. Words repeat; texts do not.
Only spaces and line feeds cut words here: any other white space stays inside a
word for the tokenizer itself to handle.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import cached_property

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession

from .pair_bpe import byte_letters
from .text_batches import ready_workers

WORD_END = "</w>"


def shared_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """The tokenizer's file, read where the job is submitted, for all executors."""
    ready_workers(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    return spark.sparkContext.broadcast((hash(content), content))


class WordTokenizer:
    """Encodes lists of words with a lower-casing byte-level BPE whose last letters carry a word end.

    ``tiktoken`` merges the pieces of all words in one call. It takes bytes, so a space stands
    for the word end: the joins of a last letter with that space come before all merges of the
    vocabulary. It merges any two neighbours that spell a token, which gives the vocabulary's own
    merges as long as every token is what its own letters merge to. Words with a special token's
    string inside go through the ``tokenizers`` library.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken

        self.tokenizer_json = tokenizer_json
        spec = json.loads(tokenizer_json)
        self.largest_id = max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])])
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.piece = regex.compile(pattern + r"|\n")
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")

        letters = byte_letters()
        byte_of = {letter: b for b, letter in enumerate(letters)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        ordered = [*letters, *(letter + WORD_END for letter in letters), *(a + b for a, b in merges)]
        self.ids_by_rank = np.array([spec["model"]["vocab"][token] for token in ordered], np.int32)
        self.line_end = len(letters) + ord("\n")

        def spelled(token: str) -> bytes:
            return bytes(byte_of[x] for x in token.removesuffix(WORD_END)) + b" " * token.endswith(WORD_END)

        ranks = {spelled(token): rank for rank, token in enumerate(ordered)}
        self.merger = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def library(self):
        """The whole tokenizer, loaded only when a word needs it."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one run, and how many each word has. No word holds a line feed."""
        lines = "\n".join(words) + "\n"
        if self.special.search(lines):
            return self._ids_with_specials(words)
        # Each character goes to lower case on its own; only this one would look at its neighbours.
        lines = unicodedata.normalize("NFC", lines).replace("Σ", "σ").lower()
        ranks = np.array(self.merger.encode_ordinary(" ".join(self.piece.findall(lines)) + " "), np.int32)
        closing = ranks == self.line_end
        return self.ids_by_rank[ranks[~closing]], np.diff(np.flatnonzero(closing), prepend=-1) - 1

    def _ids_with_specials(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        special = np.array([self.special.search(word) is not None for word in words])
        found = [self.library.encode(w, add_special_tokens=False).ids for w, s in zip(words, special) if s]
        ids, some = self.ids([w for w, s in zip(words, special) if not s]) if not special.all() else ([], [])
        lengths = np.zeros(len(words), np.int64)
        lengths[special], lengths[~special] = [len(x) for x in found], some
        out = np.empty(lengths.sum(), np.int32)
        of_special = np.repeat(special, lengths)
        out[of_special], out[~of_special] = [i for x in found for i in x], ids
        return out, lengths
