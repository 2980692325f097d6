"""Recursive BPE against the tokenizer library."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tallyspark.llm import recursive_bpe
from tallyspark.llm.text_batches import tokenizer_path

# Made up to be hard to split into words and tokens.
ODD_TEXTS = [
    None,
    "",
    "   \n\n ",
    "aaaaaaaa aaa",
    "<|endoftext|>it's<|endoftext|> 12 ½",
    "naïve 日本語 😀😀 ΑΣ don't\x1cx\x85y",
    " lead and trail ",
    "a  b 　\n \n b\t c  \r\n  d",
    "word " * 3000,
    "x" * 5001,
    "=-" * 500 + "日本語" * 100 + "".join(chr(97 + i * i * 7 % 26) for i in range(150)),
]


@pytest.fixture(scope="module")
def library():
    tokens = recursive_bpe.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_document_tokens_equal_the_library(spark, scratch, library):
    texts = ODD_TEXTS * 2
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in recursive_bpe.document_tokens(spark, scratch).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_long_words_merge_like_short_ones(library, monkeypatch):
    monkeypatch.setattr(recursive_bpe, "LONG_WORD", 0)
    tokens = recursive_bpe.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    coder = recursive_bpe.RecursiveBpe(tokens, recursive_bpe.merge_table(tokens))
    texts = ["the unbelievable Mississippi", "aaaaaaaaa bbb", "international internationalisation"]
    for text, ids in zip(texts, coder.encode(texts)[0]):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)


def test_known_runs_are_forgotten_and_learned_again(library, monkeypatch):
    monkeypatch.setattr(recursive_bpe, "KNOWN_RUNS", 2)
    tokens = recursive_bpe.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    coder = recursive_bpe.RecursiveBpe(tokens, recursive_bpe.merge_table(tokens))
    for text in ["one two three", "two three four", "five", "one two five"]:
        (ids,), (decoded,) = coder.encode([text])
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text) and decoded == text.encode()


def test_long_runs_are_not_known_for_good(library, monkeypatch):
    monkeypatch.setattr(recursive_bpe, "KNOWN_BYTES", 5_000)
    tokens = recursive_bpe.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    coder = recursive_bpe.RecursiveBpe(tokens, recursive_bpe.merge_table(tokens))
    for text in ["=" * 20_000 + " one", "one two", "two"]:
        assert np.frombuffer(coder.encode([text])[0][0], "<u4").tolist() == library.encode_ordinary(text)
    assert coder.known.nbytes < 5_000


def test_runs_make_up_the_text_and_end_where_tokens_do(library):
    texts = [t or "" for t in ODD_TEXTS]
    for text, runs in zip(texts, recursive_bpe.cut(pa.array(texts)).to_pylist()):
        assert "".join(runs) == text
        assert [i for run in runs for i in library.encode_ordinary(run)] == library.encode_ordinary(text)
    assert recursive_bpe.cut(pa.array(["one two,  three"])).to_pylist() == [["one", " two, ", " three"]]


def test_packed_ids_decode_and_empty_tables_stay_empty(spark, library):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    packed = [np.array(library.encode_ordinary(t), "<u4").tobytes() for t in ("some text, 日本", "")]
    rows = spark.createDataFrame([(0, packed[0]), (1, packed[1]), (2, None)], "i int, ids binary")
    found = {r.i: r.text for r in rows.select("i", recursive_bpe.decode(spark, "ids", path).alias("text")).collect()}
    assert found == {0: "some text, 日本".encode(), 1: b"", 2: None}
    empty = spark.createDataFrame([], "doc_id bigint, text string, coded string")
    assert empty.select(recursive_bpe.encode_and_decode(spark, "text", path)).collect() == []
