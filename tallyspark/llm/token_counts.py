"""Token counts by a two-tier lookup of word lengths, without a shuffle of words.

First tier: a compact table of the frequent words and their numbers of tokens,
broadcast to all executors. Its size is fixed by ``FREQUENT_WORDS``. The words are
found over all texts with mergeable frequency sketches: each task keeps a sketch of
bounded size, and only sketches move between executors.

Second tier: a cache in each Python worker holds the lengths of other words it met;
a word in neither is encoded once and enters the cache. Counts are exact whatever
the tiers hold. NULL texts count as empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text_batches import bounded_slices, concat_arrays, text_or_empty, tokenizer_path
from .token_cache import LONGEST_KEPT, TEXT_BYTES, WordLengths
from .word_tokens import WordTokenizer, shared_tokenizer

SKETCHES = 16
FREQUENT_WORDS = SKETCHES * 2048
TRACKED_WORDS = SKETCHES * 4096


def frequent_words(docs: DataFrame, text: str = "text") -> list[str]:
    """About the ``FREQUENT_WORDS`` most frequent words of all texts."""
    words = docs.select(F.explode(F.split(F.translate(text, "\n", " "), " ")).alias("word"))
    words = words.where((F.col("word") != "") & (F.length("word") <= LONGEST_KEPT))
    top = F.expr(f"approx_top_k(word, {FREQUENT_WORDS // SKETCHES}, {TRACKED_WORDS // SKETCHES})")
    found = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(SKETCHES)).alias("sketch")).agg(top.alias("top"))
    return [row.word for row in found.select(F.explode("top.item").alias("word")).collect()]


_tables: dict[int, WordLengths] = {}


def _table(tokenizer: Broadcast, frequent: Broadcast) -> WordLengths:
    """The broadcast tier with this worker's cache on top of it."""
    key = frequent.value[0]
    if key not in _tables:
        _tables.clear()
        _tables[key] = WordLengths(WordTokenizer(tokenizer.value[1]).ids, frequent.value[1])
    return _tables[key]


def count_tokens(table: WordLengths, texts: pa.Array) -> np.ndarray:
    """Number of tokens of each text."""
    places, offsets = table.look_up(texts)
    return np.diff(np.append(0, np.cumsum(table.lengths[places]))[offsets])


def token_count(docs: DataFrame, tokenizer_file: str, text: str = "text") -> Column:
    """Column with the number of tokens of each whole text of ``docs``."""
    spark = docs.sparkSession
    tokenizer = shared_tokenizer(spark, tokenizer_file)
    words = frequent_words(docs, text)
    lengths = WordTokenizer(tokenizer.value[1]).ids(words)[1].tolist() if words else []
    table = dict(zip(words, lengths))
    frequent = spark.sparkContext.broadcast((hash((tokenizer.value[0], *table.items())), table))

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        lookup = _table(tokenizer, frequent)
        return concat_arrays([pa.array(count_tokens(lookup, part)) for part in bounded_slices(texts, TEXT_BYTES)], pa.int64())

    return counted(text_or_empty(text))


def document_token_counts(
    spark: SparkSession, tables: str, tokenizer_file: str | None = None, limit: int = 2048
) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens.

    Columns: doc_id, n_bytes, n_tokens, over_limit. One row for each row of ``documents``.
    """
    tokenizer_file = tokenizer_file or tokenizer_path("word_bpe_49k.json")
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    counted = docs.select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        token_count(docs, tokenizer_file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
