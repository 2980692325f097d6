"""Benchmark decontamination: documents that repeat passages of test items.

The normalised word windows of the benchmark form a hash set that every executor
gets. Documents are scanned once, with no shuffle. A document's words outside the
benchmark's vocabulary break it into runs, and only runs as long as a window are
looked up; a match counts after its words were compared.

A benchmark with more than ``BLOCK_WORDS`` words is taken in blocks of that size:
each block scans the documents again and adds to the spans found before, so what is
broadcast stays bounded for a benchmark of any size.

Words are runs of ASCII letters and digits and of all non-ASCII characters, with A-Z
in lower case. A window has ``WINDOW`` words; an item with fewer is one window. NULL and
empty texts have no words. Benchmark rows without an id mark words, but name no item;
repeated rows of an item count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_root
from ..sources.tables import read_table
from .text_batches import bounded_slices, free_names, ready_workers, text_offsets, text_or_empty

WINDOW = 10
# A block takes about 0.7 kB a word where it is built.
BLOCK_WORDS = 400_000
OVERLAP = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
        ("items", pa.list_(pa.int64())),
    ]
)
OVERLAP_DDL = "struct<n_words: bigint, spans: array<struct<first: int, last: int>>, items: array<bigint>>"

# Separators become spaces and A-Z lower case; bytes of non-ASCII characters stay.
NORMALISED = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(NORMALISED).split()


class WindowSet:
    """The distinct windows of some benchmark items, by length, with the items they occur in."""

    def __init__(self, items: list[tuple[int | None, str]], window: int = WINDOW):
        self.word_ids: dict[bytes, int] = {}
        owners: dict[int, dict[tuple[int, ...], set[int]]] = {}
        for item, text in items:
            ids = [self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words_of(text.encode())]
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                found = owners.setdefault(size, {}).setdefault(tuple(ids[i : i + size]), set())
                if item is not None:
                    found.add(item)
        self.tables = {size: self._table(size, found) for size, found in sorted(owners.items())}

    @staticmethod
    def _table(size: int, found: dict[tuple[int, ...], set[int]]):
        windows = np.array(list(found), np.int64).reshape(-1, size)
        for seed in range(100):
            factors = np.random.default_rng(seed).integers(1, 2**62, size, np.int64) * 2 + 1
            keys = (windows * factors).sum(axis=1)
            order = np.argsort(keys)
            if len(np.unique(keys)) == len(keys):
                return windows[order], factors, keys[order], [sorted(x) for x in np.array([*found.values()], object)[order]]
        raise RuntimeError("no hash without collisions found")

    def matches(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[list[int]]]]:
        """For each window length: where windows occur in ``ids``, and the items they belong to."""
        unknown = np.append(0, np.cumsum(ids == 0))
        for size, (windows, factors, keys, items) in self.tables.items():
            if len(ids) < size:
                continue
            at = np.flatnonzero(unknown[size:] == unknown[:-size])
            seen = np.lib.stride_tricks.sliding_window_view(ids, size)
            hashed = np.zeros(len(at), np.int64)
            for k in range(size):
                hashed += ids[at + k] * factors[k]
            where = np.minimum(np.searchsorted(keys, hashed), len(keys) - 1)
            same = np.flatnonzero(keys[where] == hashed)
            same = same[(seen[at[same]] == windows[where[same]]).all(axis=1)]
            yield size, at[same], [items[w] for w in where[same].tolist()]

    def overlaps(self, texts: pa.Array, earlier: list[dict] | None = None) -> list[dict]:
        """Number of words, hit word spans and items for each text, joined with ``earlier`` ones."""
        offsets = text_offsets(texts)
        data = texts.buffers()[2].to_pybytes()[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else b""
        ends = (offsets - offsets[0]).tolist()
        words: list[bytes] = []
        starts = [0]
        for a, b in zip(ends[:-1], ends[1:]):
            words += words_of(data[a:b])
            words.append(b"")  # no window reaches into the next text
            starts.append(len(words))
        ids = np.fromiter(map(self.word_ids.get, words, repeat(0)), np.int64, len(words))
        begin = np.array(starts)
        change = np.zeros(len(ids) + 1, np.int64)
        items: list[set[int]] = [set() for _ in range(len(texts))]
        for size, at, named in self.matches(ids):
            np.add.at(change, at, 1)
            np.add.at(change, at + size, -1)
            for doc, found in zip((np.searchsorted(begin, at, "right") - 1).tolist(), named):
                items[doc].update(found)
        for doc, old in enumerate(earlier or []):
            items[doc].update(old["items"])
            for span in old["spans"]:
                change[starts[doc] + span["first"]] += 1
                change[starts[doc] + span["last"] + 1] -= 1
        hit = np.append(0, (np.cumsum(change) > 0).astype(np.int8))
        edges = np.flatnonzero(np.diff(hit)).reshape(-1, 2)
        owner = np.searchsorted(begin, edges[:, 0], "right") - 1
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        for doc, (first, end) in zip(owner.tolist(), edges.tolist()):
            spans[doc].append({"first": first - starts[doc], "last": end - 1 - starts[doc]})
        return [
            {"n_words": b - a - 1, "spans": s, "items": sorted(i)}
            for a, b, s, i in zip(starts[:-1], starts[1:], spans, items)
        ]


def benchmark_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[list[tuple[int | None, str]]]:
    """The items in blocks of about ``block_words`` words, one block on the driver at a time."""
    block, held = [], 0
    for row in benchmark.select("item_id", "text").where(F.col("text").isNotNull()).toLocalIterator():
        block.append((row.item_id, row.text))
        held += 1 + row.text.count(" ")
        if held >= block_words:
            yield block
            block, held = [], 0
    yield block


def with_overlap(docs: DataFrame, benchmark: DataFrame, out: str, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` and a column ``out``: struct of n_words, hit word ``spans`` and benchmark ``items``."""
    spark = docs.sparkSession
    ready_workers(spark)
    marked = None
    for block in benchmark_blocks(benchmark, block_words):
        shared = spark.sparkContext.broadcast(WindowSet(block))
        if marked is None:
            marked = docs.withColumn(out, _overlap(shared, "text"))
        else:
            shared_root(spark)
            marked = marked.checkpoint().withColumn(out, _overlap(shared, "text", F.col(out)))
    return marked


def _overlap(shared, text: str, earlier: Column | None = None) -> Column:
    if earlier is None:

        @F.arrow_udf(OVERLAP_DDL)
        def scanned(texts: pa.Array) -> pa.Array:
            found = [x for part in bounded_slices(texts) for x in shared.value.overlaps(part)]
            return pa.array(found, OVERLAP)

        return scanned(text_or_empty(text))

    @F.arrow_udf(OVERLAP_DDL)
    def joined(texts: pa.Array, old: pa.Array) -> pa.Array:
        found, done = [], 0
        for part in bounded_slices(texts):
            found += shared.value.overlaps(part, old.slice(done, len(part)).to_pylist())
            done += len(part)
        return pa.array(found, OVERLAP)

    return joined(text_or_empty(text), earlier)


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Only the documents that share no window with the benchmark, with the columns of ``docs``."""
    (out,) = free_names(docs, "_overlap")
    return with_overlap(docs, benchmark, out).where(F.size(f"{out}.spans") == 0).drop(out)


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark words and items found in every document.

    Columns: doc_id, n_words, n_hit (words inside a benchmark window), n_items,
    items_sha256 (ids in text order, joined by commas), contaminated.
    """
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    marked = with_overlap(docs, read_table(spark, tables, "benchmark", ["item_id", "text"]), "overlap")
    n_hit = F.aggregate("overlap.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return marked.select(
        "doc_id",
        F.col("overlap.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(F.col("overlap.items").cast("array<string>"))), 256).alias("items_sha256"),
        (F.size("overlap.spans") > 0).alias("contaminated"),
    )
