"""Log-probabilities of texts under a Katz back-off model of words and word pairs.

A word that was seen after the one before it gets its Good-Turing discounted share of that
context; any other word gets the context's back-off weight times its own probability, which is
discounted in the same way. The weights follow exactly from what the seen words leave over, so
that the probabilities of all words and of the one class of unknown words sum to 1 in every context.

Words and word pairs of all training texts are counted into tables in the shared folder. Values of
frequent words, and of the pairs among the ``PAIR_WORDS`` most frequent ones, are sent to every
executor. All other pairs lie in buckets with a bounded number of pairs each; the pairs of the texts
are dealt to the same buckets and looked up there. Rarer words are joined with the table of words.
A pair's bucket follows from its word if that is rare, so that all counts of the word meet there,
and otherwise from its context; contexts that would fill a good part of a bucket are spread over all of them.

Words are runs of other characters than ASCII white space, with A-Z in lower case, known by a
64-bit hash. Each text ends in an end token, which is also the context of every first word. NULL texts
count as empty. Without training texts, every word has probability 1.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_folder, shared_root
from ..sources.tables import read_table
from .near_dedup import mixed
from .text_batches import bounded_slices, ready_workers, text_or_empty

PAIR_WORDS = 2048
SHARED_WORDS = 400_000
# Training tokens for each bucket of pairs.
BUCKET_TOKENS = 1_500_000
# Bytes of texts whose tokens a task holds as arrays at a time.
SLICE_BYTES = 1_500_000
# Counts above this are taken as they are.
DISCOUNTED = 5
REMAINDERS = 10
CACHED_WORDS = 200_000
END = b""


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Negative numbers, so that places among the frequent words can stand beside them."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64) | np.int64(-(2**63))


def discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Good-Turing ratios for counts 0 to ``DISCOUNTED``, by Katz's formula.

    Where small corpora give no ratio between 0 and 1, half a count is taken off.
    """
    n = [counts_of_counts.get(r, 0) for r in range(DISCOUNTED + 2)]
    ratios = np.ones(DISCOUNTED + 1)
    top = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        ratio = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if n[r] and top < 1 else 0.0
        ratios[r] = ratio if 0 < ratio < 1 else (r - 0.5) / r
    return ratios


@dataclass
class WordLevel:
    """Word counts: totals over the training texts, discounts, and the most frequent words."""

    tokens: int
    distinct: int
    ratios: np.ndarray
    unknown: float
    hashes: np.ndarray
    counts: np.ndarray
    scale: float = 0.0  # probability of one kept count
    # The most frequent words whose pairs alone would fill a good part of a bucket.
    heavy: int = 0
    # For each word as a context: its log back-off weight, and what a seen pair gets instead of it.
    weights: np.ndarray | None = None
    gains: np.ndarray | None = None

    @cached_property
    def order(self) -> np.ndarray:
        """Places of the words in the order of their hashes; made once in each worker."""
        return np.argsort(self.hashes)

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Log-probability with a tenth of a count added to every word."""
        return np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))

    def katz(self, counts: np.ndarray) -> np.ndarray:
        """Log-probability of words by their counts; 0 stands for the class of unknown words."""
        if not self.tokens:
            return np.zeros(len(counts))
        kept = np.where(counts > DISCOUNTED, counts, counts * self.ratios[np.minimum(counts, DISCOUNTED)])
        return np.log10(np.where(counts > 0, np.maximum(kept, 1e-9) * self.scale, self.unknown))


class WordCoder:
    """Turns texts into arrays of word codes; hashes and counts are looked up once for each word."""

    def __init__(self, words: WordLevel | None = None):
        self.words = words
        self.reset()

    def reset(self) -> None:
        # A new word gets the next code when it is looked up.
        self.codes: dict[bytes, int] = defaultdict(count().__next__)
        self.hashes = np.zeros(0, np.int64)
        # Place among the most frequent words and count; -1 where the executor does not know the word.
        self.places, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def keys(self) -> np.ndarray:
        """For each code the word's place among the frequent words, or its hash."""
        return np.where(self.places >= 0, self.places, self.hashes)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all tokens, and the position after each text's end token."""
        if len(self.codes) > CACHED_WORDS:
            self.reset()
        tokens: list[bytes] = []
        ends = []
        for text in texts:
            tokens += text.encode().lower().split()
            tokens.append(END)
            ends.append(len(tokens))
        codes = np.fromiter(map(self.codes.__getitem__, tokens), np.int64, len(tokens))
        if new := len(self.codes) - len(self.hashes):
            hashes = word_hashes(list(islice(reversed(self.codes), new)))[::-1]
            self.hashes = np.append(self.hashes, hashes)
            if self.words is not None:
                order = self.words.order
                at = order[np.minimum(np.searchsorted(self.words.hashes, hashes, sorter=order), len(order) - 1)]
                known = self.words.hashes[at] == hashes
                self.places = np.append(self.places, np.where(known, at, -1))
                self.counts = np.append(self.counts, np.where(known, self.words.counts[at], -1))
        return codes, np.array(ends, np.int64)


def contexts(places: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each token the place of the one before it; the end token precedes a first word."""
    before = np.append(places[-1:], places[:-1])
    before[np.append(0, ends[:-1])] = places[ends - 1]
    return before


def held_out() -> Column:
    """The documents that the model does not learn from: a fixed tenth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % REMAINDERS == 0, F.lit(False))


def count_words(texts: DataFrame) -> DataFrame:
    """word (hash) and n over a single column of texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, total = WordCoder(), np.zeros(0, np.int64)

        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(coder.hashes), pa.array(total)], ["word", "n"])

        for batch in batches:
            for part in bounded_slices(batch.column(0), SLICE_BYTES):
                if len(coder.codes) > CACHED_WORDS:
                    yield counts()
                    coder, total = WordCoder(), np.zeros(0, np.int64)
                codes, _ = coder.encode(part.to_pylist())
                total = np.append(total, np.zeros(len(coder.codes) - len(total), np.int64))
                total += np.bincount(codes, minlength=len(total))
        yield counts()

    return texts.mapInArrow(counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def word_level(counts: DataFrame, shared_words: int = SHARED_WORDS) -> WordLevel:
    """Totals and discounts from the whole table, and its ``shared_words`` most frequent words at most."""
    by_count = {r.n: r.words for r in counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).collect()}
    tokens, distinct = sum(n * k for n, k in by_count.items()), sum(by_count.values())
    ratios = discounts(by_count)
    kept = sum(k * n * (ratios[n] if n <= DISCOUNTED else 1) for n, k in by_count.items())
    # Where no rare word leaves anything over, unknown words get half a count.
    unknown = max(1 - kept / tokens, 0.5 / tokens) if tokens else 1.0
    least, held = 1, distinct
    for n in sorted(by_count):
        if held <= shared_words:
            break
        least, held = n + 1, held - by_count[n]
    frequent = counts.where(F.col("n") >= least).toArrow()
    hashes, n = frequent.column("word").to_numpy(), frequent.column("n").to_numpy()
    order = np.lexsort([hashes, -n, hashes != word_hashes([END])])
    heavy = 1 + np.count_nonzero(n[order][1:] > BUCKET_TOKENS // 20)
    return WordLevel(tokens, distinct, ratios, unknown, hashes[order], n[order], (1 - unknown) / (kept or 1.0), heavy)


def packed(**columns: np.ndarray) -> bytes:
    """64-bit columns of equal length as one compressed value.

    The first bytes of all numbers stand together, then the second ones and so on: most are zeros or repeats.
    """
    planes = {name: np.ascontiguousarray(column, np.int64).view(np.uint8).reshape(-1, 8).T.ravel() for name, column in columns.items()}
    batch = pa.RecordBatch.from_pydict(planes)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(values: list[bytes]) -> dict[str, np.ndarray]:
    tables = [pa.ipc.open_stream(v).read_all() for v in values]

    def numbers(planes: pa.ChunkedArray) -> np.ndarray:
        return np.ascontiguousarray(planes.to_numpy().reshape(8, -1).T).view(np.int64).ravel()

    return {c: np.concatenate([numbers(t.column(c)) for t in tables]) for c in tables[0].column_names} if tables else {}


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair."""
    return mixed(mixed(before.view(np.uint64)) ^ word.view(np.uint64))


def dealt(buckets: int, heavy: int, before: np.ndarray, word: np.ndarray, **more: np.ndarray) -> tuple[list[int], list[bytes]]:
    """Pairs, packed by bucket; those of the ``heavy`` first contexts are spread over all buckets."""
    by_word, by_context = mixed(word.view(np.uint64)), mixed(before.view(np.uint64))
    spread = (before >= 0) & (before < heavy)
    key = np.where(word < 0, by_word, np.where(spread, pair_keys(before, word), by_context))
    # Short numbers are sorted by radix.
    bucket = (key % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    columns = {k: v[order] for k, v in {"before": before, "word": word, **more}.items()}
    ends = np.append(starts[1:], len(order))
    return found.tolist(), [packed(**{k: v[i:j] for k, v in columns.items()}) for i, j in zip(starts, ends)]


def count_pairs(texts: DataFrame, words, buckets: int) -> DataFrame:
    """All pairs of a single column of texts, one row for each bucket.

    Columns: bucket, pairs (packed before, word, n, and n_word, the own count of a rare word), and
    ``frequency``, the numbers of pairs that were seen once, twice and so on.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, held = WordCoder(words.value), []

        def counts() -> pa.RecordBatch:
            pairs = np.concatenate([np.zeros(0, np.int64), *held])
            held.clear()
            pairs.sort()
            starts = np.flatnonzero(np.diff(pairs, prepend=-1))
            pairs, n = pairs[starts], np.diff(starts, append=len(pairs))
            keys = coder.keys()
            found = dealt(buckets, words.value.heavy, keys[pairs >> 32], keys[pairs & 0xFFFFFFFF], n=n)
            return pa.RecordBatch.from_arrays([pa.array(found[0], pa.int32()), pa.array(found[1], pa.binary())], ["bucket", "pairs"])

        for batch in batches:
            for part in bounded_slices(batch.column(0), SLICE_BYTES):
                if len(coder.codes) > CACHED_WORDS:
                    yield counts()
                    coder, held = WordCoder(words.value), []
                codes, ends = coder.encode(part.to_pylist())
                held.append(contexts(codes, ends) << 32 | codes)
            # Idle memory would count against the executor.
            pa.default_memory_pool().release_unused()
        yield counts()

    def merged(group: pa.Table) -> pa.Table:
        pairs = unpacked(group.column("pairs").to_pylist())
        keys = pair_keys(pairs["before"], pairs["word"])
        order = np.argsort(keys)
        starts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        n = np.add.reduceat(pairs["n"][order], starts)
        before, word = pairs["before"][order[starts]], pairs["word"][order[starts]]
        n_word = np.zeros(len(word), np.int64)
        rare = np.flatnonzero(word < 0)
        # All pairs of a rare word are in this bucket.
        _, which = np.unique(word[rare], return_inverse=True)
        n_word[rare] = np.bincount(which, n[rare])[which] if len(rare) else 0
        order = np.argsort(before)
        data = packed(before=before[order], word=word[order], n=n[order], n_word=n_word[order])
        frequency = np.bincount(n[n <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:]
        return pa.table(
            {"bucket": group.column("bucket")[:1], "pairs": pa.array([data], pa.binary()), "frequency": [frequency.tolist()]}
        )

    pairs = texts.mapInArrow(counted, "bucket int, pairs binary")
    return pairs.groupBy("bucket").applyInArrow(merged, "bucket int, pairs binary, frequency array<bigint>")


def pair_ratios(pairs: DataFrame) -> np.ndarray:
    """Good-Turing ratios of the counts of pairs."""
    totals = pairs.select(*[F.sum(F.col("frequency")[r]) for r in range(DISCOUNTED + 1)]).first()
    return discounts({r: n or 0 for r, n in enumerate(totals, 1)})


def word_counts(words: WordLevel, pairs: dict[str, np.ndarray]) -> np.ndarray:
    """The own count of each pair's word; only those of rare words are stored with the pairs."""
    return np.where(pairs["word"] >= 0, words.counts[np.maximum(pairs["word"], 0)], pairs["n_word"])


def kept_counts(n: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    return n * np.where(n <= DISCOUNTED, ratios[np.minimum(n, DISCOUNTED)], 1)


def context_sums(pairs: DataFrame, words, ratios: np.ndarray) -> DataFrame:
    """For each context the kept counts of the words seen after it, and these words' own probability."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                p = unpacked([data.as_py()])
                starts = np.flatnonzero(np.append(True, np.diff(p["before"]) != 0))
                sums = [np.add.reduceat(x, starts) for x in (kept_counts(p["n"], ratios), 10 ** words.value.katz(word_counts(words.value, p)))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (p["before"][starts], *sums)], ["word", "kept", "lower"])

    sums = pairs.select("pairs").mapInArrow(summed, "word bigint, kept double, lower double")
    return sums.groupBy("word").agg(F.sum("kept").alias("kept"), F.sum("lower").alias("lower"))


def context_values(n: np.ndarray, kept: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log back-off weights of contexts, and what a seen pair's score gets in place of the weight."""
    # A context that leaves nothing over gives half a count to the words not seen after it.
    left = np.maximum(1 - kept / n, 0.5 / n)
    weights = np.log10(left / np.maximum(1 - lower, 1e-12))
    return weights, np.log10((1 - left) / kept) - weights


def with_context_values(contexts: DataFrame) -> DataFrame:
    """word, n, weight and gain from word, n, kept and lower."""

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = context_values(*[batch.column(c).to_numpy() for c in ("n", "kept", "lower")])
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), *map(pa.array, values)], ["word", "n", "weight", "gain"])

    return contexts.select("word", "n", "kept", "lower").mapInArrow(valued, "word bigint, n bigint, weight double, gain double")


def frequent_pairs(pairs: DataFrame, words: WordLevel, ratios: np.ndarray, size: int) -> np.ndarray:
    """What a seen pair of the ``size`` most frequent words adds to the score of its backed-off word."""

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                p = unpacked([data.as_py()])
                both = (np.minimum(p["before"], p["word"]) >= 0) & (np.maximum(p["before"], p["word"]) < size)
                columns = [pa.array(p["before"][both], pa.int32()), pa.array(p["word"][both], pa.int32()), pa.array(p["n"][both])]
                yield pa.RecordBatch.from_arrays(columns, ["before", "word", "n"])

    found = pairs.select("pairs").mapInArrow(frequent, "before int, word int, n bigint").toArrow()
    before, word, n = (found.column(c).to_numpy() for c in ("before", "word", "n"))
    table = np.zeros((size, size), np.float32)
    table[before, word] = np.log10(kept_counts(n, ratios)) - words.katz(words.counts[word]) + words.gains[before]
    return table


SCORED = {
    "row": pa.int64(),
    "n_tokens": pa.int64(),
    "n_known": pa.int64(),
    "base_score": pa.float64(),
    "score": pa.float64(),
    "rare": pa.list_(pa.int64()),
    "bucket": pa.int32(),
    "pairs": pa.binary(),
}
SCORED_DDL = (
    "row bigint, n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>, bucket int, pairs binary"
)


def score_texts(docs: DataFrame, words, table, buckets: int) -> DataFrame:
    """Scores of ``doc_id, text`` as far as executors know the words, and the pairs to be looked up.

    A row has either a document or packed pairs of many documents; both are dealt to buckets.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, row = WordCoder(words.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, at = batch.column(0), 0
            for part in bounded_slices(batch.column(1), SLICE_BYTES):
                codes, ends = coder.encode(part.to_pylist())
                rows = np.arange(row, row + len(part))
                found, pairs = _score_part(coder, codes, ends, table.value)
                yield _scored_rows(ids.slice(at, len(part)), row=rows, bucket=(rows % buckets).astype(np.int32), **found)
                if pairs.any():
                    keys = coder.keys()[codes]
                    of = np.repeat(rows, np.diff(ends, prepend=0))
                    bucket, data = dealt(buckets, words.value.heavy, contexts(keys, ends)[pairs], keys[pairs], row=of[pairs])
                    yield _scored_rows(pa.nulls(len(data), ids.type), bucket=bucket, pairs=data)
                row, at = row + len(part), at + len(part)
            pa.default_memory_pool().release_unused()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty("text").alias("text")).mapInArrow(scored, f"doc_id {kind}, {SCORED_DDL}")


def _scored_rows(ids: pa.Array, **columns) -> pa.RecordBatch:
    rest = [pa.array(columns[c], t) if c in columns else pa.nulls(len(ids), t) for c, t in SCORED.items()]
    return pa.RecordBatch.from_arrays([ids, *rest], ["doc_id", *SCORED])


def _score_part(coder: WordCoder, codes: np.ndarray, ends: np.ndarray, table: np.ndarray) -> tuple[dict, np.ndarray]:
    """Columns of scores, and which tokens form a pair that is not in ``table``."""
    words, places, counts = coder.words, coder.places[codes], coder.counts[codes]
    before = contexts(places, ends)
    known = counts >= 0
    at = np.maximum(counts, 0)
    # Every token is also a context once, so its own back-off weight can be added here.
    score = np.where(known, words.katz(at) + words.weights[np.maximum(places, 0)], 0.0)
    shared = (np.minimum(before, places) >= 0) & (np.maximum(before, places) < len(table))
    score[shared] += table[before[shared], places[shared]]
    starts = np.append(0, ends[:-1])
    rare = np.append(0, np.cumsum(~known))
    found = {
        "n_tokens": ends - starts,
        "n_known": np.add.reduceat(known, starts, dtype=np.int64),
        "base_score": np.add.reduceat(np.where(known, words.base(at), 0.0), starts),
        "score": np.add.reduceat(score, starts),
        "rare": pa.ListArray.from_arrays(pa.array(np.append(0, rare[ends]), pa.int32()), pa.array(coder.hashes[codes[~known]])),
    }
    return found, ~shared


def look_up_pairs(pairs: DataFrame, scored: DataFrame, words, ratios: np.ndarray) -> DataFrame:
    """The documents of ``scored``, and what seen pairs add to their scores: row, word, seen, score.

    Where the context is a rare word, ``word`` names it: its gain is still to be added. In other rows
    ``word`` is the row, which is no word's hash.
    """
    def looked_up(group: pa.Table) -> pa.Table:
        documents = group.filter(pc.is_valid(group.column("n_tokens"))).drop_columns(["bucket", "pairs", "is_table"])
        group = group.filter(pc.is_valid(group.column("pairs")))
        return pa.concat_tables([documents, found_pairs(group)], promote_options="default").select(names)

    def found_pairs(group: pa.Table) -> pa.Table:
        is_table = group.column("is_table").to_numpy()
        data = group.column("pairs").to_pylist()
        table = unpacked([d for d, t in zip(data, is_table) if t])
        wanted = unpacked([d for d, t in zip(data, is_table) if not t])
        if not table or not wanted:
            return pa.table({c: pa.array([], t) for c, t in LOOKED_UP.items()})
        level = words.value
        own = pair_keys(table["before"], table["word"])
        order = np.argsort(own)
        own = own[order]
        keys = pair_keys(wanted["before"], wanted["word"])
        by_key = np.argsort(keys)
        keys = keys[by_key]
        at = np.minimum(np.searchsorted(own, keys), len(own) - 1)
        hit = own[at] == keys
        at, by_key = order[at[hit]], by_key[hit]
        before, row = wanted["before"][by_key], wanted["row"][by_key]
        score = (np.log10(kept_counts(table["n"], ratios)) - level.katz(word_counts(level, table)))[at]
        score += np.where(before >= 0, level.gains[np.maximum(before, 0)], 0.0)
        rows, which = np.unique(row, return_inverse=True)
        rare = before < 0
        columns = [
            np.append(rows, row[rare]),
            np.append(rows, before[rare]),
            np.repeat([0, 1], [len(rows), rare.sum()]),
            np.append(np.bincount(which, score, len(rows)), np.zeros(rare.sum())),
        ]
        return pa.table({c: pa.array(x, t) for (c, t), x in zip(LOOKED_UP.items(), columns)})

    table = pairs.select("bucket", "pairs", F.lit(True).alias("is_table"))
    both = scored.withColumns({"is_table": F.lit(False), "word": F.lit(None).cast("bigint"), "seen": F.lit(None).cast("int")})
    both = both.unionByName(table, allowMissingColumns=True)
    names = [c for c in both.columns if c not in ("bucket", "pairs", "is_table")]
    return both.groupBy("bucket").applyInArrow(looked_up, both.select(names).schema)


LOOKED_UP = {"row": pa.int64(), "word": pa.int64(), "seen": pa.int32(), "score": pa.float64()}


def score_documents(
    docs: DataFrame, training: Column, shared_words: int = SHARED_WORDS, pair_words: int = PAIR_WORDS
) -> DataFrame:
    """``doc_id`` and the scores of each text; the model learns from the rows where ``training`` holds."""
    spark = docs.sparkSession
    ready_workers(spark)
    shared_root(spark)
    texts = docs.where(training).select(text_or_empty("text").alias("text"))
    folder = fresh_folder(spark, "word-model")
    count_words(texts).write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    words = word_level(counts, shared_words)
    if not len(words.counts):
        # A word that no text has keeps the arrays from being empty.
        words.hashes, words.counts = np.zeros(1, np.int64), np.zeros(1, np.int64)
    shared = spark.sparkContext.broadcast(words)
    buckets = words.tokens // BUCKET_TOKENS + 1
    count_pairs(texts, shared, buckets).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    ratios = pair_ratios(pairs)
    context_sums(pairs, shared, ratios).write.parquet(f"{folder}/contexts")
    sums = spark.read.parquet(f"{folder}/contexts")
    frequent = sums.where("word >= 0").toArrow()
    places = frequent.column("word").to_numpy()
    words.weights, words.gains = np.zeros(len(words.counts)), np.zeros(len(words.counts))
    words.weights[places], words.gains[places] = context_values(
        words.counts[places], frequent.column("kept").to_numpy(), frequent.column("lower").to_numpy()
    )
    rare_words = with_context_values(counts.join(sums.where("word < 0"), "word"))
    shared = spark.sparkContext.broadcast(words)
    table = spark.sparkContext.broadcast(frequent_pairs(pairs, words, ratios, pair_words))
    look_up_pairs(pairs, score_texts(docs, shared, table, buckets), shared, ratios).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    seen = scored.where("n_tokens IS NULL").select("row", "word", "seen", "score")
    rows = scored.where("n_tokens IS NOT NULL").drop("word", "seen")
    return _with_looked_up(rows, seen, rare_words, words).withColumn("train_tokens", F.lit(words.tokens).cast("long"))


def _with_looked_up(rows: DataFrame, seen: DataFrame, rare_words: DataFrame, words: WordLevel) -> DataFrame:
    """Add what seen pairs contribute, and words unknown to the executors, from the table of rare words."""
    rare = rows.select("row", F.explode("rare").alias("word"), F.lit(1).alias("times"), F.lit(0).alias("seen"), F.lit(0.0).alias("score"))
    found = rare.unionByName(seen.withColumn("times", F.lit(0))).join(rare_words, "word", "left")
    n, weight, gain = (F.coalesce(c, F.lit(0)) for c in ("n", "weight", "gain"))
    few = F.array(*[F.lit(float(x)) for x in words.katz(np.arange(DISCOUNTED + 1))])
    many = F.log10(F.greatest(n, F.lit(1)) * F.lit(float(words.scale)))
    katz = F.when(n <= DISCOUNTED, F.get(few, F.least(n, F.lit(DISCOUNTED)).cast("int"))).otherwise(many)
    base = F.log10((n + 0.1) / F.lit(words.tokens + 0.1 * (words.distinct + 1)))
    added = found.groupBy("row").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("known_more"),
        F.sum(F.col("times") * base).alias("base_more"),
        F.sum(F.col("score") + F.col("times") * (katz + weight) + F.col("seen") * gain).alias("score_more"),
    )
    plus = {"n_known": "known_more", "base_score": "base_more", "score": "score_more"}
    both = rows.drop("rare").join(added, "row", "left")
    return both.select("doc_id", "n_tokens", *[(F.col(a) + F.coalesce(b, F.lit(0))).alias(a) for a, b in plus.items()])


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of every document under a model of nine tenths of them.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    scored = score_documents(docs, ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
