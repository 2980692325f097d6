"""Toxicity scores from a small convolutional text classifier, trained in numpy.

A word's vector is the sum of two hashed embeddings: one of the word and one of its first
letters, so that inflected forms of a known word are recognised. Filters of several widths
slide over the words; max pooling keeps each filter's strongest response in the whole text,
however long it is; a logistic layer gives the score. For each language, the decision
threshold is calibrated on the training rows and moved to 0.5. The language is guessed from
common words in the text itself: no other column takes part in a score.

The classifier learns from every labelled document that is not held out, and every whole text is
scored. Training documents are dealt into parts by a hash of doc_id. A first part gives starting
weights; from these all parts, the first included, go on learning side by side, and their weights are
averaged. Known words and thresholds come from all parts. NULL texts count as empty in scores.
Without labelled rows of both classes, every score is 0.
"""

from __future__ import annotations

import math
import pickle
import re
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_root
from ..sources.tables import read_table
from .text_batches import bounded_slices, ready_workers, text_or_empty

# Training documents that one task learns from.
PART_ROWS = 8000
REMAINDERS = 5
WORD = re.compile(r"[^\W\d_]+")
STEM_LETTERS = 4
BUCKETS = 2**16
DIMENSIONS = 16
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 8
# Passes of each part over its documents after the starting weights.
LATER_EPOCHS = 2
BATCH = 32
CACHED_WORDS = 150_000
LEAST_TEXTS = 3

# Frequent function words that tell the languages apart.
COMMON_WORDS = {
    "en": "the and of to is that it for was with are this",
    "de": "der die das und ist nicht ein zu den mit von dem",
    "fr": "le les et est une du dans pour pas sur au que",
    "es": "el los las y es una por con su para del se",
}


class WordHasher:
    """Embedding rows and language of words, cached by word."""

    def __init__(self):
        self.codes: dict[str, int] = {}
        self.rows = np.zeros((0, 2), np.int32)
        self.languages = np.zeros((0, len(COMMON_WORDS)), np.int8)

    def look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Embedding rows of all words, each text's first position and language.

        Every text ends in padding as long as the widest filter reaches.
        """
        if len(self.codes) > CACHED_WORDS:
            self.__init__()
        words: list[str | None] = []
        starts = []
        for text in texts:
            starts.append(len(words))
            words += WORD.findall(text.lower())
            words += repeat("", max(WIDTHS))
        new = [w for w in set(words) if w not in self.codes]
        self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new))))
        hashed = [
            (1 + zlib.crc32(w.encode()) % BUCKETS, 1 + zlib.crc32(b"^" + w[:STEM_LETTERS].encode()) % BUCKETS) if w else (0, 0)
            for w in new
        ]
        self.rows = np.concatenate([self.rows, np.array(hashed, np.int32).reshape(-1, 2)])
        common = [[w in known.split() for known in COMMON_WORDS.values()] for w in new]
        self.languages = np.concatenate([self.languages, np.array(common, np.int8).reshape(-1, len(COMMON_WORDS))])
        codes = np.fromiter(map(self.codes.__getitem__, words), np.int32, len(words))
        at = np.array(starts)
        seen = np.add.reduceat(self.languages[codes], at, axis=0, dtype=np.int64)
        language = np.where(seen.max(axis=1) > 0, seen.argmax(axis=1), len(COMMON_WORDS))
        return self.rows[codes], at, language


def share_below(values: np.ndarray, counts: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Share of counted values below each cut."""
    order = np.argsort(values)
    below = np.concatenate([[0], np.cumsum(counts[order])])
    return below[np.searchsorted(values[order], cuts)] / below[-1]


def texts_with(rows: list[np.ndarray]) -> np.ndarray:
    """In how many texts each embedding row occurs."""
    seen = np.zeros(BUCKETS + 1)
    for own in rows:
        seen[np.unique(own)] += 1
    return seen


class TextClassifier:
    """Hashed word embeddings, filters of several widths, max pooling and a logistic layer."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
        self.embedding[0] = 0
        self.filters = [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.filter_bias = np.zeros((len(WIDTHS), FILTERS), np.float32)
        self.weights = rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.bias = np.float32(0)
        self.thresholds = np.zeros(len(COMMON_WORDS) + 1, np.float32)
        self.squares: list[np.ndarray] | None = None
        self.bias_square = 1e-3

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Word vectors, and each filter's response at every position."""
        vectors = self.embedding[rows[:, 0]] + self.embedding[rows[:, 1]]
        found = []
        for filters, bias in zip(self.filters, self.filter_bias):
            total = vectors @ filters[0]
            for k in range(1, len(filters)):
                total[:-k] += vectors[k:] @ filters[k]
            found.append(total + bias)
        return vectors, found

    def weighted(self, texts: list[np.ndarray]) -> bytes:
        """All weights times the texts that they were learned from, and these numbers of texts."""
        seen, n = texts_with(texts), len(texts)
        others = [*self.filters, self.filter_bias, self.weights, self.bias, np.float32(1)]
        return np.concatenate([seen, (self.embedding * seen[:, None]).ravel(), *(n * np.ravel(p).astype(float) for p in others)]).tobytes()

    def take_average(self, total: np.ndarray) -> None:
        """Set all weights from the sum of several ``weighted`` ones."""
        seen, total = total[: BUCKETS + 1], total[BUCKETS + 1 :]
        embedding, total = total[: self.embedding.size].reshape(self.embedding.shape), total[self.embedding.size :]
        self.embedding = (embedding / np.maximum(seen, 1)[:, None]).astype(np.float32)
        total, at = (total / total[-1]).astype(np.float32), 0
        for p in (*self.filters, self.filter_bias, self.weights):
            p[...] = total[at : at + p.size].reshape(p.shape)
            at += p.size
        self.bias = total[at]

    def margins(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log odds of label 1 for each text."""
        _, found = self.responses(rows)
        pooled = np.concatenate([np.maximum.reduceat(x, starts, axis=0) for x in found], axis=1)
        return np.maximum(pooled, 0) @ self.weights + self.bias

    def fit(self, texts: list[tuple[np.ndarray, int]], share: float, epochs: int = EPOCHS, seed: int = 7) -> None:
        """Train on (word rows, label) pairs by AdaGrad, going on from earlier calls.

        Classes count alike; ``share`` is that of label 1 in all training texts.
        """
        rng = np.random.default_rng(seed)
        parameters = (self.embedding, *self.filters, self.filter_bias, self.weights)
        if self.squares is None:
            self.squares = [np.full(p.shape, 1e-3, np.float32) for p in parameters]
        squares = {id(p): q for p, q in zip(parameters, self.squares)}

        def step(p: np.ndarray, g: np.ndarray, rate: float = 0.05) -> None:
            squares[id(p)] += g * g
            p -= rate * g / np.sqrt(squares[id(p)])

        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), BATCH):
                batch = [texts[i] for i in order[at : at + BATCH]]
                rows = np.concatenate([r for r, _ in batch])
                ends = np.cumsum([len(r) for r, _ in batch])
                labels = np.array([y for _, y in batch], np.float32)
                vectors, found = self.responses(rows)
                best = np.array([[e - len(r) + x[e - len(r) : e].argmax(axis=0) for x in found] for (r, _), e in zip(batch, ends)])
                pooled = np.stack([np.take_along_axis(x, best[:, w], axis=0) for w, x in enumerate(found)], axis=1)
                active = np.maximum(pooled, 0).reshape(len(batch), -1)
                chance = 1 / (1 + np.exp(-(active @ self.weights + self.bias)))
                error = (chance - labels) * np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(batch)
                back = (error[:, None] * self.weights).reshape(pooled.shape) * (pooled > 0)
                step(self.weights, active.T @ error)
                self.bias_square += float(error.sum()) ** 2
                self.bias -= np.float32(0.05 * error.sum() / np.sqrt(self.bias_square))
                step(self.filter_bias, back.sum(axis=0))
                touched, change = [], []
                for w, filters in enumerate(self.filters):
                    gradient = np.zeros_like(filters)
                    for k in range(len(filters)):
                        place = np.minimum(best[:, w] + k, len(rows) - 1)
                        gradient[k] = np.einsum("bfd,bf->df", vectors[place], back[:, w])
                        touched.append(rows[place].reshape(-1, 2))
                        change.append((back[:, w][:, :, None] * filters[k].T).reshape(-1, DIMENSIONS))
                    step(filters, gradient)
                self._move_embedding(np.concatenate(touched), np.concatenate(change), squares[id(self.embedding)])

    def _move_embedding(self, rows: np.ndarray, change: np.ndarray, square: np.ndarray) -> None:
        used = np.abs(change).sum(axis=1) > 0
        buckets, where = np.unique(rows[used].ravel(), return_inverse=True)
        gradient = np.zeros((len(buckets), DIMENSIONS), np.float32)
        np.add.at(gradient, where.ravel(), np.repeat(change[used], 2, axis=0))
        square[buckets] += gradient * gradient
        self.embedding[buckets] -= 0.05 * gradient / np.sqrt(square[buckets]) * self.trained[buckets, None]
        self.embedding[0] = 0

    def keep_shared_words(self, seen: np.ndarray) -> None:
        """Give no embedding to words and stems of fewer than ``LEAST_TEXTS`` training texts.

        Such words would let the classifier learn single texts by heart. ``seen`` counts the texts of each.
        """
        self.trained = seen >= LEAST_TEXTS
        self.embedding[~self.trained] = 0

    def calibrate(self, margins: np.ndarray, labels: np.ndarray, languages: np.ndarray, texts: np.ndarray) -> None:
        """For each language, the threshold with the fewest errors, classes counting alike.

        ``texts`` says how many training texts have each combination of margin, label and language.
        """
        for k in range(len(self.thresholds)):
            positive, negative = (np.flatnonzero((languages == k) & (labels == y)) for y in (1, 0))
            if not len(positive) or not len(negative):
                continue
            cuts = np.unique(margins[languages == k])
            # Unseen toxic texts score lower than training ones: cut nearer to the clean side.
            cuts = np.concatenate([[cuts[0] - 1], cuts[:-1] + 0.3 * np.diff(cuts), [cuts[-1] + 1]])
            missed = share_below(margins[positive], texts[positive], cuts)
            wrong = 1 - share_below(margins[negative], texts[negative], cuts)
            good = np.flatnonzero(missed + wrong <= (missed + wrong).min() + 1e-12)
            self.thresholds[k] = cuts[good[len(good) // 2]]

    def scores(self, hasher: WordHasher, texts: list[str]) -> np.ndarray:
        rows, starts, languages = hasher.look_up(texts)
        return 1 / (1 + np.exp(-(self.margins(rows, starts) - self.thresholds[languages]).astype(np.float64)))


def held_out(doc_id: str = "doc_id") -> Column:
    """The documents that no model learns from: a fixed fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % REMAINDERS == 0, F.lit(False))


def train(texts: list[tuple[str, int]]) -> TextClassifier | None:
    """A classifier for labelled texts at hand; None unless both labels occur."""
    if len({y for _, y in texts}) < 2:
        return None
    hasher, model = WordHasher(), TextClassifier()
    hashed = [hasher.look_up([text]) for text, _ in texts]
    labels = np.array([y for _, y in texts])
    model.keep_shared_words(texts_with([rows for rows, _, _ in hashed]))
    model.fit([(rows, y) for (rows, _, _), y in zip(hashed, labels)], labels.mean())
    margins = np.array([model.margins(rows, starts)[0] for rows, starts, _ in hashed])
    model.calibrate(margins, labels, np.array([language[0] for _, _, language in hashed]), np.ones(len(labels)))
    return model


def training_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Words of every labelled document that is not held out: doc_id, toxic, words (packed embedding rows), language.

    Labels grow with the documents, so at no size does one task hold all of them: both sides are sorted and merged.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", F.col("toxic").cast("int")).distinct()
    texts = docs.select("doc_id", "text").join(known.hint("merge"), "doc_id").where(F.col("text").isNotNull())

    @F.arrow_udf("struct<words: binary, language: int>")
    def hashed(batch: pa.Array) -> pa.Array:
        words, languages = [], []
        for part in bounded_slices(batch, 2_000_000):
            rows, starts, language = _hasher.look_up(part.to_pylist())
            words += map(_packed, np.split(rows, starts[1:]))
            languages += language.tolist()
        return pa.StructArray.from_arrays([pa.array(words, pa.binary()), pa.array(languages, pa.int32())], ["words", "language"])

    return texts.select("doc_id", "toxic", hashed("text").alias("hashed")).select("doc_id", "toxic", "hashed.*")


def _packed(rows: np.ndarray) -> bytes:
    """A text's embedding rows in two bytes each, without the padding at its end."""
    return (rows[: -max(WIDTHS)] - 1).astype(np.uint16).tobytes()


def _unpacked(words: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    padding = np.zeros((max(WIDTHS), 2), np.int32)
    return [np.concatenate([np.frombuffer(w, np.uint16).reshape(-1, 2).astype(np.int32) + 1, padding]) for w in words.to_pylist()]


def _total(packed: DataFrame) -> np.ndarray:
    """Sum of packed arrays, added up on the executors."""
    return packed.rdd.map(lambda row: np.frombuffer(row[0])).treeReduce(np.add, depth=3)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = sum((texts_with(_unpacked(batch.column(0))) for batch in batches), np.zeros(BUCKETS + 1))
    yield pa.record_batch({"packed": pa.array([seen.tobytes()], pa.binary())})


def learn(docs: DataFrame, labels: DataFrame) -> TextClassifier | None:
    """A classifier trained on all labelled documents that are not held out; None unless both labels occur."""
    spark = docs.sparkSession
    ready_workers(spark)
    shared_root(spark)
    rows = training_words(docs, labels).checkpoint()
    counts = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    total = sum(counts.values())
    share, parts = counts[1] / total, math.ceil(total / PART_ROWS)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    model = TextClassifier()
    model.keep_shared_words(_total(rows.select("words").mapInArrow(_count_texts, "packed binary")))

    def fitted(epochs: int, pack):
        shared = spark.sparkContext.broadcast(model)

        def fit(part: pa.Table) -> pa.Table:
            part = part.sort_by([("doc_id", "ascending"), ("toxic", "ascending"), ("words", "ascending")])
            own, words = pickle.loads(pickle.dumps(shared.value)), _unpacked(part["words"])
            own.fit(list(zip(words, part["toxic"].to_pylist())), share, epochs)
            return pa.table({"packed": pa.array([pack(own, words)], pa.binary())})

        return fit

    first = rows.where(F.col("part") == 0).groupBy("part").applyInArrow(fitted(EPOCHS, lambda own, _: pickle.dumps(own)), "packed binary")
    model = next((pickle.loads(r.packed) for r in first.collect()), model)
    if parts > 1:
        model.take_average(_total(rows.groupBy("part").applyInArrow(fitted(LATER_EPOCHS, TextClassifier.weighted), "packed binary")))
    model.squares = None
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("float")
    def margin(words: pa.Array) -> pa.Array:
        return pa.array([shared.value.margins(own, np.array([0]))[0] for own in _unpacked(words)], pa.float32())

    # Thousandths are fine enough for thresholds, and keep the table small however many documents there are.
    table = rows.groupBy(F.round(margin("words"), 3).alias("margin"), "toxic", "language").count().orderBy("margin", "toxic", "language").toArrow()
    model.calibrate(*(table[c].to_numpy() for c in ("margin", "toxic", "language", "count")))
    return model


_hasher = WordHasher()


def toxicity_score(spark: SparkSession, model: TextClassifier | None, text: str = "text") -> Column:
    """Column with a score from 0 to 1 for each whole text."""
    if model is None:
        return F.lit(0.0)
    ready_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [shared.value.scores(_hasher, part.to_pylist()) for part in bounded_slices(texts, 2_000_000)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return scored(text_or_empty(text))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from a score of 0.5)."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    model = learn(docs, read_table(spark, tables, "labels", ["doc_id", "toxic"]))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
