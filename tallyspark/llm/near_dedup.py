"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document's set holds the hashes of its distinct runs of five words. Its sketch has one
coordinate for each row of each of ``BANDS`` bands, its bins: in every round, all elements are hashed
into the bins, and a bin that is still empty keeps its smallest value. After as many rounds as
there are bins, each bin takes all elements in turn, so every coordinate is filled, also for
the smallest set, and the share of equal coordinates is close to the similarity of two sets.

1. Documents with equal sets are represented by the smallest id.
2. Representatives that agree in a whole band, and whose sizes allow the similarity, become
   candidates. Each is tied to one member of its bucket only; the connected candidates
   form clusters, so no list of pairs is ever made.
3. Whole texts of clustered documents are compared by full sets, many small clusters in one
   task. A cluster too large for a task is cut into blocks, and every two blocks meet in one task.
   A task returns only as many links as connect its documents.
4. Connected documents form a component, named by its smallest id.

The rows of a band follow from the least similarity, so that two sets that just reach it share no
band less than once in 100,000 pairs; such a pair is missed only if no chain of other links joins it.

Words are runs of other characters than ASCII white space, with A-Z in lower case. A text of
fewer than five words has its whole sequence as its only element. NULL, empty and blank texts have
an empty set and no links, and neither has a row without doc_id. Rows that repeat a doc_id are
one document if their texts are equal.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import shared_root
from ..sources.tables import read_table
from .text_batches import bounded_slices, free_names, ready_workers, text_or_empty

SHINGLE_WORDS = 5
PERCENT = 85
BANDS = 40
# Shingles whose documents are compared in one task.
TASK_SHINGLES = 1_500_000
SKETCH_DDL = "struct<n_shingles: bigint, digest: binary, bands: array<bigint>>"
SKETCH = pa.struct([("n_shingles", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))])
EMPTY = np.uint64(2**64 - 1)


def band_rows(percent: int) -> int:
    """The most rows a band may have for the least similarity, a percentage."""
    return max((r for r in range(1, 33) if (1 - (percent / 100) ** r) ** BANDS < 1e-5), default=1)


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of 64-bit values, another one for each seed."""
    x = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles."""
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(SHINGLE_WORDS, len(words))
    if not length:
        return hashes
    joined = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        joined = mixed(joined ^ hashes[k : len(hashes) - length + 1 + k])
    return np.unique(joined)


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates for each non-empty set."""
    sizes = np.array([len(s) for s in sets])
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    filled = np.full(len(sets) * bins, EMPTY)
    for turn in range(2 * bins):
        hashed = mixed(elements, turn)
        if turn < bins:
            place = owner * bins + ((hashed >> np.uint64(40)) % np.uint64(bins)).astype(np.int64)
        else:
            place = owner * bins + (turn - bins)
        found = np.full(len(filled), EMPTY)
        np.minimum.at(found, place, mixed(hashed))
        filled = np.where(filled == EMPTY, found, filled)
        waiting = (filled.reshape(-1, bins) == EMPTY).any(axis=1)
        if not waiting.any():
            break
        kept = waiting[owner]
        elements, owner = elements[kept], owner[kept]
    return filled.reshape(-1, bins)


def band_keys(rows: np.ndarray) -> np.ndarray:
    """One hash for each band of each sketch."""
    keys = np.zeros((len(rows), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    length = rows.shape[1] // BANDS
    for k in range(length):
        keys = mixed(keys ^ rows[:, k::length])
    return keys.view(np.int64)


def sketch_texts(texts: pa.Array, bins: int) -> pa.Array:
    rows = []
    for part in bounded_slices(texts, 1_000_000):
        sets = [shingles(t) for t in part.to_pylist()]
        full = [s for s in sets if len(s)]
        keys = iter(band_keys(sketches(full, bins)) if full else [])
        rows += [
            {"n_shingles": len(s), "digest": hashlib.blake2b(s.tobytes(), digest_size=16).digest(), "bands": next(keys) if len(s) else []}
            for s in sets
        ]
    return pa.array(rows, SKETCH)


def links_among(ids: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all documents whose sets are similar enough, as few as possible.

    An inverted index gives a document's overlaps with all others at once. Documents are taken by how
    common their shingles are here, so the text that others were copied from comes early. A document
    most of whose shingles occur nowhere else can have no link and is left out.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    _, element, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_element = np.argsort(element, kind="stable")
    holder = np.repeat(np.arange(len(sets)), sizes)[by_element]
    start = np.cumsum(spread) - spread
    shared = np.add.reduceat(spread[element] > 1, ends - sizes, dtype=np.int64)
    common = np.add.reduceat(spread[element], ends - sizes, dtype=np.int64) / sizes
    possible = 100 * shared >= percent * sizes
    label = np.arange(len(sets))
    links = []
    for x in np.argsort(-common, kind="stable").tolist():
        if not possible[x]:
            continue
        own = element[ends[x] - sizes[x] : ends[x]]
        own = own[spread[own] > 1]
        overlap = np.bincount(np.concatenate([holder[s : s + n] for s, n in zip(start[own].tolist(), spread[own].tolist())]), minlength=len(sets))
        similar = 100 * overlap >= percent * (sizes + sizes[x] - overlap)
        for y in np.flatnonzero(similar & (label != label[x])).tolist():
            if label[y] != label[x]:
                links.append((int(ids[x]), int(ids[y])))
                label[label == label[y]] = label[x]
    return links


def compared(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links among the documents of one group of clusters or two blocks."""
    ids, sets = [], []
    for batch in batches:
        ids += batch.column("doc_id").to_pylist()
        for part in bounded_slices(batch.column("text")):
            sets += map(shingles, part.to_pylist())
    found = links_among(np.array(ids), sets, percent)
    yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def candidate_clusters(documents: DataFrame, percent: int) -> DataFrame:
    """(node, component) of representatives that may have a similar one, from ``rep, n_shingles, bands``."""
    entries = documents.select("rep", "n_shingles", F.explode("bands").alias("band"))
    crowded = entries.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    # Similar sets have similar sizes: they share one of two neighbouring size classes.
    size_class = F.floor(F.log("n_shingles") / math.log(100 / percent)).cast("int")
    members = entries.join(crowded, "band").select(
        "rep", "band", F.explode(F.array(size_class, size_class + 1)).alias("size_class")
    )
    members = members.checkpoint()
    centres = members.groupBy("band", "size_class").agg(F.min("rep").alias("centre"), F.count(F.lit(1)).alias("n"))
    ties = members.join(centres.where("n > 1"), ["band", "size_class"]).select("rep", "centre")
    return connected_components(ties)


def similar_links(docs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) between representatives."""
    clusters = candidate_clusters(documents, percent).join(documents.select(F.col("rep").alias("node"), "n_shingles"), "node")
    volumes = clusters.groupBy("component").agg(F.sum("n_shingles").alias("volume"))
    volumes = volumes.withColumn("blocks", F.ceil(2 * F.col("volume") / TASK_SHINGLES).cast("int"))
    volumes = volumes.checkpoint()
    small = volumes.where("blocks <= 2").agg(F.coalesce(F.sum("volume"), F.lit(0))).first()[0]
    groups = max(1, math.ceil(2 * small / TASK_SHINGLES))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.col("component").alias("part"), F.least(block, other).alias("low"), F.greatest(block, other).alias("high")),
    )
    together = F.array(F.struct(F.pmod(F.xxhash64("component"), F.lit(groups)).alias("part"), F.lit(-1).alias("low"), F.lit(-1).alias("high")))
    tasks = clusters.join(volumes, "component").select(
        F.col("node").alias("doc_id"), F.explode(F.when(F.col("blocks") <= 2, together).otherwise(meetings)).alias("task")
    )
    # Before the join, a document stands once for all its tasks.
    tasks = tasks.groupBy("doc_id").agg(F.collect_list("task").alias("tasks"))
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    dealt = texts.join(tasks, "doc_id").select("doc_id", "text", F.explode("tasks").alias("task"))

    def compared_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(compared(iter(group.combine_chunks().to_batches()), percent))

    return dealt.groupBy("task").applyInArrow(compared_group, "a bigint, b bigint")


def components(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, text_key (hash of the text), n_shingles and component_id for each distinct document.

    Sets are linked from a similarity of ``percent`` on.
    """
    spark = docs.sparkSession
    ready_workers(spark)
    shared_root(spark)
    bins = BANDS * band_rows(percent)

    @F.arrow_udf(SKETCH_DDL)
    def sketched(texts: pa.Array) -> pa.Array:
        return sketch_texts(texts, bins)

    text = text_or_empty("text")
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_key"), sketched(text).alias("sketch"))
    rows = rows.select("doc_id", "text_key", "sketch.*").checkpoint()
    usable = rows.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    documents = usable.groupBy("digest").agg(
        F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    documents = documents.checkpoint()
    links = similar_links(docs, documents.select("rep", "n_shingles", "bands"), percent)
    joined = connected_components(links).withColumnRenamed("node", "rep")
    named = documents.select("digest", "rep").join(joined, "rep", "left")
    named = named.select("digest", F.coalesce("component", "rep").alias("component_id"))
    linked = usable.select("doc_id", "text_key", "n_shingles", "digest").join(named, "digest").drop("digest")
    alone = rows.where(F.col("doc_id").isNull() | (F.col("n_shingles") == 0))
    return linked.unionByName(alone.select("doc_id", "text_key", "n_shingles", F.col("doc_id").alias("component_id")))


def without_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The document with the smallest id of each component, with the columns of ``docs``."""
    found = components(docs, percent)
    copy_id, copy_text = free_names(docs, "_id", "_text")
    copies = found.where(F.col("doc_id") != F.col("component_id"))
    copies = copies.select(F.col("doc_id").alias(copy_id), F.col("text_key").alias(copy_text))
    same = (F.col("doc_id") == F.col(copy_id)) & (F.xxhash64(text_or_empty("text")) == F.col(copy_text))
    return docs.join(copies, same, "left_anti")


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the near-duplicate component it belongs to.

    Columns: doc_id, n_shingles, component_id (smallest doc_id reachable), kept.
    """
    found = components(read_table(spark, tables, "documents", ["doc_id", "text"]))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))
