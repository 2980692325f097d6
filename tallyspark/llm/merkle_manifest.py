"""A Merkle manifest of a data set, with nodes labelled by the leaf ranks that they cover.

Every row is a leaf. In each tree leaves are ranked from 0; two consecutive nodes become one of the next level
until one is left, and an odd last node is hashed alone. A node's label is the interval of leaf ranks under it,
so that it contains the labels of all nodes below.

Nodes are made in blocks of ``LEVELS`` levels, each over a bounded number of nodes of the level below, and written
to the shared folder with their labels and those of their parents. A row is joined with the one block that its rank
falls into. There its siblings are the nodes whose parent's interval contains the rank while their own does not. The
siblings further up are the same for all rows of a block, so blocks are joined with the blocks above them first, and
no key of a join has more rows than a block.

A leaf's digest names its fields' lengths, so no two rows give one text; NULL fields differ from empty ones. Rows
with equal keys are ordered by their digests, and equal rows are leaves of their own. An empty table has no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_folder, prepare
from ..sources.tables import read_table
from .text_batches import ready_workers

LEVELS = 5
BLOCKS_PER_BATCH = 1000
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NODE = [("first", pa.int64()), ("last", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("digest", pa.string())]
# A block names the first leaf rank under it and its top node's digest. ``start`` and ``end`` label a node's parent.
BLOCK = {"tree": pa.string(), "first": pa.int64(), "size": pa.int64(), "digest": pa.string(), "nodes": pa.list_(pa.struct(NODE))}
BLOCK_DDL = (
    "tree string, first bigint, size bigint, digest string, "
    "nodes array<struct<first: bigint, last: bigint, start: bigint, end: bigint, digest: string>>"
)
PROOF = "array<struct<before: string, after: string>>"


def row_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 over all fields in their order, each as its length in bytes, a colon and its text, or - for NULL."""
    texts = [value.cast("string") for value in fields.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def ranked(leaves: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Add ``rank`` (place in its tree, from 0) and ``size`` (leaves of the tree) to rows with a ``tree``.

    Rows are dealt by range; only the sizes of the ranges are brought into one order.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    dealt = leaves.repartitionByRange(F.col("tree"), *keys).withColumn("part", F.spark_partition_id())
    dealt.write.parquet(folder)
    dealt = leaves.sparkSession.read.parquet(folder)
    whole = Window.partitionBy("tree")
    parts = dealt.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.select("tree", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("before"), F.sum("n").over(whole).alias("size"))
    inside = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*keys)) - 1
    numbered = dealt.withColumn("inside", inside).join(parts, ["tree", "part"])
    return numbered.withColumn("rank", F.col("before") + F.col("inside")).drop("part", "inside", "before")


def levels_of(size: int) -> int:
    """Levels above the leaves of a tree."""
    return (size - 1).bit_length()


def make_block(low: int, high: int, tree: str, size: int, first: int, digests: list[str]) -> tuple:
    """A block up to level ``high`` over consecutive nodes of level ``low``, the first of them at leaf rank ``first``."""
    nodes = []
    for level in range(low, min(high, levels_of(size))):
        ends = [min(first + (i << level), size) for i in range(len(digests) + 1)]
        for i, digest in enumerate(digests):
            run = i - i % 2
            nodes.append((ends[i], ends[i + 1] - 1, ends[run], ends[min(run + 2, len(digests))] - 1, digest))
        digests = [hashlib.sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]
    return tree, first, size, digests[0], nodes


def _start(rank: str, level: int) -> Column:
    """Where the node of ``level`` over a leaf rank starts."""
    return F.col(rank) - F.col(rank) % F.lit(1 << level)


def grow(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Blocks over ``tree, rank, size, digest`` rows, one table for each tier of levels, the lowest first."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    below = leaves.select("tree", F.col("rank").alias("first"), "size", "digest")
    tiers: list[DataFrame] = []
    while not tiers or levels_of(largest) > LEVELS * len(tiers):
        low = LEVELS * len(tiers)

        def made(batches: Iterator[pa.RecordBatch], low: int = low, high: int = low + LEVELS) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
            blocks = groupby(rows, lambda row: (row[0], row[1] >> high))
            found = (list(block) for _, block in blocks)
            built = (make_block(low, high, b[0][0], b[0][2], b[0][1], [row[3] for row in b]) for b in found)
            while some := list(islice(built, BLOCKS_PER_BATCH)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), BLOCK.values())], list(BLOCK))

        dealt = below.repartition("tree", _start("first", low + LEVELS)).sortWithinPartitions("tree", "first")
        dealt.mapInArrow(made, BLOCK_DDL).write.parquet(f"{folder}/{low}")
        tiers.append(leaves.sparkSession.read.parquet(f"{folder}/{low}"))
        # Trees under one top node are complete.
        below = tiers[-1].where(F.col("size") > 1 << (low + LEVELS)).drop("nodes")
    return tiers


def tops(tiers: list[DataFrame]) -> DataFrame:
    """The blocks that hold the last node of a tree."""
    found = [tier.where(F.col("size") <= 1 << (LEVELS * i)) for i, tier in enumerate(tiers, 1)]
    # A small tree has no block in a higher tier.
    return reduce(DataFrame.unionByName, found).select("tree", "digest")


def siblings(rank: str, nodes: str) -> Column:
    """What is beside a leaf rank on each level of a block, from below: structs of before and after.

    One of them is empty, and both where a node was hashed alone, which has its parent's label.
    """
    at = F.col(rank)

    def beside(node: Column) -> Column:
        alone = (node["first"] == node["start"]) & (node["last"] == node["end"])
        return at.between(node["start"], node["end"]) & (~at.between(node["first"], node["last"]) | alone)

    def step(node: Column) -> Column:
        before, after = (F.when(side, node["digest"]).otherwise("") for side in (node["last"] < at, node["first"] > at))
        return F.struct(before.alias("before"), after.alias("after"))

    return F.transform(F.filter(nodes, beside), step)


def prove(leaves: DataFrame, tiers: list[DataFrame], over: DataFrame) -> DataFrame:
    """Add ``proof`` and the other columns of ``over`` to rows with ``tree, rank``.

    ``over`` has one row for each tree; its ``proof`` goes on where the tree's own levels end.
    """
    above = None
    for number, tier in reversed(list(enumerate(tiers, 1))):
        complete = F.col("size") <= 1 << (LEVELS * number)
        found = tier.where(complete).drop("size", "digest").join(over, "tree")
        if above is not None:
            higher = above.withColumnsRenamed({"first": "block", "nodes": "higher"})
            lower = tier.where(~complete).drop("size", "digest").withColumn("block", _start("first", LEVELS * (number + 1)))
            lower = lower.join(higher, ["tree", "block"])
            lower = lower.withColumn("proof", F.concat(siblings("first", "higher"), "proof")).drop("block", "higher")
            found = found.unionByName(lower)
        above = found
    rows = leaves.withColumn("first", _start("rank", LEVELS)).join(above, ["tree", "first"])
    return rows.withColumn("proof", F.concat(siblings("rank", "nodes"), "proof")).drop("first", "nodes")


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 over all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def manifest(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Roots and proofs of rows with ``tree`` (text that orders the trees) and ``leaf`` (digest).

    Adds subroot (of the row's tree), root (over the subroots in the order of their trees) and proof, the siblings
    from the leaf to the root.
    """
    spark = leaves.sparkSession
    prepare(spark)
    ready_workers(spark)
    folder = fresh_folder(spark, "merkle")
    leaves.write.parquet(f"{folder}/rows")
    ranked(spark.read.parquet(f"{folder}/rows"), [*order, "leaf"], f"{folder}/dealt").write.parquet(f"{folder}/leaves")
    rows = spark.read.parquet(f"{folder}/leaves")
    tiers = grow(rows.withColumnRenamed("leaf", "digest"), f"{folder}/nodes")
    subroots = tops(tiers).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    ranked(subroots, ["name"], f"{folder}/trees").write.parquet(f"{folder}/subroots")
    subroots = spark.read.parquet(f"{folder}/subroots")
    upper = grow(subroots, f"{folder}/upper")
    root = tops(upper).select("tree", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    over = prove(subroots, upper, root).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return prove(rows, tiers, over).drop("rank", "size")


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """A manifest of the documents with one tree for each language, checked against altered rows.

    Where 7 divides the checksum of a row's doc_id, the row that is checked has one more in ``n_chars``.
    Columns: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.
    """
    docs = read_table(spark, tables, "documents", FIELDS)
    fields = {name: F.col(name) for name in FIELDS}
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    changed = F.when(altered, row_digest({**fields, "n_chars": F.col("n_chars") + 1}))
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    checked = manifest(docs.select("doc_id", tree.alias("tree"), row_digest(fields).alias("leaf"), changed.alias("changed")), ["doc_id"])
    folded = checked.withColumn("folded_root", fold(F.coalesce("changed", "leaf"), "proof"))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", proof_digest("proof").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
