"""Balanced label propagation: documents with equal texts share a shard, all shards are even.

Documents with the same text are neighbours. The largest groups of neighbours are given whole shards or
parts of them first; only a group that fits nowhere is split. The others start on shards given by a
hash of their ids. In each round, such a group votes for the shard that holds most of it, and its members
ask to move there. A shard takes as many documents as its room and those that leave it allow, so
full shards exchange documents. When few are left or no more find a place, the rest follow their group
anyway, and every group is whole. Documents of one group on one starting place move together, as one row
with a count, so a text with any number of copies costs a bounded number of rows.

Documents without neighbours can lie anywhere: they fill up the room that is left. A last pass
numbers all documents in shard order and cuts that order into equal parts. It moves only the few
documents by which the shards still differ, mostly ones without neighbours, and makes the
numbers of documents of any two shards differ by one at most. Where there are no documents without
neighbours at a cut, it can split one group.

NULL texts count as empty and have a size of 16 bytes; empty texts are equal texts. Rows with a
NULL or repeated doc_id are documents of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import shared_root
from ..sources.tables import read_table
from .text_batches import text_or_empty

SHARDS = 40
ROW_BYTES = 16
# Groups above this part of a shard are placed first.
LARGE = 0.05
# A group's documents on one shard start from this many places.
PLACES = 8
ROWS_PER_BIN = 20_000
ROW = ["doc_id", "size", "text_crc32", "copies_of", "place"]


def fraction(*columns: Column | str) -> Column:
    """A number from 0 to below 1, fixed by a hash of the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**30)) / F.lit(float(2**30))


def _by_shard(values: list[float], shard: Column | str) -> Column:
    """The value of a shard, from a short list in shard order."""
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.col(shard).cast("int") + 1)


def quotas(rows: int, shards: int) -> list[int]:
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def large_homes(groups: list[tuple[int, int]], quota: list[int]) -> tuple[list[tuple[int, list[float], list[int]]], list[int]]:
    """Shards of large groups, given as (copies_of, number), and the room left.

    A group has the shards of its parts, and where each part ends as a fraction of the group.
    """
    room, homes = list(quota), []
    for copies_of, n in sorted(groups, key=lambda g: (-g[1], g[0])):
        fitting = [s for s, r in enumerate(room) if r >= n]
        order = [min(fitting, key=lambda s: room[s])] if fitting else sorted(range(len(room)), key=lambda s: -room[s])
        ends, parts, left = [], [], n
        for s in order:
            taken = min(left, room[s])
            if taken:
                room[s] -= taken
                left -= taken
                parts.append(s)
                ends.append(1 - left / n)
        homes.append((copies_of, ends, parts))
    return homes, room


def accepted_shares(moving: dict[tuple[int, int], int], room: list[int]) -> list[float]:
    """The share of the documents asking for each shard that it can take, given those that leave it."""
    share = [1.0] * len(room)
    asking = [sum(n for (_, t), n in moving.items() if t == s) for s in range(len(room))]
    for _ in range(200):
        leaving = [0.0] * len(room)
        for (s, t), n in moving.items():
            leaving[s] += n * share[t]
        new = [min(x, max(0.0, r + out) / n) if n else x for x, r, out, n in zip(share, room, leaving, asking)]
        if max(x - y for x, y in zip(share, new)) < 1e-4:
            break
        share = new
    return share


def propagate(places: DataFrame, room: list[int]) -> DataFrame:
    """Shards of the documents of ``copies_of, place, n, linked``, with each group on one shard."""
    ends = [sum(room[: s + 1]) / max(1, sum(room)) for s in range(len(room) - 1)]
    start = F.size(F.filter(F.array(*map(F.lit, ends)), lambda e: e <= fraction("copies_of", "place"))) if ends else F.lit(0)
    state = places.withColumn("shard", start).checkpoint()
    turn, before = 0, math.inf
    while True:
        votes = state.groupBy("copies_of", "shard").agg(F.sum("n").alias("n"))
        # Equal votes are decided anew in each round, so that no shard stays in demand.
        choice = F.max(F.struct("n", F.xxhash64("copies_of", "shard", F.lit(turn)).alias("tie"), "shard"))["shard"]
        asked = state.join(votes.groupBy("copies_of").agg(choice.alias("target")), "copies_of").checkpoint()
        flows = {(r.shard, r.target): r.n for r in asked.groupBy("shard", "target").agg(F.sum("n").alias("n")).collect()}
        moving = {k: n for k, n in flows.items() if k[0] != k[1]}
        waiting = sum(moving.values())
        if waiting <= 0.002 * sum(flows.values()) or waiting > 0.9 * before:
            return asked.select("copies_of", "place", "linked", F.col("target").alias("shard"))
        free = [r - sum(n for (s, _), n in flows.items() if s == shard) for shard, r in enumerate(room)]
        moves = fraction("copies_of", "place", F.lit(turn)) < _by_shard(accepted_shares(moving, free), "target")
        state = asked.withColumn("shard", F.when(moves, F.col("target")).otherwise(F.col("shard"))).drop("target")
        turn, before = turn + 1, waiting


def place_groups(places: DataFrame, quota: list[int]) -> tuple[DataFrame, list[int]]:
    """Shards of linked documents, by (copies_of, place), and the room that each shard has left."""
    groups = places.groupBy("copies_of").agg(F.sum("n").alias("linked")).where("linked > 1")
    places = places.join(groups, "copies_of").checkpoint()
    least = max(1.0, LARGE * min(quota))
    large = places.where(F.col("linked") > least).select("copies_of", "linked").distinct().collect()
    homes, room = large_homes([tuple(r) for r in large], quota)
    state = propagate(places.where(F.col("linked") <= least), room)
    if homes:
        known = places.sparkSession.createDataFrame(homes, "copies_of bigint, ends array<double>, parts array<int>")
        # The group's documents in the order of their starting places are cut where its parts end.
        inside = Window.partitionBy("copies_of").orderBy("place")
        middle = (F.sum("n").over(inside) - F.col("n") / 2) / F.col("linked")
        placed = places.join(known, "copies_of").withColumn("middle", middle)
        part = F.size(F.filter("ends", lambda e: e <= F.col("middle")))
        part = F.least(part, F.size("parts") - 1)
        state = state.unionByName(placed.select("copies_of", "place", "linked", F.get("parts", part).alias("shard")))
    state = state.checkpoint()
    totals = {r.shard: r.n for r in state.join(places, ["copies_of", "place"]).groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    return state, [q - totals.get(s, 0) for s, q in enumerate(quota)]


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each row of ``doc_id, text`` with its size, text checksum, shard and slot in the shard."""
    shared_root(docs.sparkSession)
    text = text_or_empty("text")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text)).alias("copies_of"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards * PLACES)).cast("int").alias("place"),
    ).checkpoint()
    total = rows.count()
    quota = quotas(total, shards)
    places = rows.groupBy("copies_of", "place").agg(F.count(F.lit(1)).alias("n"))
    state, room = place_groups(places, quota)
    placed = rows.join(state, ["copies_of", "place"], "left")

    bins = max(PLACES, math.ceil(total / shards / ROWS_PER_BIN))
    heavy = F.col("linked") >= ROWS_PER_BIN
    linked = placed.where(F.col("shard").isNotNull()).select(
        *ROW,
        F.col("shard").alias("near"),
        F.lit(1).alias("side"),
        # A text with more copies than a bin should hold has bins of its own, one for each starting place.
        F.when(heavy, F.pmod("copies_of", F.lit(2**40)) + bins).otherwise(F.floor(fraction("copies_of") * bins)).alias("bin"),
        F.when(heavy, F.col("place") + 1).otherwise(0).alias("part"),
    )
    # Documents without neighbours fill the room exactly, in hash order of their ids. They lie at both
    # ends of a shard, where the last cuts move.
    free = [max(0, r) for r in room]
    bounds = F.array(*[F.lit(sum(free[: s + 1])).cast("long") for s in range(shards - 1)])
    alone = placed.where(F.col("shard").isNull()).withColumn("bin", F.floor(fraction("doc_id") * bins * shards))
    alone = _numbered(alone.select(*ROW, "bin"), ["bin"]).select(
        *ROW,
        F.size(F.filter(bounds, lambda b: b <= F.col("number"))).alias("near"),
        F.when(fraction("doc_id", F.lit("side")) < 0.5, 0).otherwise(2).alias("side"),
        F.floor(fraction("doc_id", F.lit("bin")) * bins).alias("bin"),
        F.lit(0).alias("part"),
    )
    return _cut_evenly(linked.unionByName(alone), quota)


def _numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``number``: each row's place, from 0, in the order of ``keys`` and, within equal keys, of the ids.

    Only the sizes of the bins that the keys form are brought into one order; rows are sorted bin by bin.
    """
    rows = rows.checkpoint()
    before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    offsets = offsets.select(*keys, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(*keys).orderBy("copies_of", "place", "doc_id")
    ranked = rows.withColumn("inside", F.row_number().over(inside) - 1).join(offsets, keys)
    return ranked.withColumn("number", F.col("offset") + F.col("inside")).drop("offset", "inside")


def _cut_evenly(placed: DataFrame, quota: list[int]) -> DataFrame:
    """Number all rows in shard order and cut that order by the quotas."""
    place = F.col("number")
    small, larger = quota[-1], sum(q > quota[-1] for q in quota)
    # The first shards hold one document more.
    border = larger * (small + 1)
    first = place < border
    shard = F.when(first, F.floor(place / (small + 1))).otherwise(larger + F.floor((place - border) / max(small, 1)))
    slot = F.when(first, place % (small + 1)).otherwise((place - border) % max(small, 1))
    ranked = _numbered(placed, ["near", "side", "bin", "part"])
    return ranked.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents on 40 shards whose numbers of rows differ by one at most.

    Columns: doc_id, size, text_crc32, law ("rows": what is even), shard, slot,
    grown_shard (NULL: a further shard would deal the rows anew).
    """
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    return assign_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
