"""Exact deduplication with Patricia tries that hold the owner of each text.

Each task first inserts the texts of its own partition into a compressed radix trie, so a text
with very many copies leaves the task once, with the id of its owner and its number of copies.
These partial groups are partitioned by length and content hash, sorted by their bytes and
inserted into the tries of the second step, whose terminal nodes sum up the groups. Texts are
compared by their whole byte strings; a hash only chooses a partition.

A trie that outgrows ``TRIE_BYTES`` gives up its subtrees one after another: before the
exchange as partial groups, which the second step joins again; after it only subtrees that
are complete, since the texts arrive in byte order.

The row with the largest doc_id of equal texts stays (or the smallest, by ``keep``). NULL texts
count as empty, texts are compared as they are, and a NULL doc_id counts as the smallest id.
Rows that repeat both id and text form one group; ``without_copies`` keeps one of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text_batches import free_names, ready_workers, text_or_empty

TRIE_BYTES = 32_000_000
Group = tuple[bytes, int | None, int]


class Node:
    """A node under an edge of one or more bytes; ``copies`` is 0 unless a text ends here."""

    __slots__ = ("children", "copies", "edge", "owner")

    def __init__(self, edge: bytes):
        self.edge = edge
        self.children: dict[int, Node] = {}
        self.owner: int | None = None
        self.copies = 0


def shared_length(a: bytes, b: bytes, at: int) -> int:
    """Number of leading bytes that ``a`` shares with ``b`` from position ``at``, by bisection."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Owners and numbers of copies by text; ``prefer`` picks the owner of two ids."""

    def __init__(self, prefer: Callable[[int, int], int] = max):
        self.root, self.prefer, self.held = Node(b""), prefer, 0

    def insert(self, text: bytes, owner: int | None, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.held += len(text) - at + 200
                node = child
                break
            if text.startswith(child.edge, at):
                at += len(child.edge)
                node = child
                continue
            common = shared_length(child.edge, text, at)
            middle = node.children[text[at]] = Node(child.edge[:common])
            child.edge = child.edge[common:]
            middle.children[child.edge[0]] = child
            self.held += 200
            at += common
            node = middle
        known = [x for x in (node.owner, owner) if x is not None]
        node.owner = self.prefer(known) if known else None
        node.copies += copies

    def give_up(self, before: bytes | None = None) -> Iterator[Group]:
        """Take out the texts subtree by subtree; with ``before``, only those that sort before it."""
        path, node, at = b"", self.root, 0
        while True:
            limit = 256 if before is None else before[at] if at < len(before) else -1
            if node.copies and (before is None or at < len(before)):
                yield path, node.owner, node.copies
                node.owner, node.copies = None, 0
            for first in sorted(b for b in node.children if b < limit):
                yield from self._texts(path, node.children.pop(first))
            node = node.children.get(limit)
            if node is None or not before.startswith(node.edge, at):
                break
            path += node.edge
            at += len(node.edge)
        self.held = 0 if before is None else len(before)

    @staticmethod
    def _texts(path: bytes, top: Node) -> Iterator[Group]:
        waiting = [(path, top)]
        while waiting:
            path, node = waiting.pop()
            path += node.edge
            if node.copies:
                yield path, node.owner, node.copies
            waiting += [(path, node.children[b]) for b in sorted(node.children, reverse=True)]


def _batches(groups: Iterator[Group], digest: bool) -> Iterator[pa.RecordBatch]:
    """Arrow batches of groups: whole texts, or SHA-256 digests of the texts with copies."""
    kind, name = (pa.string(), "text_sha256") if digest else (pa.binary(), "text")
    rows: list[tuple] = []
    held = 0

    def batch() -> pa.RecordBatch:
        texts, owners, copies = zip(*rows)
        columns = [pa.array(texts, kind), pa.array(owners, pa.int64()), pa.array(copies, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, [name, "owner", "copies"])

    for text, owner, copies in groups:
        if digest and copies == 1:
            continue
        rows.append((hashlib.sha256(text).hexdigest() if digest else text, owner, copies))
        held += len(rows[-1][0]) + 50
        if held > TRIE_BYTES // 4:
            yield batch()
            rows, held = [], 0
    if rows:
        yield batch()


def copy_groups(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """Texts with two rows or more: text_sha256, owner (the doc_id that stays), copies."""
    ready_workers(docs.sparkSession)
    prefer = {"largest": max, "smallest": min}[keep]

    def local_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(prefer)
        for batch in batches:
            for text, doc_id in zip(batch.column(0), batch.column(1).to_pylist()):
                trie.insert(text.as_py(), doc_id)
                if trie.held > TRIE_BYTES:
                    yield from _batches(trie.give_up(), digest=False)
        yield from _batches(trie.give_up(), digest=False)

    def joined_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(prefer)
        for batch in batches:
            for text, owner, copies in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                trie.insert(last := text.as_py(), owner, copies)
                if trie.held > TRIE_BYTES:
                    yield from _batches(trie.give_up(before=last), digest=True)
        yield from _batches(trie.give_up(), digest=True)

    texts = docs.select(text_or_empty("text").cast("binary").alias("text"), F.col("doc_id").cast("long").alias("doc_id"))
    local = texts.mapInArrow(local_groups, "text binary, owner bigint, copies bigint")
    dealt = local.repartition(F.octet_length("text"), F.xxhash64("text")).sortWithinPartitions("text")
    return dealt.mapInArrow(joined_groups, "text_sha256 string, owner bigint, copies bigint")


def with_owner(docs: DataFrame, names: dict[str, str], keep: str = "largest") -> DataFrame:
    """``docs`` with the digest, owner and group size of each row's text, under the given names."""
    groups = copy_groups(docs, keep).select(F.col("text_sha256").alias(names["digest"]), "owner", "copies")
    groups = groups.withColumnsRenamed({"owner": names["owner"], "copies": names["copies"]})
    marked = docs.withColumn(names["digest"], F.sha2(text_or_empty("text"), 256)).join(groups, names["digest"], "left")
    alone = F.col(names["copies"]).isNull()
    return marked.withColumns(
        {
            names["owner"]: F.when(alone, F.col("doc_id")).otherwise(F.col(names["owner"])),
            names["copies"]: F.coalesce(names["copies"], F.lit(1)),
        }
    )


def without_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """One row of each text, with the columns of ``docs``."""
    names = dict(zip(("digest", "owner", "copies"), free_names(docs, "_digest", "_owner", "_copies")))
    owners = with_owner(docs, names, keep).where(F.col("doc_id").eqNullSafe(F.col(names["owner"])))
    alone = owners.where(F.col(names["copies"]) == 1)
    # Only here can rows repeat both id and text.
    first = owners.where(F.col(names["copies"]) > 1).dropDuplicates(["doc_id", names["digest"]])
    return alone.unionByName(first).select(*docs.columns)


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays for its text.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    marked = with_owner(docs, {"digest": "text_sha256", "owner": "keep_id", "copies": "group_size"})
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return marked.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
