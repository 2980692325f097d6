"""Merkle manifests against a tree that is built in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from tallyspark.llm import merkle_manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, more=0):
    doc_id, source, lang, n_chars, text = row
    values = (doc_id, source, lang, None if n_chars is None else n_chars + more, text)
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves):
    """Root and, for each leaf, the (before, after) siblings of every level."""
    nodes, proofs, at = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place - place % 2 : place - place % 2 + 2]
            proofs[i].append(("".join(run[: place % 2]), "".join(run[place % 2 + 1 :])))
        at = [place // 2 for place in at]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def plain_manifest(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    built = []
    for name in names:
        ordered = sorted(trees[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        built.append((ordered, *plain_tree([leaf_of(r) for r in ordered])))
    root, upper = plain_tree([subroot for _, subroot, _ in built])
    found = []
    for (ordered, subroot, proofs), over in zip(built, upper):
        for row, proof in zip(ordered, proofs):
            altered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            folded = leaf_of(row, int(altered))
            for before, after in proof + over:
                folded = digest(before, folded, after)
            siblings = digest(*[before + after for before, after in proof + over])
            found.append((row[0], leaf_of(row), subroot, root, siblings, folded, folded == root))
    return found


def in_order(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_manifest_equals_a_plain_tree(spark, scratch, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    # Sizes of 1, 2, 3, 8 and 13 leaves; rows that differ only in NULL or empty fields, and one that is repeated.
    rows = [(i, f"s{i % 3}", "en", i * 10, f"text {i}") for i in range(13)]
    rows += [(20 + i, None, "", None, "é") for i in range(8)] + [(30, "s", None, 1, None), (31, "s", "zü", 1, ""), (32, "", "zü", 1, "")]
    rows += [(40, None, "de", 2, "x"), (40, None, "de", 2, "x"), (None, None, "de", 2, "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    found = merkle_manifest.document_manifest(spark, scratch).collect()
    assert in_order(found) == in_order(plain_manifest(rows))
    assert {r.verified for r in found} == {True, False}


@pytest.mark.parametrize("n", [0, 1])
def test_empty_tables_and_single_rows(spark, scratch, n):
    rows = [(5, "s", "en", 3, "abc")][:n]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    found = merkle_manifest.document_manifest(spark, scratch).collect()
    assert in_order(found) == in_order(plain_manifest(rows) if n else [])
    assert all(r.leaf == r.subroot == r.root for r in found)
