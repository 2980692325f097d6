"""Fill-in-the-middle outputs against a plain version that works on whole texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from tallyspark.llm import fill_in_middle

TEXTS = [None, "", "\n", "one line", "a\nb\nc\n", "é\n\n日本\nend", "holds <P> a mark\n", "\n".join(f"line {i} ü" for i in range(40))]
TEXTS += ["long " * 700_000 + "\nend", "\n".join(["short"] * 60_000)]


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(units)
    if not text or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    spm = h[3] % 100 < 50
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, "spm" if spm else "psm", len(prefix), len(middle), output


@pytest.fixture(scope="module")
def rows():
    # Every text under several ids; one row is there three times, and two texts share an id.
    given = [(i + 100 * k, text) for k in range(4) for i, text in enumerate(TEXTS[:8])] + list(enumerate(TEXTS))[8:]
    return given + [(7, TEXTS[7])] * 2 + [(4, "another text\nof this id"), (None, "no id\n"), (None, None)]


def test_outputs_and_restored_texts(spark, rows):
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, position int")
    found = fill_in_middle.assemble(fill_in_middle.output_pieces(docs)).collect()
    assert Counter(map(tuple, found)) == Counter((i, *plain_version(i, t), t or "") for i, t in rows)


def test_document_digests(spark, rows, scratch):
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    expected = Counter()
    for i, t in rows:
        *cut, output = plain_version(i, t)
        expected[(i, *cut, hashlib.sha256(output.encode()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest())] += 1
    assert Counter(map(tuple, fill_in_middle.document_digests(spark, scratch).collect())) == expected


def test_rates_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows[:8], "doc_id bigint, text string")
    none = fill_in_middle.Rates(transformed=0)
    assert {r.form for r in fill_in_middle.assemble(fill_in_middle.output_pieces(docs, rates=none)).collect()} == {"plain"}
    assert fill_in_middle.assemble(fill_in_middle.output_pieces(docs.limit(0))).count() == 0


def test_pieces_end_with_lines():
    text = b"".join(b"%d\n" % i for i in range(40_000)) + b"x" * 200_000
    pieces = list(fill_in_middle.pieces_of(text))
    assert b"".join(pieces) == text and max(map(len, pieces)) <= fill_in_middle.PIECE_BYTES
    assert all(p.endswith(b"\n") for p in pieces[:3])
