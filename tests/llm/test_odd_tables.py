"""Operators that drop documents, on empty tables, clashing column names, repeated rows and very long texts."""

from __future__ import annotations

import pytest

from tallyspark.llm import decontamination, exact_dedup, near_dedup

# Every name that an operator adds for a while, in another case or as it is.
EXTRA = ["_ID", "_text", "_Digest", "_owner", "_COPIES", "_Overlap", "component", "position", "owner"]
SCHEMA = "doc_id bigint, text string, " + ", ".join(f"{name} string" for name in EXTRA)
PASSAGE = "one two three four five six seven eight nine ten"


@pytest.fixture(params=["exact", "near", "contaminated"])
def drop(request, spark):
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string")
    return {
        "exact": lambda docs: exact_dedup.without_copies(docs, keep="smallest"),
        "near": near_dedup.without_near_copies,
        "contaminated": lambda docs: decontamination.without_contaminated(docs, benchmark),
    }[request.param]


def test_other_columns_and_clean_rows_stay(spark, drop):
    long = " ".join(f"w{i}" for i in range(300_000))
    rows = [(0, None), (1, "alone"), (2, long)]
    docs = spark.createDataFrame([(i, t, *EXTRA) for i, t in rows], SCHEMA)
    kept = drop(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))
    assert drop(docs.limit(0)).count() == 0


def test_copies_and_passages_go(spark, drop):
    # Rows 4 are equal in all columns, and the longest text is there twice.
    long = " ".join(f"w{i}" for i in range(300_000)) + " " + PASSAGE
    rows = [(3, long), (4, PASSAGE), (4, PASSAGE), (5, long), (6, PASSAGE), (7, "clean text")]
    docs = spark.createDataFrame([(i, t, *EXTRA) for i, t in rows], SCHEMA)
    kept = {r.doc_id for r in drop(docs).collect()}
    assert 7 in kept and not kept & {5, 6}
