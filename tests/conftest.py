"""Shared fixtures: one local Spark session and the delivered test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets (and the small
``odd`` set with NULLs, repeats and repeated keys next to them) comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import glob
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    base = data_root().rstrip("/")
    direct = os.path.join(base, name)
    if os.path.isdir(direct):
        return direct
    return os.path.join(os.path.dirname(base), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tallyspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyspark-test-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tallyspark-scratch-")


def duck_rows(tables: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.replace(tzinfo=None)
        text = v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
        return text[:-9] if text.endswith(" 00:00:00") else text
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_rows, expected_rows, rel=1e-7):
    """Multiset equality with a relative tolerance on floating point values."""
    got, want = normalized(spark_rows), normalized(expected_rows)
    if got == want:
        return
    only_got, only_want = got - want, want - got
    # Pair leftovers by their non-float parts and compare floats with tolerance.
    def key(t):
        return tuple(x for x in t if not isinstance(x, float))

    pool = {}
    for t, n in only_want.items():
        pool.setdefault(key(t), []).extend([t] * n)
    for t, n in only_got.items():
        for _ in range(n):
            cands = pool.get(key(t), [])
            match = None
            for c in cands:
                if all(
                    (a == b) or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=rel, abs_tol=1e-9))
                    for a, b in zip(t, c)
                ):
                    match = c
                    break
            assert match is not None, f"unexpected row {t}; missing e.g. {list(only_want)[:3]}"
            cands.remove(match)
    left = [c for cs in pool.values() for c in cs]
    assert not left, f"missing rows, e.g. {left[:3]}"
