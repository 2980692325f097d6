"""Stored customer tables: merging drops by key."""

from __future__ import annotations

import os

import pytest

from tallyspark.catalog import Warehouse
from tallyspark.plans import customers

SCHEMA = "Id string, FirstName string, LastName string, Email string, RegistrationDate string, State string, source_file string"


def drop(spark, day, *rows):
    return spark.createDataFrame([(i, "A", "L", None, "2022-01-01", state, f"customers/{day}/c.csv") for i, state in rows], SCHEMA)


@pytest.fixture
def house(spark):
    return Warehouse.fresh(spark, "merges")


def files(table):
    """The data files of each bucket."""
    found: dict[str, set[str]] = {}
    for name in table.spark.table(table.name).inputFiles():
        found.setdefault(os.path.basename(os.path.dirname(name)), set()).add(name)
    return found


def test_a_drop_rewrites_only_the_buckets_of_its_customers(spark, house):
    table = customers.latest_table(spark, house.name("silver", "latest"), house.location("silver", "latest"))
    assert table.rows().count() == 0
    customers.merge_latest(table, drop(spark, "2022-08-01", *[(str(i), "CA") for i in range(100)]))
    before = files(table)
    touched = customers.merge_latest(table, drop(spark, "2022-08-02", ("7", "NY"), ("7", "NV")))
    after = files(table)
    assert len(before) == 8 and len(touched) == 1
    assert {b for b in after if after[b] != before[b]} == {f"bucket={touched[0]}"}
    rows = {r.client_id: (r.state, str(r.last_seen_day)) for r in table.rows().collect()}
    assert len(rows) == 100 and rows["7"] == ("NY", "2022-08-02") and rows["8"] == ("CA", "2022-08-01")
    # The same drop again, and one without rows.
    customers.merge_latest(table, drop(spark, "2022-08-02", ("7", "NY"), ("7", "NV")))
    assert customers.merge_latest(table, drop(spark, "2022-08-03", ("1", "CA")).limit(0)) == []
    assert {r.client_id: (r.state, str(r.last_seen_day)) for r in table.rows().collect()} == rows


def test_a_change_closes_the_current_version(spark, house):
    table = customers.history_table(spark, house.name("silver", "history"), house.location("silver", "history"))
    drops = [
        drop(spark, "2022-08-01", ("1", "CA"), ("2", None), (None, "CA")),
        drop(spark, "2022-08-02", ("1", "CA"), ("2", None)),
        drop(spark, "2022-08-03", ("1", "NY"), ("2", None)),
        drop(spark, "2022-08-04", ("1", "CA")),
    ]
    for one in [*drops, drops[1], drops[3]]:
        customers.merge_history(table, one)
    rows = sorted((r.client_id or "", r.state, str(r.valid_from), str(r.valid_to), r.is_current) for r in table.rows().collect())
    assert rows == [
        ("", "CA", "2022-08-01", "None", True),
        ("1", "CA", "2022-08-01", "2022-08-03", False),
        ("1", "CA", "2022-08-04", "None", True),
        ("1", "NY", "2022-08-03", "2022-08-04", False),
        ("2", None, "2022-08-01", "None", True),
    ]


def test_a_stopped_merge_leaves_the_rows_and_can_be_repeated(spark, house):
    table = customers.latest_table(spark, house.name("silver", "stopped"), house.location("silver", "stopped"))
    customers.merge_latest(table, drop(spark, "2022-08-01", ("1", "CA")))

    def fails(stored, new):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        table.merge(customers.drop_rows(drop(spark, "2022-08-02", ("1", "NY"))), fails)
    assert [r.state for r in table.rows().collect()] == ["CA"]
    customers.merge_latest(table, drop(spark, "2022-08-02", ("1", "NY")))
    assert [r.state for r in table.rows().collect()] == ["NY"]
