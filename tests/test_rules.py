"""Edge cases of the parsing rules and warehouse transforms on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark import session
from tallyspark.catalog import Warehouse
from tallyspark.functions.parsing import lenient_timestamp, name_part, parse_price
from tallyspark.plans import customers, warehouse


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_lenient_dates(spark):
    session.prepare(spark)
    good = ["2024-03-07", "2024-3-7", "2024-Mar-07", " 2024-mar-7 ", "2024-MARCH-07", "\t2024-03-07\n"]
    bad = ["2024/03/07", "2024-02-30", "2024-03-07 10:00:00", "", None, "24-03-07", "2024-Sept-07", "2024-13-01"]
    rows = _one_col(spark, good + bad).select("s", lenient_timestamp("s").alias("t")).collect()
    got = {r.s: r.t for r in rows}
    for g in good:
        assert got[g] == dt.datetime(2024, 3, 7), g
    for b in bad:
        assert got[b] is None, b


def test_prices(spark):
    kept = {"12.5": 12.5, "-4": -4.0, "1e3": 1000.0, " 12 ": 12.0, ".5": 0.5, "0.2e2": 20.0, "+7": 7.0}
    dropped = ["12$", "$12", "1,200", "12d", "12f", "N/A", "", None, "1.2.3", "e3"]
    rows = _one_col(spark, list(kept) + dropped).select("s", parse_price("s").alias("p")).collect()
    got = {r.s: r.p for r in rows}
    for text, value in kept.items():
        assert got[text] == value, text
    for text in dropped:
        assert got[text] is None, text


def test_special_prices(spark):
    rows = _one_col(spark, ["NaN", "-infinity", "Infinity"]).select(parse_price("s").alias("p")).collect()
    values = [r.p for r in rows]
    assert values[0] != values[0]
    assert values[1] == float("-inf") and values[2] == float("inf")


def test_name_pieces(spark):
    rows = _one_col(spark, ["A", "A B C", "A  B", "", None]).select(
        "s", name_part("s", 0).alias("f"), name_part("s", 1).alias("l")
    ).collect()
    got = {r.s: (r.f, r.l) for r in rows}
    assert got["A"] == ("A", None)
    assert got["A B C"] == ("A", "B")
    assert got["A  B"] == ("A", "")
    assert got[""] == ("", None)
    assert got[None] == (None, None)


def _bronze_sales(spark):
    rows = [
        ("1", "2022-08-09", "TV", "10", "sales/2022-08-09/a.csv"),
        ("1", "2022-08-09", "TV", "10", "sales/2022-08-09/a.csv"),
        ("2", "2022/08/09", "TV", "12.5", "sales/2022-08-09/a.csv"),
        ("3", "2022-08-09", "TV", "12$", "sales/2022-08-09/a.csv"),
        (None, None, None, None, "sales/2022-08-10/b.csv"),
        (" 4", "2022-Aug-10", "Phone", "  ", "sales/2022-08-10/b.csv"),
    ]
    return spark.createDataFrame(rows, "CustomerId string, PurchaseDate string, Product string, Price string, source_file string")


def test_silver_sales_append_and_overwrite(spark):
    wh = Warehouse.fresh(spark, "t")
    warehouse.load_bronze_sales(wh, _bronze_sales(spark))
    warehouse.run_silver_sales(wh)
    first = warehouse.silver_sales_table(wh).collect()
    assert len(first) == 3  # the exact repeat stays, the bad date stays with NULL
    assert sum(r.purchase_date is None for r in first) == 1
    warehouse.run_silver_sales(wh)
    assert warehouse.silver_sales_table(wh).count() == 6
    warehouse.run_silver_sales(wh, mode="overwrite")
    assert warehouse.silver_sales_table(wh).count() == 3
    quarantine = {(r.CustomerId, r.reason) for r in wh.table("silver", "sales_quarantine").collect()}
    assert quarantine == {("3", "bad_price"), (None, "missing_price"), (" 4", "missing_price")}


def test_silver_profiles_fail_before_replacing(spark):
    wh = Warehouse.fresh(spark, "t")
    good = spark.createDataFrame(
        [("a@x", "A B C", "S", "1990-01-02", "1")], "email string, full_name string, state string, birth_date string, phone_number string"
    )
    warehouse.run_silver_profiles(wh, good)
    bad = spark.createDataFrame(
        [("b@x", "B", "S", "bad", "2")], "email string, full_name string, state string, birth_date string, phone_number string"
    )
    with pytest.raises(Exception):
        warehouse.run_silver_profiles(wh, bad)
    rows = wh.table("silver", "user_profiles").collect()
    assert [(r.email, r.first_name, r.last_name) for r in rows] == [("a@x", "A", "B")]


def test_gold_profile_values_win(spark):
    cust = spark.createDataFrame(
        [
            ("1", "Ann", "Lee", "a@x", None, "CA"),
            ("2", "Bo", "Ray", "b@x", None, "NY"),
            ("3", "Cy", "Moe", None, None, "TX"),
            ("4", "Di", "Fox", "D@x", None, "WA"),
        ],
        "client_id string, first_name string, last_name string, email string, registration_date timestamp, state string",
    )
    prof = spark.createDataFrame(
        [
            ("a@x", "Anna", None, "", dt.date(1990, 1, 1), "p1"),
            ("b@x", "", "Roy", None, None, "p2"),
            ("b@x", "", "Roy", None, None, "p3"),
            (None, "Zed", "Q", "ZZ", None, "p4"),
            ("d@x", "Dee", "F", "OR", None, "p5"),
        ],
        "email string, first_name string, last_name string, state string, birth_date date, phone_number string",
    )
    rows = warehouse.enrich_customers(cust, prof).collect()
    by = {}
    for r in rows:
        by.setdefault(r.client_id, []).append(r)
    assert (by["1"][0].first_name, by["1"][0].last_name, by["1"][0].state) == ("Anna", "Lee", "")
    assert len(by["2"]) == 2 and {r.first_name for r in by["2"]} == {""}
    assert by["3"][0].profile_email is None and by["3"][0].first_name == "Cy"
    assert by["4"][0].profile_email is None  # email case differs: no match
    assert len(rows) == 5


def _drops(spark, rows):
    return spark.createDataFrame(
        rows, "Id string, FirstName string, LastName string, Email string, RegistrationDate string, State string, source_file string"
    )


def test_latest_upsert_is_idempotent_and_takes_latest(spark):
    d1 = _drops(spark, [("1", "A", "L", "a@x", "2022-01-01", "CA", "customers/2022-08-01/c.csv")])
    d2 = _drops(spark, [
        ("1", "A", "L", "a@x", "2022-01-01", "NY", "customers/2022-08-02/c.csv"),
        ("1", "A", "L", "b@x", "2022-01-01", "WA", "customers/2022-08-02/c.csv"),
        ("2", None, None, None, None, None, "customers/2022-08-02/c.csv"),
    ])
    state = customers.merge_drops(None, customers.drop_rows(d1))
    state = customers.merge_drops(state, customers.drop_rows(d2))
    again = customers.merge_drops(state, customers.drop_rows(d2))
    a = sorted((r.client_id, r.email, r.state, str(r.last_seen_day)) for r in state.collect())
    b = sorted((r.client_id, r.email, r.state, str(r.last_seen_day)) for r in again.collect())
    assert a == b == [("1", "b@x", "WA", "2022-08-02"), ("2", None, None, "2022-08-02")]


def test_history_versions(spark):
    d = _drops(spark, [
        ("1", "A", "L", "a@x", "2022-01-01", "CA", "customers/2022-08-01/c.csv"),
        ("1", "A", "L", "a@x", "2022-01-01", "CA", "customers/2022-08-02/c.csv"),
        ("1", "A", "L", "a@x", "2022-01-01", "NY", "customers/2022-08-03/c.csv"),
        ("1", "A", "L", "a@x", "2022-01-01", "CA", "customers/2022-08-04/c.csv"),
    ])
    rows = sorted(customers.customer_versions(d).collect(), key=lambda r: r.valid_from)
    assert [(r.state, str(r.valid_from), str(r.valid_to), r.is_current) for r in rows] == [
        ("CA", "2022-08-01", "2022-08-03", False),
        ("NY", "2022-08-03", "2022-08-04", False),
        ("CA", "2022-08-04", "None", True),
    ]


def test_incremental_silver_restart(spark, scratch):
    bronze = _bronze_sales(spark)
    root = f"{scratch}/inc"
    first = bronze.where(F.col("source_file").contains("2022-08-09"))
    warehouse.run_silver_sales_incremental(spark, first, root)
    # A run that stops after writing rows but before recording its files leaves nothing visible.
    orphan = warehouse.clean_sales(bronze).withColumn("purchase_day", F.to_date("purchase_date")).withColumn(
        "batch_id", F.lit("stopped")
    )
    orphan.write.mode("append").partitionBy("purchase_day", "batch_id").parquet(f"{root}/sales")
    assert warehouse.incremental_silver_table(spark, root).count() == 3
    final = warehouse.run_silver_sales_incremental(spark, bronze, root)
    assert final.count() == warehouse.clean_sales(bronze).count()
    again = warehouse.run_silver_sales_incremental(spark, bronze, root)
    assert again.count() == warehouse.clean_sales(bronze).count()
