"""Table versions, failed steps of the daily refresh, and the jobs over delivered files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.catalog import Warehouse
from tallyspark.plans import warehouse

SALES = "CustomerId string, PurchaseDate string, Product string, Price string"
CUSTOMERS = "Id string, FirstName string, LastName string, Email string, RegistrationDate string, State string"


@pytest.fixture
def wh(spark):
    return Warehouse.fresh(spark, "test")


def numbers(spark, n):
    return spark.range(n).select(F.col("id").alias("x"), (F.col("id") % 2).alias("p"))


@pytest.mark.parametrize("step", ["_new_version", "_point"])
def test_a_stopped_replace_leaves_the_old_table(spark, wh, monkeypatch, step):
    wh.replace("silver", "t", numbers(spark, 4), partition_by=["p"])

    def stopped(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(wh, step, stopped)
    with pytest.raises(KeyboardInterrupt):
        wh.replace("silver", "t", numbers(spark, 9), partition_by=["p"])
    assert wh.table("silver", "t").count() == 4


def test_a_failed_write_leaves_the_old_table_and_schemas_may_change(spark, wh):
    wh.replace("silver", "t", numbers(spark, 4), partition_by=["p"])
    old = wh.table("silver", "t")
    with pytest.raises(Exception, match="made up"):
        wh.replace("silver", "t", numbers(spark, 4).withColumn("x", F.raise_error(F.lit("made up"))))
    assert wh.table("silver", "t").count() == 4
    wh.replace("silver", "t", spark.range(2).select(F.lit("a").alias("name")))
    assert [tuple(r) for r in wh.table("silver", "t").collect()] == [("a",), ("a",)]
    # A reader of the old version goes on.
    assert old.count() == 4


def test_appends_and_reads_of_single_partitions(spark, wh):
    wh.replace("silver", "t", numbers(spark, 4), partition_by=["p"])
    wh.insert("silver", "t", numbers(spark, 3).select("p", "x"))
    assert sorted(r.x for r in wh.table("silver", "t").where("p = 0").collect()) == [0, 0, 2, 2]


def refresh(spark, wh, folder, price="5", birth="2000-02-03"):
    sales = spark.createDataFrame([("1", "2022-08-09", "tv", price)], SALES)
    if price is None:
        sales = sales.withColumn("Product", F.raise_error(F.lit("bad sales file")))
    customers = spark.createDataFrame([("1", "A", "B", "a@x", "2022-8-1", "Ohio")], CUSTOMERS)
    spark.createDataFrame([("a@x", "Ann Bo", birth)], "email string, full_name string, birth_date string").write.json(folder)
    return warehouse.daily_refresh(wh, sales, customers, folder, sales_mode="overwrite")


def test_other_branches_go_on_after_a_failure(spark, wh, scratch):
    assert [r.first_name for r in refresh(spark, wh, f"{scratch}/1").collect()] == ["Ann"]
    # Bad sales stop neither customers nor gold, and silver sales stay.
    before = wh._version("gold", "user_profiles_enriched")
    with pytest.raises(ExceptionGroup) as failed:
        refresh(spark, wh, f"{scratch}/2", price=None)
    assert len(failed.value.exceptions) == 1
    assert wh._version("gold", "user_profiles_enriched") != before
    assert [r.price for r in warehouse.silver_sales_table(wh).collect()] == [5.0]
    # Bad profiles stop gold, but not sales.
    before = wh._version("gold", "user_profiles_enriched")
    with pytest.raises(ExceptionGroup):
        refresh(spark, wh, f"{scratch}/3", price="6", birth="no date")
    assert wh._version("gold", "user_profiles_enriched") == before
    assert [r.price for r in warehouse.silver_sales_table(wh).collect()] == [6.0]
