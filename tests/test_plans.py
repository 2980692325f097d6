"""Physical plans: pushdown, pruning, top-k, group limits, no Python UDFs or cartesian products."""

from __future__ import annotations

import pytest

from tallyspark.catalog import Warehouse
from tallyspark.plans import rental_analytics, rentals, sales_analytics, warehouse

from .conftest import tables_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        rentals.top_actors_by_rentals_df,
        rentals.top_category_by_revenue_df,
        rental_analytics.category_revenue_monthly,
        sales_analytics.daily_revenue_by_product,
        sales_analytics.product_price_stats,
    ],
)
def test_no_python_or_cartesian(spark, query):
    plan = plan_of(query(spark, tables_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_are_pruned(spark):
    df = rentals.top_actors_by_rentals_df(spark, tables_dir("sf0.001"))
    plan = plan_of(df)
    # rental is read for its copy id only, film for its id only
    assert "rental.parquet], PartitionFilters: [], PushedFilters: [IsNotNull(inventory_id)], ReadSchema: struct<inventory_id:bigint>" in plan
    assert "ReadSchema: struct<film_id:bigint>" in plan
    assert "description" not in plan


def test_top_k_uses_take_ordered(spark):
    plan = plan_of(rentals.top_actors_by_rentals_sql(spark, tables_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_top_per_group_limits_before_shuffle(spark):
    df = rental_analytics.top_films_per_category(spark, tables_dir("sf0.001"))
    df._jdf.queryExecution().executedPlan()
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_day_range_reads_only_its_partitions(spark):
    wh = Warehouse.fresh(spark, "plan")
    warehouse.load_bronze_sales(wh, warehouse.bronze_sales_frame(spark, tables_dir("sf0.001")))
    warehouse.run_silver_sales(wh)
    df = warehouse.sales_between_days(wh.table("silver", "sales"), "2022-08-09", "2022-08-11")
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(purchase_day" in plan
    # only the three requested day folders are listed
    assert "InMemoryFileIndex(3 paths)" in plan
