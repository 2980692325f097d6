"""Star schema and retention on hand-made sales."""

from __future__ import annotations

from datetime import date, datetime

from tallyspark.catalog import Warehouse
from tallyspark.plans import retention, star_schema

SALES = "client_id string, purchase_date timestamp, product_name string, price double"
VERSIONS = "client_id string, state string, valid_from date, valid_to date, is_current boolean"


def test_sales_keep_the_customer_of_their_day(spark):
    versions = [
        ("1", "CA", date(2022, 8, 3), date(2022, 8, 5), False),
        ("1", "NY", date(2022, 8, 5), None, True),
        ("2", None, date(2022, 8, 1), None, True),
    ]
    sales = [
        ("1", datetime(2022, 8, 1), " TV ", 1.0),
        ("1", datetime(2022, 8, 4, 23, 59), "tv", 2.0),
        ("1", datetime(2022, 8, 5), None, 3.0),
        ("1", None, "tv", 4.0),
        ("2", datetime(2022, 8, 5), "tv", 5.0),
        ("9", datetime(2022, 8, 5), "tv", 6.0),
        (None, None, None, 7.0),
        (None, None, None, 7.0),
    ]
    house = Warehouse.fresh(spark, "star")
    star_schema.build(spark, house, spark.createDataFrame(sales, SALES), spark.createDataFrame(versions, VERSIONS))
    rows = sorted(tuple(r) for r in star_schema.sales_with_dimensions(house).select("price", "state", "version_from", "product").collect() if r.price < 7)
    third, fifth = date(2022, 8, 3), date(2022, 8, 5)
    assert rows == [
        (1.0, "CA", third, "tv"),
        (2.0, "CA", third, "tv"),
        (3.0, "NY", fifth, None),
        (4.0, "NY", fifth, "tv"),
        (5.0, None, date(2022, 8, 1), "tv"),
        (6.0, None, None, "tv"),
    ]
    assert house.table("gold", "fact_sales").count() == star_schema.sales_with_dimensions(house).count() == 8
    assert house.table("gold", "dim_product").count() == 2


def test_retention_has_weeks_without_purchases(spark):
    monday = datetime(2022, 8, 1)
    sales = [
        ("1", monday, "a", 2.0),
        ("1", datetime(2022, 8, 7, 23, 59), "a", 3.0),
        ("1", datetime(2022, 8, 15), "a", -1.0),
        ("2", monday, "a", 1.0),
        ("3", datetime(2022, 8, 16), "a", 4.0),
        (None, monday, "a", 9.0),
        ("4", None, "a", 9.0),
    ]
    rows = sorted(tuple(r) for r in retention.cohort_retention(spark.createDataFrame(sales, SALES)).collect())
    first = date(2022, 8, 1)
    assert rows == [(first, 0, 2, 2, 1.0, 6.0), (first, 1, 2, 0, 0.0, 0.0), (first, 2, 2, 1, 0.5, -1.0), (date(2022, 8, 15), 0, 1, 1, 1.0, 4.0)]
    assert retention.cohort_retention(spark.createDataFrame([], SALES)).collect() == []
