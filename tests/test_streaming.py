"""Streaming jobs on small built file drops, with a restart between drops."""

from __future__ import annotations

import datetime as dt
import json

from tallyspark import schemas
from tallyspark.sources import files
from tallyspark.streaming import api_landing, rentals, silver_sales


def _await(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


def test_silver_sales_stream_counts_each_file_once(spark, scratch):
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/silver", f"{scratch}/ckpt"
    cols = "CustomerId string, PurchaseDate string, Product string, Price string"
    first = spark.createDataFrame([("1", "2022-08-09", "TV", "10"), ("1", "2022-08-09", "TV", "10"), ("2", "x", "TV", "12$")], cols)
    files.write_csv(first, f"{landing}/2022-08-09")
    _await(silver_sales.start_silver_sales_stream(spark, landing, target, ckpt))
    # a late file for an earlier day lands after the restart
    late = spark.createDataFrame([("3", "2022-08-01", "Fan", " 7 ")], cols)
    files.write_csv(late, f"{landing}/2022-08-01")
    _await(silver_sales.start_silver_sales_stream(spark, landing, target, ckpt))
    _await(silver_sales.start_silver_sales_stream(spark, landing, target, ckpt))
    rows = sorted((r.client_id, r.price) for r in silver_sales.read_silver_sales(spark, target).collect())
    assert rows == [("1", 10.0), ("1", 10.0), ("3", 7.0)]


def _rental_rows(spark, rows):
    return spark.createDataFrame(
        rows,
        "rental_id bigint, rental_date timestamp, inventory_id bigint, customer_id bigint, return_date timestamp, "
        "staff_id bigint, last_update timestamp",
    )


def test_hourly_rentals_lateness(spark, scratch):
    h = dt.datetime(2022, 6, 1, 10, 15)
    inv = spark.createDataFrame([(1, 100, 1), (2, 100, 2)], "inventory_id bigint, film_id bigint, store_id bigint")
    drop1 = _rental_rows(spark, [
        (1, h, 1, 7, None, 1, h),
        (2, h, 2, 7, None, 1, h + dt.timedelta(hours=48)),  # on time: 48h after the hour closed
        (9, h, 99, 7, None, 1, h),  # unknown copy
    ])
    drop2 = _rental_rows(spark, [
        (1, h, 1, 7, None, 1, h),  # a copy of rental 1
        (3, h, 1, 7, None, 1, h + dt.timedelta(hours=50)),  # too late
    ])
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    schema = drop1.schema
    for drop in (drop1, drop2):
        drop.write.mode("append").parquet(landing)
        _await(rentals.start_hourly_rentals(spark, spark.readStream.schema(schema).parquet(landing), inv, out, ckpt))
    got = sorted((r.store_id, r.rentals) for r in rentals.hourly_rentals_result(spark, out).collect())
    assert got == [(1, 1), (2, 1)]
    late = [r.rental_id for r in spark.read.parquet(f"{out}/late_rows").collect()]
    assert late == [3]


def test_late_files_still_count(spark, scratch):
    """Payments out of order and on-time rentals in late files count once each."""
    from decimal import Decimal

    t = dt.datetime(2022, 6, 20, 12)
    cols = "payment_id bigint, rental_id bigint, amount decimal(5,2), payment_date timestamp"
    old = t - dt.timedelta(days=10)
    h = dt.datetime(2022, 6, 1, 10, 15)
    payments = [[(1, 10, Decimal("1.00"), t)], [(2, 10, Decimal("1.00"), old)], [(2, 10, Decimal("1.00"), old)]]
    rows = [[(1, t, 1, 7, None, 1, t)], [(2, h, 1, 7, None, 1, h)], [(2, h, 1, 7, None, 1, h)]]
    lookup = spark.createDataFrame([(10, 1)], "rental_id bigint, category_id bigint")
    inv = spark.createDataFrame([(1, 100, 1)], "inventory_id bigint, film_id bigint, store_id bigint")
    for paid, rented in zip(payments, rows):
        drop, rental = spark.createDataFrame(paid, cols), _rental_rows(spark, rented)
        drop.write.mode("append").parquet(f"{scratch}/p")
        rental.write.mode("append").parquet(f"{scratch}/r")
        stream = spark.readStream.schema(drop.schema).parquet(f"{scratch}/p")
        _await(rentals.start_category_daily_revenue(spark, stream, lookup, f"{scratch}/po", f"{scratch}/pc"))
        stream = spark.readStream.schema(rental.schema).parquet(f"{scratch}/r")
        _await(rentals.start_hourly_rentals(spark, stream, inv, f"{scratch}/ro", f"{scratch}/rc"))
    assert sum(r.revenue for r in rentals.category_daily_revenue_result(spark, f"{scratch}/po").collect()) == 2
    assert sorted(r.rentals for r in rentals.hourly_rentals_result(spark, f"{scratch}/ro").collect()) == [1, 1]


def test_payment_stream_dedup(spark, scratch):
    lookup = spark.createDataFrame([(10, 1), (10, 2), (11, 1)], "rental_id bigint, category_id bigint")
    cols = "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, amount decimal(5,2), payment_date timestamp"
    t = dt.datetime(2022, 6, 1, 12)
    from decimal import Decimal

    p1 = spark.createDataFrame([(1, 1, 1, 10, Decimal("2.50"), t), (2, 1, 1, 11, Decimal("1.00"), t)], cols)
    p2 = spark.createDataFrame([(1, 1, 1, 10, Decimal("2.50"), t), (3, 1, 1, None, Decimal("9.00"), t)], cols)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for drop in (p1, p2):
        drop.write.mode("append").parquet(landing)
        _await(rentals.start_category_daily_revenue(spark, spark.readStream.schema(p1.schema).parquet(landing), lookup, out, ckpt))
    got = sorted((r.category_id, float(r.revenue)) for r in rentals.category_daily_revenue_result(spark, out).collect())
    assert got == [(1, 3.5), (2, 2.5)]


def test_api_landing_emits_each_feed_day_once(spark, scratch):
    t0 = dt.datetime(2022, 8, 10, 1)
    page = json.dumps([{"client": "A", "purchase_date": "2022-08-09", "product": "TV", "price": 3}])

    def rows(items):
        return spark.createDataFrame(
            [(pid, feed, "2022-08-09", p, a, s, b, t0 + dt.timedelta(seconds=pid)) for pid, feed, p, a, s, b in items],
            schemas.API_RESPONSE,
        )

    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    drops = [
        rows([(1, "f1", 1, 1, 200, page), (2, "f2", 1, 1, 503, "{}")]),
        rows([(1, "f1", 1, 1, 200, page), (3, "f1", 2, 1, 404, "{}"), (4, "f2", 1, 2, 503, "{}"), (5, "f2", 1, 3, 503, "{}")]),
        rows([(3, "f1", 2, 1, 404, "{}")]),
    ]
    for drop in drops:
        drop.write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schemas.API_RESPONSE).parquet(landing)
        _await(api_landing.start_api_landing(spark, stream, out, ckpt))
    recs = api_landing.landed_records(spark, out).collect()
    assert [(r.feed, r.page, r.client, r.price) for r in recs] == [("f1", 1, "A", 3.0)]
    assert [r.feed for r in api_landing.failed_feed_days(spark, out).collect()] == ["f2"]


def test_paging_decision_waits_for_missing_pages():
    ok = {"page_id": 1, "page": 1, "attempt": 1, "status": 200, "body": "[1]"}
    assert api_landing.decide([ok])[0] == "waiting"
    retry = {"page_id": 2, "page": 2, "attempt": 1, "status": 429, "body": "{}"}
    assert api_landing.decide([ok, retry])[0] == "waiting"
    end = {"page_id": 3, "page": 2, "attempt": 2, "status": 200, "body": "[]"}
    assert api_landing.decide([ok, retry, end]) == ("done", [(1, ["1"])])
    broken = {"page_id": 4, "page": 2, "attempt": 2, "status": 200, "body": None}
    assert api_landing.decide([ok, retry, broken])[0] == "failed"
