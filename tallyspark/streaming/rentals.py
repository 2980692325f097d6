"""Streaming rental counts and running category revenue.

``start_hourly_rentals`` counts distinct on-time rentals per store and hour.
A row is on time when it arrives (last_update) at most 48 hours after its
hour closes; later rows go to a separate late-row output.

``start_category_daily_revenue`` attributes payments to film categories through
static lookups.

Both write each micro-batch's distinct rows once per batch id and count or sum them
when the result is read, where rows delivered again in another batch fall away. No
watermark is needed, so a row counts however late its file arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import session
from ..plans.rental_analytics import distinct_rentals
from .sinks import batch_partitioned_writer

# How long after its hour closes a rental row is still counted.
ALLOWED_LATENESS = "48 hours"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_hourly_rentals(
    spark: SparkSession,
    rentals: DataFrame,
    inventory: DataFrame,
    out_root: str,
    checkpoint_root: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the on-time count query and the late-row query; returns both."""
    session.prepare(spark)
    stores = inventory.select("inventory_id", "store_id")
    rows = rentals.join(stores, "inventory_id").withColumn("hour_start", F.date_trunc("hour", "rental_date"))
    deadline = F.col("hour_start") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {ALLOWED_LATENESS}")
    on_time = F.col("last_update") <= deadline

    late = rows.where(~on_time).select("rental_id", "store_id", "rental_date", "hour_start", "last_update")
    late_query = _trigger(
        late.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/late")
        .outputMode("append"),
        available_now,
    ).start(f"{out_root}/late_rows")

    counted = rows.where(on_time).select("rental_id", "store_id", "hour_start")
    count_batch = batch_partitioned_writer(f"{out_root}/hourly_parts", lambda b: b.distinct())
    count_query = _trigger(
        counted.writeStream.foreachBatch(count_batch)
        .option("checkpointLocation", f"{checkpoint_root}/hourly")
        .outputMode("append"),
        available_now,
    ).start()
    return [count_query, late_query]


def hourly_rentals_result(spark: SparkSession, out_root: str) -> DataFrame:
    parts = spark.read.parquet(f"{out_root}/hourly_parts")
    once = parts.select("rental_id", "store_id", "hour_start").distinct()
    return once.groupBy("store_id", "hour_start").agg(F.count(F.lit(1)).alias("rentals"))


def payment_categories(
    rental: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """Static lookup: the categories each rental_id's film belongs to."""
    r = distinct_rentals(rental.select("rental_id", "inventory_id"))
    inv = inventory.select("inventory_id", "film_id")
    fc = film_category.select("film_id", "category_id").distinct()
    cat = category.select("category_id")
    return r.join(inv, "inventory_id").join(fc.join(cat, "category_id"), "film_id").select("rental_id", "category_id")


def start_category_daily_revenue(
    spark: SparkSession,
    payments: DataFrame,
    lookup: DataFrame,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    session.prepare(spark)
    attributed = payments.select("payment_id", "rental_id", "amount", F.to_date("payment_date").alias("day")).join(
        lookup, "rental_id"
    )
    stored = batch_partitioned_writer(
        f"{out_root}/daily_parts", lambda b: b.select("payment_id", "category_id", "day", "amount").distinct()
    )
    return _trigger(
        attributed.writeStream.foreachBatch(stored).option("checkpointLocation", checkpoint).outputMode("append"),
        available_now,
    ).start()


def category_daily_revenue_result(spark: SparkSession, out_root: str) -> DataFrame:
    parts = spark.read.parquet(f"{out_root}/daily_parts")
    once = parts.select("payment_id", "category_id", "day", "amount").distinct()
    return once.groupBy("category_id", "day").agg(F.sum("amount").cast("decimal(15,2)").alias("revenue"))
