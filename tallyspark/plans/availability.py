"""Periods in which every copy of a film in a store was rented out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..sources.tables import Tables
from .rental_analytics import as_of_ts, distinct_rentals

_MICROS_PER_HOUR = 3_600_000_000


def running_count(changes: DataFrame, keys: list[str]) -> DataFrame:
    """How many of something are out from each moment on: keys, moment, out, until.

    ``changes`` has rows of keys, moment and change (+1, -1). Changes of one moment are summed up first, so what
    ends and starts again at the same moment never stops.
    """
    net = changes.groupBy(*keys, "moment").agg(F.sum("change").alias("change")).where("change <> 0")
    in_order = Window.partitionBy(*keys).orderBy("moment")
    return net.select(*keys, "moment", F.sum("change").over(in_order).alias("out"), F.lead("moment").over(in_order).alias("until"))


def stockout_periods(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """One row for each film, store and longest period without a copy to rent.

    A copy is out from ``rental_date`` to before ``return_date``, up to the report's instant for open rentals. Its
    overlapping rentals are joined first; then the copies that are out are counted over time.
    """
    until = F.least(F.coalesce("return_date", as_of_ts()), as_of_ts())
    out = distinct_rentals(rental).select("inventory_id", F.col("rental_date").alias("start"), until.alias("end")).where("start < end")
    ends = F.explode(F.array(*[F.struct(F.col(c).alias("moment"), F.lit(n).alias("change")) for c, n in (("start", 1), ("end", -1))]))
    copies = running_count(out.select("inventory_id", ends.alias("e")).select("inventory_id", "e.*"), ["inventory_id"])
    # A copy leaves the shelf when its count rises from 0, and is back when it is 0.
    before = F.coalesce(F.lag("out").over(Window.partitionBy("inventory_id").orderBy("moment")), F.lit(0))
    turns = copies.withColumn("change", F.when(F.col("out") == 0, -1).when(before == 0, 1)).where(F.col("change").isNotNull())
    places = inventory.select("inventory_id", "film_id", "store_id")
    shelves = running_count(turns.join(places, "inventory_id").select("film_id", "store_id", "moment", "change"), ["film_id", "store_id"])
    held = places.groupBy("film_id", "store_id").agg(F.count(F.lit(1)).alias("copies"))
    empty = shelves.join(held, ["film_id", "store_id"]).where(F.col("out") == F.col("copies"))
    hours = (F.unix_micros("until") - F.unix_micros("moment")) / F.lit(_MICROS_PER_HOUR)
    return empty.select("film_id", "store_id", "copies", F.col("moment").alias("out_from"), F.col("until").alias("out_until"), hours.alias("hours"))


def film_stockout_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    t = Tables(spark, tables_dir)
    return stockout_periods(t("inventory"), t("rental", "rental_id", "inventory_id", "rental_date", "return_date"))
