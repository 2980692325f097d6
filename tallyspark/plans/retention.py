"""Retention of customers by the week of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from . import warehouse


def cohort_retention(silver: DataFrame) -> DataFrame:
    """For each cohort and week since its first one: how many customers bought, and for how much.

    Sales are summed for each customer and week first, so that a customer with very many
    purchases is a few rows afterwards. Weeks without purchases have rows too.
    """
    week = F.date_trunc("week", "purchase_date").cast("date")
    weekly = (
        silver.where(F.col("client_id").isNotNull() & F.col("purchase_date").isNotNull())
        .groupBy("client_id", week.alias("week"))
        .agg(F.sum("price").alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("client_id")))
    )
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int")
    bought = weekly.groupBy("cohort_week", week_no.alias("week_no")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue")
    )
    # From here on there is one row for each cohort and week.
    last_week = F.max(F.date_add("cohort_week", F.col("week_no") * 7)).over(Window.partitionBy())
    cohorts = bought.withColumn("weeks", (F.datediff(last_week, "cohort_week") / 7).cast("int")).where("week_no = 0")
    every = cohorts.select("cohort_week", F.col("active").alias("customers"), F.explode(F.sequence(F.lit(0), "weeks")).alias("week_no"))
    active = F.coalesce("active", F.lit(0))
    return every.join(bought, ["cohort_week", "week_no"], "left").select(
        "cohort_week",
        "week_no",
        "customers",
        active.alias("active"),
        (active / F.col("customers")).alias("retention"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return cohort_retention(warehouse.silver_sales_frame(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the delivered tables.
CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH silver AS ({warehouse.SILVER_SALES_SQL}),
s AS (SELECT client_id, CAST(date_trunc('week', purchase_date) AS DATE) AS week, price FROM silver
      WHERE client_id IS NOT NULL AND purchase_date IS NOT NULL),
c AS (SELECT client_id, MIN(week) AS cohort_week FROM s GROUP BY 1),
sizes AS (SELECT cohort_week, COUNT(*) AS customers FROM c GROUP BY 1),
grid AS (SELECT cohort_week, customers, UNNEST(range(0, 1 + date_diff('day', cohort_week, (SELECT MAX(week) FROM s)) // 7)) AS week_no
         FROM sizes)
SELECT g.cohort_week, CAST(g.week_no AS INT) AS week_no, g.customers, COUNT(DISTINCT s.client_id) AS active,
       COUNT(DISTINCT s.client_id) / g.customers AS retention, COALESCE(SUM(s.price), 0) AS revenue
FROM grid g LEFT JOIN (c JOIN s USING (client_id))
  ON c.cohort_week = g.cohort_week AND s.week = g.cohort_week + CAST(7 * g.week_no AS INT)
GROUP BY g.cohort_week, g.week_no, g.customers
"""
