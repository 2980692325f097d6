"""A star schema of sales: each sale refers to its customer as they were when they bought.

Tables of the gold layer:

* ``dim_customer``: one row for each customer version, and one for unknown customers
* ``dim_product``: one row for each product, and one for sales without a product
* ``dim_day``: one row for each purchase day, and one for sales without a date
* ``fact_sales``: one row for each sale, with the keys of the three dimensions

Keys are hashes of what a row stands for, so they stay the same when tables are built again, and
the fact table needs no join to find the keys of products and days. They have 64 bits, enough for
some hundred million customer versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Warehouse
from ..functions.parsing import strip_space
from ..operators.joins import left_join_null_safe_keys
from . import customers, warehouse

UNKNOWN = 0


def _key(*columns: Column | str) -> Column:
    """64-bit key of the columns; 0 stands for an unknown row."""
    known = F.lit(True)
    for c in columns:
        known = known & (F.col(c) if isinstance(c, str) else c).isNotNull()
    return F.when(known, F.xxhash64(*columns)).otherwise(F.lit(UNKNOWN).cast("bigint"))


def customer_dimension(versions: DataFrame) -> DataFrame:
    """Customer versions with their keys, and a row without values for unknown customers."""
    known = versions.where("client_id IS NOT NULL AND valid_from IS NOT NULL").select(_key("client_id", "valid_from").alias("customer_key"), "*")
    return _with_unknown(known, "customer_key")


def _with_unknown(known: DataFrame, key: str) -> DataFrame:
    unknown = known.sparkSession.createDataFrame([(UNKNOWN,)], f"{key} bigint")
    return known.unionByName(unknown, allowMissingColumns=True)


def version_ranges(versions: DataFrame) -> DataFrame:
    """One row for each customer: the sorted first days of all versions."""
    return versions.where("client_id IS NOT NULL").groupBy("client_id").agg(F.array_sort(F.collect_set("valid_from")).alias("starts"))


def sales_facts(silver: DataFrame, versions: DataFrame) -> DataFrame:
    """Each sale with its price and the keys of its customer version, product and day.

    The version is the last one that started on or before the purchase day, the first one for a
    sale before all of them, and the current one for a sale without a date. A customer has one
    row of first days (at most one for each delivery), so a sale never meets several rows.
    """
    day = F.col("purchase_date").cast("date")
    reached = F.filter("starts", lambda start: start <= day)
    first_day = F.when(day.isNull(), F.element_at("starts", -1)).otherwise(
        F.coalesce(F.try_element_at(reached, F.lit(-1)), F.element_at("starts", 1))
    )
    return left_join_null_safe_keys(silver, version_ranges(versions), "client_id").select(
        _key("client_id", first_day).alias("customer_key"),
        _key(F.lower(strip_space("product_name"))).alias("product_key"),
        _key(day).alias("day_key"),
        "client_id",
        "price",
    )


def build(spark: SparkSession, house: Warehouse, silver: DataFrame, versions: DataFrame) -> None:
    """Write the three dimensions, then the facts that refer to them."""
    products = silver.select(F.lower(strip_space("product_name")).alias("product")).distinct().where("product IS NOT NULL")
    day = F.col("purchase_date").cast("date")
    days = silver.select(day.alias("purchase_day")).distinct().where("purchase_day IS NOT NULL")
    days = days.select(
        _key("purchase_day").alias("day_key"),
        "purchase_day",
        F.date_trunc("week", "purchase_day").cast("date").alias("week"),
        F.date_trunc("month", "purchase_day").cast("date").alias("month"),
        F.weekday("purchase_day").alias("weekday"),
    )
    house.replace("gold", "dim_customer", customer_dimension(versions))
    house.replace("gold", "dim_product", _with_unknown(products.select(_key("product").alias("product_key"), "product"), "product_key"))
    house.replace("gold", "dim_day", _with_unknown(days, "day_key"))
    house.replace("gold", "fact_sales", sales_facts(silver, house.table("gold", "dim_customer")))


def sales_with_dimensions(house: Warehouse) -> DataFrame:
    """The facts joined to their dimensions."""
    facts = house.table("gold", "fact_sales")
    customer = house.table("gold", "dim_customer").select("customer_key", F.col("valid_from").alias("version_from"), "state")
    return (
        facts.join(customer, "customer_key")
        .join(house.table("gold", "dim_product"), "product_key")
        .join(house.table("gold", "dim_day"), "day_key")
        .select("purchase_day", "client_id", "version_from", "state", "product", "price")
    )


def sales_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star schema from the delivered rows and read its sales back through all dimensions."""
    house = Warehouse.fresh(spark, "star")
    build(spark, house, warehouse.silver_sales_frame(spark, tables_dir), customers.customer_versions_frame(spark, tables_dir))
    return sales_with_dimensions(house)


# Reference SQL (DuckDB dialect) over the delivered tables.
SALES_STAR_SCHEMA_SQL = f"""
WITH silver AS (SELECT *, row_number() OVER () AS sale FROM ({warehouse.SILVER_SALES_SQL})),
versions AS ({customers.CUSTOMERS_HISTORY_SQL}),
matched AS (
  SELECT s.*, v.valid_from, v.state,
         row_number() OVER (PARTITION BY s.sale ORDER BY
             CASE WHEN s.purchase_date IS NULL OR v.valid_from <= CAST(s.purchase_date AS DATE) THEN 0 ELSE 1 END,
             CASE WHEN s.purchase_date IS NULL OR v.valid_from <= CAST(s.purchase_date AS DATE) THEN v.valid_from END DESC,
             v.valid_from) AS rn
  FROM silver s LEFT JOIN versions v ON s.client_id = v.client_id)
SELECT CAST(purchase_date AS DATE) AS purchase_day, client_id, valid_from AS version_from, state,
       lower(regexp_replace(product_name, '^\\s+|\\s+$', '', 'g')) AS product, price
FROM matched WHERE rn = 1
"""
