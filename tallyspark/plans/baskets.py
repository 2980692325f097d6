"""Products that customers buy together on one day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sales_analytics import product_key
from .warehouse import SILVER_SALES_SQL, silver_sales_frame

# Products of one basket whose pairs a single row stands for; larger baskets are cut into blocks of so many.
BLOCK = 200


def basket_pairs(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """product_a, product_b and the number of ``products`` arrays (sorted, distinct) that hold both.

    An array is cut into blocks, and every two blocks are a row. Blocks of large baskets are dealt anew, so that no
    task makes all their pairs; pairs are counted where they are made before they are shuffled.
    """
    size = F.size("products")
    small = baskets.where(size <= block).select(F.col("products").alias("left"), F.col("products").alias("right"))
    starts = F.sequence(F.lit(1), size, F.lit(block))
    lefts = baskets.where(size > block).select("products", F.explode(starts).alias("i"))
    rights = lefts.select("products", "i", F.explode(F.filter(starts, lambda j: j >= F.col("i"))).alias("j"))
    blocks = rights.select(*[F.slice("products", c, block).alias(n) for c, n in (("i", "left"), ("j", "right"))])
    rows = small.unionByName(blocks.repartition(F.xxhash64("left", "right")))
    pairs = rows.select(F.explode("left").alias("product_a"), "right").select("product_a", F.explode("right").alias("product_b"))
    return pairs.where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))


def bought_together(silver: DataFrame) -> DataFrame:
    """Every pair of products that shares a basket, with its shares of both products' baskets and its lift.

    A basket is the set of products that one client bought on one UTC day. Lift is how many times more often than
    chance the two are together.
    """
    known = silver.where("client_id IS NOT NULL AND purchase_date IS NOT NULL AND product_name IS NOT NULL")
    items = known.select("client_id", F.to_date("purchase_date").alias("day"), product_key().alias("product")).distinct()
    baskets = items.groupBy("client_id", "day").agg(F.array_sort(F.collect_set("product")).alias("products"))
    counts = items.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    pairs = basket_pairs(baskets.select("products"))
    for side in "ab":
        pairs = pairs.join(counts.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    return pairs.select(
        "product_a",
        "product_b",
        "baskets",
        (F.col("baskets") / F.col("n_a")).alias("share_a"),
        (F.col("baskets") / F.col("n_b")).alias("share_b"),
        (F.col("baskets") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bought_together(silver_sales_frame(spark, tables_dir))


# Pairs of products in the same basket.
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH items AS (
  SELECT DISTINCT client_id, CAST(purchase_date AS DATE) AS day, lower(regexp_replace(product_name, '^\\s+|\\s+$', '', 'g')) AS product
  FROM ({SILVER_SALES_SQL}) s WHERE client_id IS NOT NULL AND purchase_date IS NOT NULL AND product_name IS NOT NULL),
n AS (SELECT product, count(*) AS n FROM items GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets
  FROM items a JOIN items b ON a.client_id = b.client_id AND a.day = b.day AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, baskets, baskets / a.n AS share_a, baskets / b.n AS share_b,
       baskets * (SELECT count(*) FROM (SELECT DISTINCT client_id, day FROM items)) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN n a ON a.product = product_a JOIN n b ON b.product = product_b
"""
