"""Reports over bronze and silver sales.

Each report is a function of DataFrames (silver sales, silver customers, ...),
so it runs the same over the stored tables or over a lazily derived silver
frame; the ``(spark, tables_dir)`` wrappers derive silver from the delivered
bronze tables without writing anything.

Customer ids are text and are compared exactly: ' 17' is not '17'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..functions.parsing import folder_day, lenient_timestamp, parse_price, price_is_valid, strip_space
from ..operators.joins import left_join_null_safe_keys
from ..operators.quantiles import exact_median
from ..sources.tables import Tables
from . import customers as customer_history
from . import warehouse

# The sales period a demand trend is fitted over.
TREND_FIRST_DAY = "2022-08-01"
TREND_DAYS = 61


def product_key(c="product_name"):
    """Product text with surrounding white space removed, lower-cased."""
    return F.lower(strip_space(c))


# ---------------------------------------------------------------------------
# Parsing reports over bronze text
# ---------------------------------------------------------------------------


def date_texts(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy(F.col("PurchaseDate").alias("purchase_date_text")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select("purchase_date_text", lenient_timestamp("purchase_date_text").alias("purchase_date"), "rows")


def price_texts(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy(F.col("Price").alias("price_text")).agg(F.count(F.lit(1)).alias("rows")).select(
        "price_text", parse_price("price_text").alias("price"), "rows"
    )


def quality_report(bronze: DataFrame) -> DataFrame:
    """Per delivered file: incomplete, unparseable, late and repeated rows.

    Rows are first counted per distinct (file, values) with partial
    aggregation; every flag is a function of those values, so the second
    aggregation weighs each flag by its count.
    """
    per_value = bronze.groupBy("source_file", "CustomerId", "PurchaseDate", "Product", "Price").agg(
        F.count(F.lit(1)).alias("n")
    )
    day = F.to_date(lenient_timestamp("PurchaseDate"))
    null_customer = F.col("CustomerId").isNull() | (strip_space("CustomerId") == "")
    late = F.coalesce(day < folder_day("source_file", "sales"), F.lit(False))

    def weighted(flag):
        return F.sum(F.when(flag, F.col("n")).otherwise(F.lit(0)))

    return per_value.groupBy("source_file").agg(
        F.sum("n").alias("rows"),
        weighted(null_customer).alias("null_customer"),
        weighted(day.isNull()).alias("bad_date"),
        weighted(~price_is_valid("Price")).alias("bad_price"),
        weighted(late).alias("late_rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
    )


def late_rows_per_delivery_day(bronze: DataFrame) -> DataFrame:
    """Per delivery day: rows, dated rows, rows dated before delivery and the largest lag."""
    day = F.to_date(lenient_timestamp("PurchaseDate"))
    d = bronze.select(folder_day("source_file", "sales").alias("delivery_day"), day.alias("day"))
    lag = F.datediff("delivery_day", "day")
    return d.groupBy("delivery_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("day").alias("dated_rows"),
        F.count(F.when(F.col("day") < F.col("delivery_day"), 1)).alias("late_rows"),
        F.max(F.when(F.col("day") < F.col("delivery_day"), lag)).cast("int").alias("max_lag_days"),
    )


# ---------------------------------------------------------------------------
# Silver sales reports
# ---------------------------------------------------------------------------


def daily_product_revenue(silver: DataFrame) -> DataFrame:
    return (
        silver.where(F.col("purchase_date").isNotNull())
        .groupBy(F.to_date("purchase_date").alias("day"), product_key().alias("product"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("revenue"))
    )


def top_products_by_day(daily: DataFrame, k: int = 3) -> DataFrame:
    """The k products with highest revenue per day (window group limit keeps tasks bounded)."""
    w = Window.partitionBy("day").orderBy(F.desc("revenue"), F.asc_nulls_last("product"))
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "product", "revenue")
    )


def price_stats(silver: DataFrame) -> DataFrame:
    p = silver.select(product_key().alias("product"), "price")
    basic = p.groupBy("product").agg(
        F.count(F.lit(1)).alias("sales"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )
    med = exact_median(p, ["product"], "price", "median_price")
    return basic.join(med, basic["product"].eqNullSafe(med["product"]), "left").select(
        basic["product"], "sales", "min_price", "max_price", "avg_price", "median_price"
    )


def outliers(silver: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Rows whose price is more than ``threshold`` median absolute deviations from the median."""
    rows = silver.select("client_id", "purchase_date", product_key().alias("product"), "price")
    med = exact_median(rows, ["product"], "price", "median_price")
    with_med = rows.join(med, rows["product"].eqNullSafe(med["product"])).select(
        rows["client_id"], rows["purchase_date"], rows["product"], rows["price"], med["median_price"]
    )
    dev = with_med.withColumn("dev", F.abs(F.col("price") - F.col("median_price")))
    mad = exact_median(dev, ["product"], "dev", "mad")
    scored = dev.join(mad, dev["product"].eqNullSafe(mad["product"])).select(
        dev["client_id"], dev["purchase_date"], dev["product"], dev["price"], dev["median_price"], mad["mad"],
        (dev["dev"] / mad["mad"]).alias("score"),
    )
    return scored.where((F.col("mad") > 0) & (F.col("score") > threshold))


def lifetime_value(silver: DataFrame) -> DataFrame:
    day = F.to_date("purchase_date")
    return silver.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("price").alias("revenue"),
        F.min(day).alias("first_purchase"),
        F.max(day).alias("last_purchase"),
        F.countDistinct(day).alias("active_days"),
    )


def purchase_gaps(silver: DataFrame) -> DataFrame:
    """Per repeat customer: purchase days, mean and longest gap between consecutive days.

    The window runs over distinct (client, day) rows, so a group is bounded by
    the number of calendar days, however many sales one client makes.
    """
    days = (
        silver.where(F.col("client_id").isNotNull() & F.col("purchase_date").isNotNull())
        .select("client_id", F.to_date("purchase_date").alias("day"))
        .distinct()
    )
    w = Window.partitionBy("client_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    return (
        gaps.groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_days"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
            F.max("gap").cast("int").alias("max_gap_days"),
        )
        .where(F.col("purchase_days") >= 2)
        .select(
            "client_id",
            "purchase_days",
            (F.datediff("last", "first") / (F.col("purchase_days") - 1)).cast("double").alias("mean_gap_days"),
            "max_gap_days",
        )
    )


def monthly_active(silver: DataFrame) -> DataFrame:
    months = (
        silver.where(F.col("client_id").isNotNull() & F.col("purchase_date").isNotNull())
        .select("client_id", F.trunc(F.to_date("purchase_date"), "month").alias("month"))
        .distinct()
    )
    first = months.groupBy("client_id").agg(F.min("month").alias("first_month"))
    return (
        months.join(first, "client_id")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count(F.when(F.col("month") == F.col("first_month"), 1)).alias("new_customers"),
        )
    )


def demand_trend(daily: DataFrame, first_day: str = TREND_FIRST_DAY, days: int = TREND_DAYS) -> DataFrame:
    """Least-squares line of daily revenue over ``days`` days, missing days as 0.

    The fit needs only per-product sums (n, sum x, sum x^2 fixed by the
    period; sum y and sum xy from the days with revenue), so it is one
    partially aggregated groupBy.
    """
    n = float(days)
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    x = F.datediff("day", F.to_date(F.lit(first_day)))
    d = daily.where((x >= 0) & (x < days)).select("product", x.alias("x"), "revenue")
    sums = d.groupBy("product").agg(
        F.count(F.lit(1)).alias("sales_days"),
        F.sum("revenue").alias("sy"),
        F.sum(F.col("x") * F.col("revenue")).alias("sxy"),
    ).where(F.col("sales_days") >= 2)
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    return sums.select(
        "product",
        slope.alias("slope"),
        ((F.col("sy") - slope * F.lit(sx)) / F.lit(n)).alias("intercept"),
        "sales_days",
    )


def revenue_per_state(silver: DataFrame, latest: DataFrame) -> DataFrame:
    """Sales joined to each customer's latest row; no match, NULL id or NULL state go to NULL."""
    states = latest.select("client_id", "state")
    # One row per customer before the join, so that no customer's sales meet in one task.
    per_id = silver.groupBy("client_id").agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("revenue"))
    joined = left_join_null_safe_keys(per_id, states, "client_id")
    return joined.groupBy("state").agg(
        F.sum("sales").alias("sales"),
        F.sum("revenue").alias("revenue"),
        F.count("client_id").alias("customers"),
    )


def customers_without_sales_ids(customers: DataFrame, silver: DataFrame) -> DataFrame:
    ids = customers.select("client_id").where(F.col("client_id").isNotNull()).distinct()
    return ids.join(silver.select("client_id").distinct(), "client_id", "left_anti")


def unknown_customer_sales(silver: DataFrame, customers: DataFrame) -> DataFrame:
    known = customers.select("client_id").where(F.col("client_id").isNotNull()).distinct()
    per_id = silver.groupBy("client_id").agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("revenue"))
    return per_id.join(known, "client_id", "left_anti")


def match_rate_per_state(latest: DataFrame, profiles: DataFrame) -> DataFrame:
    emails = profiles.select(F.col("email").alias("p_email")).where(F.col("p_email").isNotNull()).distinct()
    flagged = left_join_null_safe_keys(
        latest.select("state", F.col("email").alias("p_email")),
        emails.withColumn("_hit", F.lit(1)),
        "p_email",
    )
    return flagged.groupBy("state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("_hit").alias("with_profile"),
    ).withColumn("match_rate", F.col("with_profile") / F.col("customers"))


def shared_profile_emails(profiles: DataFrame) -> DataFrame:
    return (
        profiles.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("profiles"))
        .where(F.col("profiles") >= 2)
    )


def approx_distinct_customers_per_day(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (
        silver.where(F.col("purchase_date").isNotNull())
        .groupBy(F.to_date("purchase_date").alias("day"))
        .agg(F.approx_count_distinct("client_id", rsd).cast("double").alias("approx_customers"))
    )


def approx_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product: exact count and sketch-based p50, p90, p99 (rank error <= 1/accuracy)."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.groupBy(product_key().alias("product"))
        .agg(F.count(F.lit(1)).alias("sales"), q.alias("q"))
        .select("product", "sales", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def best_sellers(silver: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Products holding at least ``min_share`` of all sales rows, with their counts.

    Counting is a partially aggregated groupBy, so a product holding a third of
    all rows is summed map-side; the total comes from a scalar subquery.
    """
    counts = silver.groupBy(product_key().alias("product")).agg(F.count(F.lit(1)).alias("n"))
    total = silver.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n") >= F.lit(min_share) * total).select(
        "product", F.col("n").cast("double").alias("approx_sales")
    )


# ---------------------------------------------------------------------------
# Queries over the delivered tables of one folder
# ---------------------------------------------------------------------------


def _bronze(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    session.prepare(spark)
    return Tables(spark, tables_dir)("bronze_sales", *cols)


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.silver_sales_frame(spark, tables_dir)


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_history.latest_customers_frame(spark, tables_dir)


def parse_sales_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_texts(_bronze(spark, tables_dir, "PurchaseDate"))


def parse_sales_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_texts(_bronze(spark, tables_dir, "Price"))


def bronze_sales_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_report(_bronze(spark, tables_dir))


def late_sales_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_rows_per_delivery_day(_bronze(spark, tables_dir, "PurchaseDate", "source_file"))


def daily_revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_product_revenue(_silver(spark, tables_dir))


def top_products_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_by_day(daily_product_revenue(_silver(spark, tables_dir)))


def product_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_stats(_silver(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers(_silver(spark, tables_dir))


def product_demand_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_trend(daily_product_revenue(_silver(spark, tables_dir)))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifetime_value(_silver(spark, tables_dir))


def customer_purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_gaps(_silver(spark, tables_dir))


def monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_active(_silver(spark, tables_dir))


def revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_per_state(_silver(spark, tables_dir), _latest(spark, tables_dir))


def customers_without_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers_without_sales_ids(
        warehouse.silver_customers_frame(spark, tables_dir), _silver(spark, tables_dir)
    )


def sales_with_unknown_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_customer_sales(_silver(spark, tables_dir), warehouse.silver_customers_frame(spark, tables_dir))


def profile_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_rate_per_state(_latest(spark, tables_dir), warehouse.silver_profiles_frame(spark, tables_dir))


def duplicate_profile_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_profile_emails(warehouse.silver_profiles_frame(spark, tables_dir))


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_customers_per_day(_silver(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_quantiles(_silver(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_sellers(_silver(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the delivered tables.
# ---------------------------------------------------------------------------

_TS = warehouse.lenient_timestamp_sql("PurchaseDate")
_PRICE = warehouse.price_sql("Price")
_PRODUCT = "lower(regexp_replace(product_name, '^\\s+|\\s+$', '', 'g'))"
_SILVER = f"silver AS ({warehouse.SILVER_SALES_SQL})"
_DAILY = f"""{_SILVER},
daily AS (SELECT CAST(purchase_date AS DATE) AS day, {_PRODUCT} AS product, COUNT(*) AS sales, SUM(price) AS revenue
          FROM silver WHERE purchase_date IS NOT NULL GROUP BY ALL)"""

PARSE_SALES_DATES_SQL = f"""
SELECT PurchaseDate AS purchase_date_text, {_TS} AS purchase_date, COUNT(*) AS rows
FROM bronze_sales GROUP BY PurchaseDate
"""

PARSE_SALES_PRICES_SQL = f"""
SELECT Price AS price_text, {_PRICE} AS price, COUNT(*) AS rows
FROM bronze_sales GROUP BY Price
"""

BRONZE_SALES_QUALITY_SQL = f"""
WITH b AS (SELECT *, CAST({_TS} AS DATE) AS d, {_PRICE} AS p,
                  CAST(regexp_extract(source_file, 'sales/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS delivery
           FROM bronze_sales),
dist AS (SELECT source_file, COUNT(*) AS k FROM (SELECT DISTINCT source_file, CustomerId, PurchaseDate, Product, Price
                                                 FROM bronze_sales) GROUP BY 1)
SELECT b.source_file, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE CustomerId IS NULL OR regexp_replace(CustomerId, '^\\s+|\\s+$', '', 'g') = '')
         AS null_customer,
       COUNT(*) FILTER (WHERE d IS NULL) AS bad_date,
       COUNT(*) FILTER (WHERE p IS NULL) AS bad_price,
       COUNT(*) FILTER (WHERE d < delivery) AS late_rows,
       COUNT(*) - MAX(dist.k) AS repeated_rows
FROM b JOIN dist ON b.source_file = dist.source_file
GROUP BY b.source_file
"""

LATE_SALES_PER_DAY_SQL = f"""
WITH b AS (SELECT CAST({_TS} AS DATE) AS d,
                  CAST(regexp_extract(source_file, 'sales/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS delivery
           FROM bronze_sales)
SELECT delivery AS delivery_day, COUNT(*) AS rows, COUNT(d) AS dated_rows,
       COUNT(*) FILTER (WHERE d < delivery) AS late_rows,
       CAST(MAX(delivery - d) FILTER (WHERE d < delivery) AS INTEGER) AS max_lag_days
FROM b GROUP BY 1
"""

DAILY_REVENUE_BY_PRODUCT_SQL = f"""
WITH {_DAILY} SELECT * FROM daily
"""

TOP_PRODUCTS_PER_DAY_SQL = f"""
WITH {_DAILY},
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY revenue DESC, product ASC NULLS LAST) AS rank FROM daily)
SELECT day, CAST(rank AS INTEGER) AS rank, product, revenue FROM r WHERE rank <= 3
"""

PRODUCT_PRICE_STATS_SQL = f"""
WITH {_SILVER}
SELECT {_PRODUCT} AS product, COUNT(*) AS sales, MIN(price) AS min_price, MAX(price) AS max_price,
       AVG(price) AS avg_price, quantile_cont(price, 0.5) AS median_price
FROM silver GROUP BY 1
"""

PRICE_OUTLIERS_SQL = f"""
WITH {_SILVER},
s AS (SELECT client_id, purchase_date, {_PRODUCT} AS product, price FROM silver),
m AS (SELECT product, quantile_cont(price, 0.5) AS median_price FROM s GROUP BY 1),
d AS (SELECT s.*, m.median_price, abs(s.price - m.median_price) AS dev
      FROM s JOIN m ON s.product IS NOT DISTINCT FROM m.product),
mad AS (SELECT product, quantile_cont(dev, 0.5) AS mad FROM d GROUP BY 1)
SELECT d.client_id, d.purchase_date, d.product, d.price, d.median_price, mad.mad, d.dev / mad.mad AS score
FROM d JOIN mad ON d.product IS NOT DISTINCT FROM mad.product
WHERE mad.mad > 0 AND d.dev / mad.mad > 5
"""

PRODUCT_DEMAND_TREND_SQL = f"""
WITH {_DAILY},
p AS (SELECT product, COUNT(*) AS sales_days FROM daily
      WHERE day BETWEEN DATE '2022-08-01' AND DATE '2022-09-30' GROUP BY 1 HAVING COUNT(*) >= 2),
grid AS (SELECT p.product, p.sales_days, x FROM p, range(0, 61) t(x)),
pts AS (SELECT g.product, g.sales_days, g.x, COALESCE(d.revenue, 0) AS y FROM grid g
        LEFT JOIN daily d ON d.product IS NOT DISTINCT FROM g.product AND d.day = DATE '2022-08-01' + CAST(g.x AS INTEGER))
SELECT product, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, MAX(sales_days) AS sales_days
FROM pts GROUP BY product
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {_SILVER}
SELECT client_id, COUNT(*) AS sales, SUM(price) AS revenue, MIN(CAST(purchase_date AS DATE)) AS first_purchase,
       MAX(CAST(purchase_date AS DATE)) AS last_purchase, COUNT(DISTINCT CAST(purchase_date AS DATE)) AS active_days
FROM silver GROUP BY client_id
"""

CUSTOMER_PURCHASE_GAPS_SQL = f"""
WITH {_SILVER},
d AS (SELECT DISTINCT client_id, CAST(purchase_date AS DATE) AS day FROM silver
      WHERE client_id IS NOT NULL AND purchase_date IS NOT NULL),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY client_id ORDER BY day) AS gap FROM d)
SELECT client_id, COUNT(*) AS purchase_days, CAST(MAX(day) - MIN(day) AS DOUBLE) / (COUNT(*) - 1) AS mean_gap_days,
       CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY client_id HAVING COUNT(*) >= 2
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH {_SILVER},
m AS (SELECT DISTINCT client_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month FROM silver
      WHERE client_id IS NOT NULL AND purchase_date IS NOT NULL),
f AS (SELECT client_id, MIN(month) AS first_month FROM m GROUP BY 1)
SELECT m.month, COUNT(*) AS active_customers, COUNT(*) FILTER (WHERE m.month = f.first_month) AS new_customers
FROM m JOIN f USING (client_id) GROUP BY 1
"""

REVENUE_BY_STATE_SQL = f"""
WITH {_SILVER}, latest AS ({customer_history.CUSTOMERS_LATEST_SQL})
SELECT l.state, COUNT(*) AS sales, SUM(s.price) AS revenue, COUNT(DISTINCT s.client_id) AS customers
FROM silver s LEFT JOIN latest l ON s.client_id = l.client_id
GROUP BY l.state
"""

CUSTOMERS_WITHOUT_SALES_SQL = f"""
WITH {_SILVER}, c AS ({warehouse.SILVER_CUSTOMERS_SQL})
SELECT DISTINCT client_id FROM c
WHERE client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver s WHERE s.client_id = c.client_id)
"""

SALES_WITH_UNKNOWN_CUSTOMER_SQL = f"""
WITH {_SILVER}, c AS ({warehouse.SILVER_CUSTOMERS_SQL})
SELECT client_id, COUNT(*) AS sales, SUM(price) AS revenue FROM silver s
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.client_id = s.client_id)
GROUP BY client_id
"""

PROFILE_MATCH_RATE_SQL = f"""
WITH latest AS ({customer_history.CUSTOMERS_LATEST_SQL}), u AS ({warehouse.SILVER_USER_PROFILES_SQL})
SELECT state, COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM u WHERE u.email = latest.email)) AS with_profile,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM u WHERE u.email = latest.email)) / COUNT(*) AS match_rate
FROM latest GROUP BY state
"""

DUPLICATE_PROFILE_EMAILS_SQL = f"""
WITH u AS ({warehouse.SILVER_USER_PROFILES_SQL})
SELECT email, COUNT(*) AS profiles FROM u WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) >= 2
"""
