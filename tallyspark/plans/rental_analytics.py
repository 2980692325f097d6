"""Revenue, utilization and inventory reports over the film-rental store.

Rental and payment rows that share an id are copies; every report removes
them by id first (one shuffle on the id, which the following join on the same
id reuses). Payments reach a film through rental, then inventory; a payment
with a broken link reaches none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..operators.quantiles import exact_median
from ..sources.tables import Tables

MONEY = "decimal(15,2)"
# Reports measure open rentals and recency up to this instant.
AS_OF = "2022-09-01 00:00:00"
# Days from the first rental day, 2022-05-01, to AS_OF.
RENTAL_PERIOD_DAYS = 123
_MICROS_PER_DAY = 86_400_000_000


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    session.prepare(spark)
    return Tables(spark, tables_dir)


def distinct_rentals(rental: DataFrame) -> DataFrame:
    return rental.dropDuplicates(["rental_id"])


def distinct_payments(payment: DataFrame) -> DataFrame:
    return payment.dropDuplicates(["payment_id"])


def days_between(start, end):
    """Fractional days from ``start`` to ``end`` (timestamps)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(_MICROS_PER_DAY)


def as_of_ts():
    return F.to_timestamp(F.lit(AS_OF))


def payments_with_film(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct payments that reach a film: payment columns plus film_id and store_id.

    Payments are shuffled once, on rental_id: copies share their rental_id, so
    removing them inside that partitioning needs no second shuffle, and the
    join with the rentals (deduplicated on the same key) reuses it too.
    """
    r = distinct_rentals(rental.select("rental_id", "inventory_id"))
    inv = inventory.select("inventory_id", "film_id", "store_id")
    p = (
        payment.where(F.col("rental_id").isNotNull())
        .repartition("rental_id")
        .dropDuplicates(["rental_id", "payment_id"])
    )
    return p.join(r, "rental_id").join(inv, "inventory_id")


def revenue_per_film_id(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    return (
        payments_with_film(payment.select("payment_id", "rental_id", "amount"), rental, inventory)
        .groupBy("film_id")
        .agg(F.sum("amount").alias("revenue"))
    )


def rentals_per_film_id(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct rentals of each film's copies; films without rentals absent."""
    return (
        distinct_rentals(rental.select("rental_id", "inventory_id"))
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("rentals"))
    )


def rental_counts_per_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals of each film across its copies; 0 for films never rented."""
    t = _tables(spark, tables_dir)
    counts = rentals_per_film_id(t("rental", "rental_id", "inventory_id"), t("inventory"))
    return t("film", "film_id", "title").join(counts, "film_id", "left").select(
        "film_id", "title", F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals")
    )


def revenue_per_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments collected for each film, late fees included; 0.00 when none."""
    t = _tables(spark, tables_dir)
    rev = revenue_per_film_id(t("payment"), t("rental"), t("inventory"))
    return t("film", "film_id", "title").join(rev, "film_id", "left").select(
        "film_id", "title", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue")
    )


def _category_payments(t: Tables) -> DataFrame:
    """Distinct payments per film, fanned out to each category of the film."""
    pay = payments_with_film(
        t("payment", "payment_id", "rental_id", "amount", "payment_date"), t("rental"), t("inventory")
    )
    per_film_day = pay.groupBy("film_id", F.to_date("payment_date").alias("day")).agg(
        F.sum("amount").alias("revenue")
    )
    fc = t("film_category", "film_id", "category_id").distinct()
    cat = t("category", "category_id", "name")
    return per_film_day.join(fc, "film_id").join(cat, "category_id")


def category_revenue_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment revenue of each category per UTC month; a film in two categories counts in both."""
    t = _tables(spark, tables_dir)
    return (
        _category_payments(t)
        .groupBy("category_id", "name", F.trunc("day", "month").alias("month"))
        .agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    )


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's revenue and its share of all category revenue."""
    t = _tables(spark, tables_dir)
    per_cat = _category_payments(t).groupBy("category_id").agg(F.sum("revenue").alias("revenue"))
    rows = t("category", "category_id", "name").join(per_cat, "category_id", "left").select(
        "category_id", "name", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue")
    )
    total = rows.agg(F.sum("revenue").cast("double")).scalar()
    return rows.withColumn("share", F.col("revenue").cast("double") / total)


def store_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payments and revenue per store and UTC day of payment."""
    t = _tables(spark, tables_dir)
    pay = payments_with_film(
        t("payment", "payment_id", "rental_id", "amount", "payment_date"), t("rental"), t("inventory")
    )
    return pay.groupBy("store_id", F.to_date("payment_date").alias("day")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("revenue")
    )


def _known_rentals(t: Tables, columns: list[str]) -> DataFrame:
    """Distinct rentals whose copy and film are known, with the film's columns."""
    r = distinct_rentals(t("rental", "rental_id", *columns))
    inv = t("inventory", "inventory_id", "film_id")
    film = t("film", "film_id", "rental_duration", "rating")
    return r.join(inv, "inventory_id").join(film, "film_id")


def overdue_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals returned after their due date, or still out past it at AS_OF."""
    t = _tables(spark, tables_dir)
    r = _known_rentals(t, ["inventory_id", "customer_id", "rental_date", "return_date"])
    due = F.timestamp_add("DAY", F.col("rental_duration"), F.col("rental_date"))
    end = F.coalesce(F.col("return_date"), as_of_ts())
    overdue = F.when(
        F.col("return_date").isNotNull(), F.col("return_date") > F.col("due_date")
    ).otherwise(F.col("due_date") < as_of_ts())
    return (
        r.withColumn("due_date", due)
        .where(overdue)
        .select(
            "rental_id",
            "customer_id",
            "film_id",
            "due_date",
            "return_date",
            F.floor(days_between(F.col("due_date"), end)).cast("int").alias("days_overdue"),
        )
    )


def customer_rental_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and money of each customer who rented."""
    t = _tables(spark, tables_dir)
    r = distinct_rentals(t("rental", "rental_id", "customer_id", "rental_date"))
    per_cust = r.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )
    paid = distinct_payments(t("payment", "payment_id", "customer_id", "amount")).groupBy("customer_id").agg(
        F.sum("amount").alias("total_paid")
    )
    return per_cust.join(paid, "customer_id", "left").select(
        "customer_id",
        "rentals",
        "first_rental",
        "last_rental",
        F.floor(days_between(F.col("last_rental"), as_of_ts())).cast("int").alias("recency_days"),
        F.coalesce("total_paid", F.lit(0)).cast(MONEY).alias("total_paid"),
    )


def inventory_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the rental period each copy spent rented out; overlaps simply add."""
    t = _tables(spark, tables_dir)
    r = distinct_rentals(t("rental", "rental_id", "inventory_id", "rental_date", "return_date"))
    end = F.least(F.coalesce("return_date", as_of_ts()), as_of_ts())
    per_copy = r.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.sum(days_between(F.col("rental_date"), end)).alias("rented_days"),
    )
    return (
        t("inventory", "inventory_id", "film_id")
        .join(per_copy, "inventory_id", "left")
        .select(
            "inventory_id",
            "film_id",
            F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
            F.coalesce("rented_days", F.lit(0.0)).alias("rented_days"),
        )
        .withColumn("utilization", F.col("rented_days") / F.lit(float(RENTAL_PERIOD_DAYS)))
    )


def films_never_rented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films with copies in inventory of which none was ever rented."""
    t = _tables(spark, tables_dir)
    inv = t("inventory", "inventory_id", "film_id")
    copies = inv.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    rented_copies = t("rental", "inventory_id").distinct()
    rented_films = inv.join(rented_copies, "inventory_id").select("film_id").distinct()
    return (
        t("film", "film_id", "title")
        .join(copies, "film_id")
        .join(rented_films, "film_id", "left_anti")
        .select("film_id", "title", "copies")
    )


def unpaid_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rentals with no payment naming their rental_id."""
    t = _tables(spark, tables_dir)
    r = distinct_rentals(t("rental", "rental_id", "rental_date", "customer_id"))
    paid = t("payment", "rental_id").where(F.col("rental_id").isNotNull()).distinct()
    return r.join(paid, "rental_id", "left_anti")


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payments that no rental explains, with the reason."""
    t = _tables(spark, tables_dir)
    p = distinct_payments(t("payment", "payment_id", "rental_id", "amount", "payment_date"))
    known = t("rental", "rental_id").distinct()
    no_id = p.where(F.col("rental_id").isNull()).withColumn("reason", F.lit("no_rental_id"))
    unknown = (
        p.where(F.col("rental_id").isNotNull())
        .join(known, "rental_id", "left_anti")
        .withColumn("reason", F.lit("unknown_rental"))
    )
    cols = ["payment_id", "rental_id", "amount", "payment_date", "reason"]
    return no_id.select(*cols).unionByName(unknown.select(*cols))


def actor_pairs(film_actor: DataFrame) -> DataFrame:
    """Pairs of different actors sharing a film, with the number of shared films.

    The result is itself every pair of co-stars, so the self-join is output
    sized; it runs over distinct (actor, film) rows only.
    """
    fa = film_actor.select("actor_id", "film_id").distinct()
    a = fa.select(F.col("actor_id").alias("actor_a"), "film_id")
    b = fa.select(F.col("actor_id").alias("actor_b"), "film_id")
    return (
        a.join(b, "film_id")
        .where(F.col("actor_a") < F.col("actor_b"))
        .groupBy("actor_a", "actor_b")
        .agg(F.count(F.lit(1)).alias("films"))
    )


def actor_pair_coappearance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return actor_pairs(t("film_actor", "actor_id", "film_id"))


def top_films_per_category(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most rented films of each category, ties by film_id.

    The rank filter is planned as a window group limit, so each map task
    forwards only its own top k per category and a popular category never
    lands whole in one task.
    """
    t = _tables(spark, tables_dir)
    counts = rentals_per_film_id(t("rental", "rental_id", "inventory_id"), t("inventory"))
    fc = t("film_category", "film_id", "category_id").distinct()
    cat = t("category", "category_id")
    w = Window.partitionBy("category_id").orderBy(F.desc("rentals"), F.asc("film_id"))
    return (
        counts.join(fc, "film_id")
        .join(cat, "category_id")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category_id", F.col("rank").cast("int").alias("rank"), "film_id", "rentals")
    )


def actor_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments earned by the films of each actor; each payment once per actor."""
    t = _tables(spark, tables_dir)
    rev = revenue_per_film_id(t("payment"), t("rental"), t("inventory"))
    fa = t("film_actor", "actor_id", "film_id").distinct()
    return (
        fa.join(rev, "film_id", "left")
        .groupBy("actor_id")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"))
    )


def rental_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, exact median and longest rental length in days, per film rating."""
    t = _tables(spark, tables_dir)
    r = _known_rentals(t, ["inventory_id", "rental_date", "return_date"]).where(F.col("return_date").isNotNull())
    d = r.select("rating", days_between(F.col("rental_date"), F.col("return_date")).alias("days"))
    basic = d.groupBy("rating").agg(
        F.count(F.lit(1)).alias("rentals"), F.avg("days").alias("avg_days"), F.max("days").alias("max_days")
    )
    med = exact_median(d, ["rating"], "days", "median_days")
    return basic.join(med, "rating").select("rating", "rentals", "avg_days", "median_days", "max_days")


def approx_film_renters(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per rented film (HyperLogLog++, mergeable)."""
    t = _tables(spark, tables_dir)
    inv = t("inventory", "inventory_id", "film_id")
    return (
        t("rental", "inventory_id", "customer_id")
        .join(inv, "inventory_id")
        .groupBy("film_id")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_renters"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the delivered tables.
# ---------------------------------------------------------------------------

# Distinct rentals and payments with UTC wall-clock timestamps, and the
# payments that reach a film.
_DISTINCT_SQL = """
r AS (SELECT DISTINCT rental_id, timezone('UTC', rental_date) AS rental_date, inventory_id, customer_id,
                      timezone('UTC', return_date) AS return_date, staff_id,
                      timezone('UTC', last_update) AS last_update FROM rental),
p AS (SELECT DISTINCT payment_id, customer_id, staff_id, rental_id, amount,
                      timezone('UTC', payment_date) AS payment_date FROM payment),
pf AS (SELECT p.*, i.film_id, i.store_id FROM p JOIN r ON p.rental_id = r.rental_id
       JOIN inventory i ON r.inventory_id = i.inventory_id)
"""

RENTAL_COUNTS_PER_FILM_SQL = f"""
WITH {_DISTINCT_SQL}
SELECT f.film_id, f.title, COUNT(DISTINCT r.rental_id) AS rentals
FROM film f LEFT JOIN inventory i ON f.film_id = i.film_id LEFT JOIN r ON r.inventory_id = i.inventory_id
GROUP BY f.film_id, f.title
"""

REVENUE_PER_FILM_SQL = f"""
WITH {_DISTINCT_SQL}
SELECT f.film_id, f.title, CAST(COALESCE(SUM(pf.amount), 0) AS DECIMAL(15,2)) AS revenue
FROM film f LEFT JOIN pf ON pf.film_id = f.film_id
GROUP BY f.film_id, f.title
"""

CATEGORY_REVENUE_MONTHLY_SQL = f"""
WITH {_DISTINCT_SQL}
SELECT c.category_id, c.name, CAST(date_trunc('month', pf.payment_date) AS DATE) AS month,
       CAST(SUM(pf.amount) AS DECIMAL(15,2)) AS revenue
FROM pf JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON pf.film_id = fc.film_id
JOIN category c ON c.category_id = fc.category_id
GROUP BY ALL
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
WITH {_DISTINCT_SQL},
per AS (SELECT fc.category_id, SUM(pf.amount) AS revenue
        FROM pf JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON pf.film_id = fc.film_id
        GROUP BY 1),
rows AS (SELECT c.category_id, c.name, CAST(COALESCE(per.revenue, 0) AS DECIMAL(15,2)) AS revenue
         FROM category c LEFT JOIN per ON per.category_id = c.category_id)
SELECT *, CAST(revenue AS DOUBLE) / (SELECT SUM(CAST(revenue AS DOUBLE)) FROM rows) AS share FROM rows
"""

STORE_REVENUE_DAILY_SQL = f"""
WITH {_DISTINCT_SQL}
SELECT store_id, CAST(payment_date AS DATE) AS day, COUNT(*) AS payments,
       CAST(SUM(amount) AS DECIMAL(15,2)) AS revenue
FROM pf GROUP BY ALL
"""

OVERDUE_RENTALS_SQL = f"""
WITH {_DISTINCT_SQL},
k AS (SELECT r.*, i.film_id, r.rental_date + f.rental_duration * INTERVAL 1 DAY AS due_date
      FROM r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id)
SELECT rental_id, customer_id, film_id, due_date, return_date,
       CAST(floor((epoch_us(COALESCE(return_date, TIMESTAMP '2022-09-01 00:00:00')) - epoch_us(due_date))
                  / 86400000000.0) AS INTEGER) AS days_overdue
FROM k
WHERE (return_date IS NOT NULL AND return_date > due_date)
   OR (return_date IS NULL AND due_date < TIMESTAMP '2022-09-01 00:00:00')
"""

CUSTOMER_RENTAL_SUMMARY_SQL = f"""
WITH {_DISTINCT_SQL},
c AS (SELECT customer_id, COUNT(*) AS rentals, MIN(rental_date) AS first_rental, MAX(rental_date) AS last_rental
      FROM r GROUP BY 1),
pp AS (SELECT customer_id, SUM(amount) AS total_paid FROM p GROUP BY 1)
SELECT c.customer_id, rentals, first_rental, last_rental,
       CAST(floor((epoch_us(TIMESTAMP '2022-09-01 00:00:00') - epoch_us(last_rental)) / 86400000000.0) AS INTEGER)
         AS recency_days,
       CAST(COALESCE(total_paid, 0) AS DECIMAL(15,2)) AS total_paid
FROM c LEFT JOIN pp ON c.customer_id = pp.customer_id
"""

INVENTORY_UTILIZATION_SQL = f"""
WITH {_DISTINCT_SQL},
u AS (SELECT inventory_id, COUNT(*) AS rentals,
             SUM((epoch_us(LEAST(COALESCE(return_date, TIMESTAMP '2022-09-01 00:00:00'),
                                 TIMESTAMP '2022-09-01 00:00:00')) - epoch_us(rental_date)) / 86400000000.0)
               AS rented_days
      FROM r GROUP BY 1)
SELECT i.inventory_id, i.film_id, COALESCE(u.rentals, 0) AS rentals, COALESCE(u.rented_days, 0.0) AS rented_days,
       COALESCE(u.rented_days, 0.0) / 123.0 AS utilization
FROM inventory i LEFT JOIN u ON u.inventory_id = i.inventory_id
"""

FILMS_NEVER_RENTED_SQL = """
SELECT f.film_id, f.title, COUNT(*) AS copies
FROM film f JOIN inventory i ON i.film_id = f.film_id
GROUP BY f.film_id, f.title
HAVING COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id)) = 0
"""

UNPAID_RENTALS_SQL = """
SELECT DISTINCT rental_id, timezone('UTC', rental_date) AS rental_date, customer_id FROM rental r
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
"""

ORPHAN_PAYMENTS_SQL = """
SELECT DISTINCT payment_id, rental_id, amount, timezone('UTC', payment_date) AS payment_date,
       CASE WHEN rental_id IS NULL THEN 'no_rental_id' ELSE 'unknown_rental' END AS reason
FROM payment p
WHERE rental_id IS NULL OR NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
"""

ACTOR_PAIR_COAPPEARANCE_SQL = """
WITH fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, COUNT(*) AS films
FROM fa a JOIN fa b ON a.film_id = b.film_id AND a.actor_id < b.actor_id
GROUP BY 1, 2
"""

TOP_FILMS_PER_CATEGORY_SQL = f"""
WITH {_DISTINCT_SQL},
fr AS (SELECT i.film_id, COUNT(*) AS rentals FROM r JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1),
ranked AS (
  SELECT c.category_id, fr.film_id, fr.rentals,
         row_number() OVER (PARTITION BY c.category_id ORDER BY fr.rentals DESC, fr.film_id) AS rank
  FROM fr JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = fr.film_id
  JOIN category c ON c.category_id = fc.category_id)
SELECT category_id, CAST(rank AS INTEGER) AS rank, film_id, rentals FROM ranked WHERE rank <= 5
"""

ACTOR_REVENUE_SQL = f"""
WITH {_DISTINCT_SQL},
fr AS (SELECT film_id, SUM(amount) AS revenue FROM pf GROUP BY 1)
SELECT fa.actor_id, CAST(COALESCE(SUM(fr.revenue), 0) AS DECIMAL(15,2)) AS revenue
FROM (SELECT DISTINCT actor_id, film_id FROM film_actor) fa LEFT JOIN fr ON fr.film_id = fa.film_id
GROUP BY 1
"""

RENTAL_DURATION_STATS_SQL = f"""
WITH {_DISTINCT_SQL},
d AS (SELECT f.rating, (epoch_us(r.return_date) - epoch_us(r.rental_date)) / 86400000000.0 AS days
      FROM r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id
      WHERE r.return_date IS NOT NULL)
SELECT rating, COUNT(*) AS rentals, AVG(days) AS avg_days, quantile_cont(days, 0.5) AS median_days,
       MAX(days) AS max_days
FROM d GROUP BY 1
"""
