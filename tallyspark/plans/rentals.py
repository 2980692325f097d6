"""The five questions on the film-rental store, each in two forms.

The ``*_sql`` form counts per id over inner joins; the ``*_df`` form counts
per name after left joins. They differ on orphan keys, namesakes and empty
groups, and both are kept on purpose.

Joins that would multiply rows (film_actor x inventory x rental, payment x
film_category) are never materialized: counts and sums are aggregated to the
join key first and multiplied through, which gives the same totals with
shuffles of aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..sources.tables import Tables

MONEY = "decimal(15,2)"


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    session.prepare(spark)
    return Tables(spark, tables_dir)


def full_name(first: str = "first_name", last: str = "last_name"):
    """First and last name joined by one space, skipping NULL parts."""
    return F.concat_ws(" ", F.col(first), F.col(last))


def rental_rows_per_film(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per film_id: the number of (inventory row, rental row) combinations.

    Every rental row counts, repeats included, as an inner join would.
    """
    per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        inventory.select("inventory_id", "film_id")
        .join(per_copy, "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("n").alias("n"))
    )


def _film_multiplicity(film: DataFrame) -> DataFrame:
    """Film rows per film_id; a left join repeats a row once per film row."""
    return film.groupBy("film_id").agg(F.count(F.lit(1)).alias("film_rows"))


# ---------------------------------------------------------------------------
# Films per category
# ---------------------------------------------------------------------------


def films_per_category_by_id(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Films per category id, named by an inner join; largest first, ties by id."""
    counts = film_category.groupBy("category_id").agg(F.count("film_id").alias("count_films"))
    cat = category.select("category_id", "name")
    return (
        counts.join(cat, "category_id")
        .orderBy(F.desc("count_films"), F.asc("category_id"))
        .select(F.col("name").alias("category_name"), "count_films")
    )


def films_per_category_by_name(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Films per category name after a left join: namesakes merge, unknown ids give NULL."""
    cat = category.select("category_id", "name")
    return (
        film_category.select("category_id")
        .join(cat, "category_id", "left")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("name"))
    )


def films_per_category_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return films_per_category_by_id(t("film_category", "film_id", "category_id"), t("category"))


def films_per_category_df(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return films_per_category_by_name(t("film_category", "film_id", "category_id"), t("category"))


# ---------------------------------------------------------------------------
# Top actors by rentals
# ---------------------------------------------------------------------------


def actor_rental_scores(film_actor: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per actor_id of film_actor: film_actor x inventory x rental combinations (0 if none)."""
    per_film = rental_rows_per_film(inventory, rental)
    return (
        film_actor.select("actor_id", "film_id")
        .join(per_film, "film_id", "left")
        .groupBy("actor_id")
        .agg(F.sum(F.coalesce("n", F.lit(0))).alias("n"))
    )


def top_actors_by_rentals_per_id(
    film_actor: DataFrame, inventory: DataFrame, rental: DataFrame, actor: DataFrame, k: int = 10
) -> DataFrame:
    """Names of the k actor ids with the most rentals, ties by id; no counts."""
    top = actor_rental_scores(film_actor, inventory, rental).orderBy(F.desc("n"), F.asc("actor_id")).limit(k)
    names = actor.select("actor_id", "first_name", "last_name")
    return (
        top.join(names, "actor_id", "left")
        .orderBy(F.desc("n"), F.asc("actor_id"))
        .select("first_name", "last_name")
    )


def top_actors_by_rentals_per_name(
    film_actor: DataFrame,
    actor: DataFrame,
    film: DataFrame,
    inventory: DataFrame,
    rental: DataFrame,
    k: int = 10,
) -> DataFrame:
    """The k full names with most rentals after left joins from film_actor.

    A film_actor row stands for (film rows) x (copies) x (rentals of each copy)
    joined rows; rows without a rental are dropped, so names with none vanish.
    Missing actors share the NULL name.
    """
    per_film = rental_rows_per_film(inventory, rental).join(
        _film_multiplicity(film), "film_id", "left"
    ).select("film_id", (F.col("n") * F.coalesce("film_rows", F.lit(1))).alias("n"))
    per_actor = (
        film_actor.select("actor_id", "film_id")
        .join(per_film, "film_id")
        .groupBy("actor_id")
        .agg(F.sum("n").alias("n"))
    )
    names = actor.select("actor_id", full_name().alias("full_name"))
    return (
        per_actor.join(names, "actor_id", "left")
        .groupBy("full_name")
        .agg(F.sum("n").alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("full_name"))
        .limit(k)
    )


def top_actors_by_rentals_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return top_actors_by_rentals_per_id(
        t("film_actor"), t("inventory"), t("rental", "rental_id", "inventory_id"), t("actor")
    )


def top_actors_by_rentals_df(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return top_actors_by_rentals_per_name(
        t("film_actor"), t("actor"), t("film", "film_id"), t("inventory"), t("rental", "rental_id", "inventory_id")
    )


# ---------------------------------------------------------------------------
# Top category by revenue
# ---------------------------------------------------------------------------


def _payment_sum_per_film(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per film_id: sum of amount over payment x rental x inventory combinations."""
    per_rental = payment.where(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(
        F.sum("amount").alias("amount")
    )
    per_copy = (
        rental.select("rental_id", "inventory_id")
        .join(per_rental, "rental_id")
        .groupBy("inventory_id")
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        inventory.select("inventory_id", "film_id")
        .join(per_copy, "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("amount").alias("amount"))
    )


def top_category_by_revenue_inner(
    rental: DataFrame,
    inventory: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    payment: DataFrame,
    k: int = 1,
) -> DataFrame:
    """Name of the category with the most payments over inner joins; ties by name."""
    per_film = _payment_sum_per_film(payment, rental, inventory)
    cat = category.select("category_id", "name")
    return (
        film_category.select("film_id", "category_id")
        .join(per_film, "film_id")
        .join(cat, "category_id")
        .groupBy("name")
        .agg(F.sum("amount").alias("total"))
        .orderBy(F.desc("total"), F.asc("name"))
        .limit(k)
        .select("name")
    )


def top_category_by_revenue_outer(
    payment: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    k: int = 1,
) -> DataFrame:
    """The category name with the largest total, joined outward from payment.

    Every payment row survives; where a link is missing its amount goes to
    the NULL name. Repeated rows multiply as left joins do.
    """
    # Each payment row fans out to: rental rows of its rental_id, copies of
    # each rental, film rows of the copy's film, film_category rows of the film
    # and category rows of each category id. Aggregate per key, then multiply.
    cat = category.select("category_id", F.col("name").alias("category_name"))
    cats_per_film = (
        film_category.select("film_id", "category_id")
        .join(cat, "category_id", "left")
        .groupBy("film_id", "category_name")
        .agg(F.count(F.lit(1)).alias("fc_rows"))
    )
    film_rows = _film_multiplicity(film)
    copy = inventory.select("inventory_id", "film_id")
    # Weight of one rental row per category name: copies x film rows x category rows.
    per_rental_inv = (
        rental.select("rental_id", "inventory_id")
        .join(copy, "inventory_id", "left")
        .join(film_rows, "film_id", "left")
        .join(cats_per_film, "film_id", "left")
        .select(
            "rental_id",
            "category_name",
            (F.coalesce("film_rows", F.lit(1)) * F.coalesce("fc_rows", F.lit(1))).alias("w"),
        )
        .groupBy("rental_id", "category_name")
        .agg(F.sum("w").alias("w"))
    )
    per_payment_rental = payment.groupBy("rental_id").agg(
        F.sum("amount").alias("amount")
    )
    matched = per_payment_rental.where(F.col("rental_id").isNotNull()).join(per_rental_inv, "rental_id")
    attributed = matched.select("category_name", (F.col("amount") * F.col("w")).alias("amount"))
    unmatched = per_payment_rental.join(per_rental_inv.select("rental_id").distinct(), "rental_id", "left_anti").select(
        F.lit(None).cast("string").alias("category_name"), "amount"
    )
    return (
        attributed.unionByName(unmatched)
        .groupBy("category_name")
        .agg(F.sum("amount").cast(MONEY).alias("total_amount"))
        .orderBy(F.desc("total_amount"), F.asc_nulls_last("category_name"))
        .limit(k)
    )


def top_category_by_revenue_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return top_category_by_revenue_inner(
        t("rental", "rental_id", "inventory_id"),
        t("inventory"),
        t("film_category"),
        t("category"),
        t("payment", "rental_id", "amount"),
    )


def top_category_by_revenue_df(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return top_category_by_revenue_outer(
        t("payment", "rental_id", "amount"),
        t("rental", "rental_id", "inventory_id"),
        t("inventory"),
        t("film", "film_id"),
        t("film_category"),
        t("category"),
    )


# ---------------------------------------------------------------------------
# Films not in inventory
# ---------------------------------------------------------------------------


def films_without_copies(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Film rows whose film_id has no inventory row; namesakes kept."""
    return film.select("film_id", "title").join(inventory.select("film_id"), "film_id", "left_anti")


def films_not_in_inventory_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return (
        films_without_copies(t("film"), t("inventory"))
        .select(F.col("title").alias("film_name"))
        .orderBy("film_name")
    )


def films_not_in_inventory_df(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return films_without_copies(t("film"), t("inventory")).select("title")


# ---------------------------------------------------------------------------
# Top actors in a category
# ---------------------------------------------------------------------------


def top_actors_in_category_per_id(
    film_actor: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    actor: DataFrame,
    name: str = "Children",
    k: int = 3,
) -> DataFrame:
    """Names of the k actor ids in most films of the one category called ``name``.

    The category id comes from a scalar subquery: no match gives no rows, and
    several matches fail the query.
    """
    cat_id = category.where(F.col("name") == F.lit(name)).select("category_id").scalar()
    per_film = (
        film_category.where(F.col("category_id") == cat_id)
        .groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = (
        film_actor.select("actor_id", "film_id")
        .join(per_film, "film_id")
        .groupBy("actor_id")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), F.asc("actor_id"))
        .limit(k)
    )
    return (
        top.join(actor.select("actor_id", "first_name", "last_name"), "actor_id", "left")
        .orderBy(F.desc("n"), F.asc("actor_id"))
        .select("first_name", "last_name")
    )


def top_actors_in_category_per_name(
    film_actor: DataFrame,
    actor: DataFrame,
    film: DataFrame,
    film_category: DataFrame,
    category: DataFrame,
    names: Sequence[str] = ("Children",),
    k: int = 3,
) -> DataFrame:
    """The k full names with most appearances in films of any listed category name."""
    cat = category.where(F.col("name").isin(list(names))).select("category_id")
    per_film = (
        film_category.select("film_id", "category_id")
        .join(cat, "category_id")
        .groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(_film_multiplicity(film), "film_id", "left")
        .select("film_id", (F.col("n") * F.coalesce("film_rows", F.lit(1))).alias("n"))
    )
    per_actor = (
        film_actor.select("actor_id", "film_id")
        .join(per_film, "film_id")
        .groupBy("actor_id")
        .agg(F.sum("n").alias("n"))
    )
    return (
        per_actor.join(actor.select("actor_id", full_name().alias("full_name")), "actor_id", "left")
        .groupBy("full_name")
        .agg(F.sum("n").alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("full_name"))
        .limit(k)
    )


def top_actors_in_category_sql(spark: SparkSession, tables_dir: str, name: str = "Children") -> DataFrame:
    t = _tables(spark, tables_dir)
    return top_actors_in_category_per_id(t("film_actor"), t("film_category"), t("category"), t("actor"), name)


def top_actors_in_category_df(
    spark: SparkSession, tables_dir: str, names: Sequence[str] = ("Children",)
) -> DataFrame:
    t = _tables(spark, tables_dir)
    return top_actors_in_category_per_name(
        t("film_actor"), t("actor"), t("film", "film_id"), t("film_category"), t("category"), names
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the delivered tables.
# ---------------------------------------------------------------------------

# Films per category name after a left join.
FILMS_PER_CATEGORY_BY_NAME_SQL = """
SELECT c.name, COUNT(*) AS count
FROM film_category fc LEFT JOIN category c ON fc.category_id = c.category_id
GROUP BY c.name
ORDER BY count DESC, c.name ASC NULLS LAST
"""

# Top 10 full names by rentals after left joins.
TOP_ACTORS_BY_RENTALS_PER_NAME_SQL = """
WITH a AS (SELECT actor_id, concat_ws(' ', first_name, last_name) AS full_name FROM actor)
SELECT a.full_name, COUNT(*) AS count
FROM film_actor fa
LEFT JOIN a ON fa.actor_id = a.actor_id
LEFT JOIN film f ON fa.film_id = f.film_id
LEFT JOIN inventory i ON fa.film_id = i.film_id
LEFT JOIN rental r ON i.inventory_id = r.inventory_id
WHERE r.rental_id IS NOT NULL
GROUP BY a.full_name
ORDER BY count DESC, a.full_name ASC NULLS LAST
LIMIT 10
"""

# Category name with most payments joined outward from payment.
TOP_CATEGORY_BY_REVENUE_OUTER_SQL = """
SELECT c.name AS category_name, CAST(SUM(p.amount) AS DECIMAL(15,2)) AS total_amount
FROM payment p
LEFT JOIN rental r ON p.rental_id = r.rental_id
LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
LEFT JOIN film f ON i.film_id = f.film_id
LEFT JOIN film_category fc ON i.film_id = fc.film_id
LEFT JOIN category c ON fc.category_id = c.category_id
GROUP BY c.name
ORDER BY total_amount DESC, category_name ASC NULLS LAST
LIMIT 1
"""

# Titles of films without a copy.
FILMS_NOT_IN_INVENTORY_SQL = """
SELECT f.title FROM film f WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""

# Top 3 full names in films of categories named Children, after left joins.
TOP_ACTORS_IN_CATEGORY_PER_NAME_SQL = """
WITH a AS (SELECT actor_id, concat_ws(' ', first_name, last_name) AS full_name FROM actor)
SELECT a.full_name, COUNT(*) AS count
FROM film_actor fa
LEFT JOIN a ON fa.actor_id = a.actor_id
LEFT JOIN film f ON fa.film_id = f.film_id
LEFT JOIN film_category fc ON fa.film_id = fc.film_id
LEFT JOIN category c ON fc.category_id = c.category_id
WHERE c.name IN ('Children')
GROUP BY a.full_name
ORDER BY count DESC, a.full_name ASC NULLS LAST
LIMIT 3
"""
