"""Wide and summary tables for reports: rentals, customer balances, and sales by state and age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..catalog import Warehouse
from ..operators.joins import left_join_null_safe_keys
from ..sources.tables import Tables
from .rental_analytics import MONEY, distinct_payments, distinct_rentals, overdue_rentals
from .sales_analytics import product_key
from .warehouse import enrich_customers, silver_customers_frame, silver_profiles_frame, silver_sales_frame


def _money(total: str) -> F.Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY).alias(total)


def rental_facts(t: Tables, overdue: DataFrame) -> DataFrame:
    """One row for each rental with its store, film, categories, payments and lateness.

    Unknown copies and films leave NULLs; ``overdue`` names the rentals that are late (rental_id).
    """
    names = (
        t("film_category", "film_id", "category_id").distinct()
        .join(t("category", "category_id", "name"), "category_id")
        .groupBy("film_id")
        .agg(F.array_join(F.array_sort(F.collect_list("name")), ",").alias("categories"))
    )
    films = t("film", "film_id", "title", "rating").withColumn("known", F.lit(True))
    copies = t("inventory", "inventory_id", "store_id", "film_id").join(films, "film_id", "left").join(names, "film_id", "left")
    paid = distinct_payments(t("payment", "payment_id", "rental_id", "amount")).where("rental_id IS NOT NULL")
    paid = paid.groupBy("rental_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid"))
    rentals = distinct_rentals(t("rental", "rental_id", "rental_date", "customer_id", "inventory_id"))
    late = overdue.select("rental_id", F.lit(True).alias("late"))
    rows = rentals.join(copies, "inventory_id", "left").join(paid, "rental_id", "left").join(late, "rental_id", "left")
    return rows.select(
        "rental_id",
        F.to_date("rental_date").alias("rental_day"),
        "customer_id",
        "store_id",
        "film_id",
        "title",
        "rating",
        "categories",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        _money("paid"),
        F.when(F.col("known"), F.coalesce("late", F.lit(False))).alias("overdue"),
    )


def rental_reporting_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the wide rental table to the gold layer, replacing its earlier content, and return it."""
    wh = Warehouse.fresh(spark, "reporting")
    wh.replace("gold", "rentals", rental_facts(Tables(spark, tables_dir), overdue_rentals(spark, tables_dir)))
    return wh.table("gold", "rentals")


def customer_balances(spark: SparkSession, tables_dir: str, late_fee: str = "1.00") -> DataFrame:
    """What each customer of a rental or payment owes (positive) or has overpaid.

    Charges are the rates of the rented films, and ``late_fee`` for each whole day that a rental is overdue. Rentals
    of unknown copies or films cost nothing and are counted. Payments count by their own customer.
    """
    session.prepare(spark)
    t = Tables(spark, tables_dir)
    rates = t("inventory", "inventory_id", "film_id").join(t("film", "film_id", "rental_rate"), "film_id")
    rentals = distinct_rentals(t("rental", "rental_id", "customer_id", "inventory_id"))
    rentals = rentals.join(rates.select("inventory_id", "rental_rate"), "inventory_id", "left")
    none, one = F.lit(0).cast(MONEY), F.lit(1).cast("bigint")

    def amounts(rows: DataFrame, **columns: F.Column) -> DataFrame:
        """Rows of a customer with one amount each; the others are 0."""
        rest = {c: none for c in ("charges", "late_fees", "paid")} | {"unpriced_rentals": F.lit(0).cast("bigint")}
        return rows.select("customer_id", *[column.alias(name) for name, column in {**rest, **columns}.items()])

    priced = F.coalesce("rental_rate", F.lit(0)).cast(MONEY)
    fees = (F.col("days_overdue") * F.lit(late_fee).cast("decimal(10,2)")).cast(MONEY)
    rows = amounts(rentals, charges=priced, unpriced_rentals=F.when(F.col("rental_rate").isNull(), one).otherwise(0))
    rows = rows.unionByName(amounts(overdue_rentals(spark, tables_dir), late_fees=fees))
    rows = rows.unionByName(amounts(distinct_payments(t("payment", "payment_id", "customer_id", "amount")), paid=F.col("amount").cast(MONEY)))
    sums = rows.groupBy("customer_id").agg(*[F.sum(c).cast(MONEY).alias(c) for c in ("charges", "late_fees", "paid")], F.sum("unpriced_rentals").alias("unpriced_rentals"))
    balance = (F.col("charges") + F.col("late_fees") - F.col("paid")).cast(MONEY).alias("balance")
    return sums.select("customer_id", "charges", "late_fees", "paid", balance, "unpriced_rentals")


def sales_by_buyer(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Sales and revenue by the buyer's state, age group (its first year, in tens) and product.

    Of several gold rows of a client the greatest by (birth_date, state) counts, NULL lowest. Someone born on
    29 February turns a year older on 1 March in other years. Sales are summed up by client, day and product before
    they meet the clients, so a client with very many sales is no burden.
    """
    buyer = gold.where("client_id IS NOT NULL").groupBy("client_id").agg(F.max(F.struct("birth_date", "state")).alias("buyer"))
    day = F.to_date("purchase_date").alias("day")
    sums = silver.groupBy("client_id", day, product_key().alias("product")).agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("revenue"))
    rows = left_join_null_safe_keys(sums, buyer, "client_id").select("*", "buyer.birth_date", "buyer.state")

    def month_and_day(date: str) -> F.Column:
        return F.month(date) * 100 + F.day(date)

    age = F.year("day") - F.year("birth_date") - (month_and_day("day") < month_and_day("birth_date")).cast("int")
    age_from = F.when(F.col("day") >= F.col("birth_date"), age - age % 10).cast("int")
    return rows.groupBy("state", age_from.alias("age_from"), "product").agg(F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"))


def sales_by_state_and_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    gold = enrich_customers(silver_customers_frame(spark, tables_dir), silver_profiles_frame(spark, tables_dir))
    return sales_by_buyer(silver_sales_frame(spark, tables_dir), gold)
