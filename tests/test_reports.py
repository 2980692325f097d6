"""Stockouts, baskets, forecasts, balances and wide tables on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations

import pytest

from tallyspark.plans import availability, baskets, reporting

from .conftest import assert_same_rows, duck_rows, tables_dir


def at(text):
    return dt.datetime.fromisoformat(f"2022-{text}")


def test_stockout_periods(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    inventory = spark.createDataFrame([(1, 10, 1), (2, 10, 1), (3, 10, 2), (4, 11, 1)], "inventory_id bigint, film_id bigint, store_id bigint")
    rentals = [
        # Copy 1: two overlapping rentals, then one that starts at the moment of the return; copy 2 is out inside.
        (1, 1, at("05-01 00:00"), at("05-03 00:00")),
        (2, 1, at("05-02 00:00"), at("05-04 00:00")),
        (3, 1, at("05-04 00:00"), at("05-05 00:00")),
        (4, 2, at("05-02 12:00"), at("05-04 06:00")),
        (4, 2, at("05-02 12:00"), at("05-04 06:00")),
        # Copy 3 is the only one in its store: empty and negative periods don't count, an open one ends with the report.
        (5, 3, at("06-01 00:00"), at("06-01 00:00")),
        (6, 3, at("06-02 00:00"), at("06-01 00:00")),
        (7, 3, at("08-31 12:00"), None),
        (8, 99, at("05-01 00:00"), at("05-09 00:00")),
    ]
    rental = spark.createDataFrame(rentals, "rental_id bigint, inventory_id bigint, rental_date timestamp_ntz, return_date timestamp_ntz")
    rental = rental.selectExpr("rental_id", "inventory_id", "cast(rental_date as timestamp)", "cast(return_date as timestamp)")
    found = availability.stockout_periods(inventory, rental).selectExpr("film_id", "store_id", "copies", "cast(out_from as string)", "cast(out_until as string)", "hours")
    assert sorted(map(tuple, found.collect())) == [
        (10, 1, 2, "2022-05-02 12:00:00", "2022-05-04 06:00:00", 42.0),
        (10, 2, 1, "2022-08-31 12:00:00", "2022-09-01 00:00:00", 12.0),
    ]


@pytest.mark.parametrize("block", [2, 3, 200])
def test_pairs_of_large_baskets(spark, block):
    given = [list("abcdefg"), ["a"], ["b", "g"], list("acg")]
    expected = {}
    for basket in given:
        for pair in combinations(basket, 2):
            expected[pair] = expected.get(pair, 0) + 1
    rows = baskets.basket_pairs(spark.createDataFrame([(b,) for b in given], "products array<string>"), block).collect()
    assert {(r.product_a, r.product_b): r.baskets for r in rows} == expected and len(rows) == len(expected)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_products_bought_together(spark, dataset):
    folder = tables_dir(dataset)
    assert_same_rows(baskets.products_bought_together(spark, folder).collect(), duck_rows(folder, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL))


@pytest.fixture
def store(spark, scratch):
    """A folder with a tiny rental store: film 2 is unknown, rental 4 has no known copy, rental 1 is delivered twice."""
    def write(name, schema, *rows):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")

    write("film", "film_id long, title string, rating string, rental_duration int, rental_rate decimal(4,2)", (1, "UP", "G", 3, Decimal("2.50")))
    write("inventory", "inventory_id long, film_id long, store_id long", (1, 1, 1), (2, 2, 2))
    write("category", "category_id long, name string", (1, "Drama"), (2, "Drama"), (3, "Action"))
    write("film_category", "film_id long, category_id long", (1, 1), (1, 2), (1, 3), (1, 9), (2, 9), (1, 1))
    first = (1, at("05-01 10:00"), 1, 7, at("05-06 12:00"))
    rentals = [first, first, (2, at("05-01 10:00"), 1, 8, at("05-02 10:00")), (3, at("05-03 10:00"), 2, 7, None), (4, at("05-04 10:00"), 5, 7, None)]
    write("rental", "rental_id long, rental_date timestamp, inventory_id long, customer_id long, return_date timestamp", *rentals)
    paid = (1, 7, 1, Decimal("2.50"))
    write("payment", "payment_id long, customer_id long, rental_id long, amount decimal(5,2)", paid, paid, (2, 7, 1, Decimal("1.00")), (3, 9, None, Decimal("4.00")))
    return scratch


def test_rental_reporting_table(spark, store):
    found = sorted(tuple(r)[:1] + tuple(r)[2:] for r in reporting.rental_reporting_table(spark, store).collect())
    money = Decimal
    assert found == [
        (1, 7, 1, 1, "UP", "G", "Action,Drama,Drama", 2, money("3.50"), True),
        (2, 8, 1, 1, "UP", "G", "Action,Drama,Drama", 0, money("0.00"), False),
        (3, 7, 2, 2, None, None, None, 0, money("0.00"), None),
        (4, 7, None, None, None, None, None, 0, money("0.00"), None),
    ]


def test_customer_balances(spark, store):
    found = {r.customer_id: tuple(map(str, r[1:])) for r in reporting.customer_balances(spark, store).collect()}
    # Customer 7 was two whole days late with rental 1, and two more rentals have no price.
    assert found == {
        7: ("2.50", "2.00", "3.50", "1.00", "2"),
        8: ("2.50", "0.00", "0.00", "2.50", "0"),
        9: ("0.00", "0.00", "4.00", "-4.00", "0"),
    }


def test_sales_by_state_and_age(spark):
    d = dt.date
    gold = [("a", d(2000, 2, 29), "Ohio"), ("a", None, "Utah"), ("b", None, "Iowa"), ("b", None, None), (None, d(1990, 1, 1), "Maine")]
    gold = spark.createDataFrame(gold, "client_id string, birth_date date, state string")
    sales = [("a", d(2010, 2, 28), " TV ", 1.0), ("a", d(2010, 3, 1), "tv", 2.0), ("a", d(2010, 3, 1), "tv", 2.0), ("a", d(1999, 1, 1), "tv", 3.0)]
    sales += [("a", None, None, 4.0), ("b", d(2010, 3, 1), "tv", 5.0), (None, d(2010, 3, 1), "tv", 6.0), ("x", d(2010, 3, 1), "tv", 7.0)]
    silver = spark.createDataFrame(sales, "client_id string, purchase_date date, product_name string, price double")
    found = {tuple(r) for r in reporting.sales_by_buyer(silver, gold).collect()}
    assert found == {
        ("Ohio", 0, "tv", 1, 1.0), ("Ohio", 10, "tv", 2, 4.0), ("Ohio", None, "tv", 1, 3.0), ("Ohio", None, None, 1, 4.0),
        ("Iowa", None, "tv", 1, 5.0), (None, None, "tv", 2, 13.0),
    }
