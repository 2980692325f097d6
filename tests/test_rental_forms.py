"""Where the id-based and name-based forms of the rental questions differ, on built rows."""

from __future__ import annotations

import pytest

from tallyspark.plans import rentals


def _cats(spark, rows):
    return spark.createDataFrame(rows, "category_id bigint, name string")


def test_namesakes_and_unknown_categories(spark):
    cat = _cats(spark, [(1, "Drama"), (2, "Drama"), (3, "Westerns")])
    fc = spark.createDataFrame([(10, 1), (11, 2), (12, 2), (13, 9)], "film_id bigint, category_id bigint")
    by_id = [tuple(r) for r in rentals.films_per_category_by_id(fc, cat).collect()]
    assert by_id == [("Drama", 2), ("Drama", 1)]
    by_name = [tuple(r) for r in rentals.films_per_category_by_name(fc, cat).collect()]
    assert by_name == [("Drama", 3), (None, 1)]


def test_category_subquery_must_be_unique(spark):
    fa = spark.createDataFrame([(1, 10), (2, 11), (2, 10)], "actor_id bigint, film_id bigint")
    fc = spark.createDataFrame([(10, 1), (11, 2)], "film_id bigint, category_id bigint")
    actor = spark.createDataFrame([(1, "A", "X"), (2, "B", None)], "actor_id bigint, first_name string, last_name string")
    film = spark.createDataFrame([(10,), (11,)], "film_id bigint")
    twice = _cats(spark, [(1, "Children"), (2, "Children")])
    with pytest.raises(Exception):
        rentals.top_actors_in_category_per_id(fa, fc, twice, actor).collect()
    got = [tuple(r) for r in rentals.top_actors_in_category_per_name(fa, actor, film, fc, twice).collect()]
    assert got == [("B", 2), ("A X", 1)]
    none = _cats(spark, [(1, "Comedy")])
    assert rentals.top_actors_in_category_per_id(fa, fc, none, actor).collect() == []


def test_cast_without_rentals(spark):
    fa = spark.createDataFrame([(1, 10), (2, 11), (3, 10)], "actor_id bigint, film_id bigint")
    inv = spark.createDataFrame([(100, 10)], "inventory_id bigint, film_id bigint")
    rental = spark.createDataFrame([(1000, 100), (1001, 100)], "rental_id bigint, inventory_id bigint")
    actor = spark.createDataFrame([(1, "A", "X"), (2, "B", "Y")], "actor_id bigint, first_name string, last_name string")
    film = spark.createDataFrame([(10,), (11,)], "film_id bigint")
    by_id = [tuple(r) for r in rentals.top_actors_by_rentals_per_id(fa, inv, rental, actor).collect()]
    assert by_id == [("A", "X"), (None, None), ("B", "Y")]  # actor 3 is unknown; actor 2 ranks last with 0
    by_name = [tuple(r) for r in rentals.top_actors_by_rentals_per_name(fa, actor, film, inv, rental).collect()]
    assert by_name == [("A X", 2), (None, 2)]


def test_top_category_by_revenue(spark):
    from decimal import Decimal

    rental = spark.createDataFrame([(1, 100), (2, 101), (3, 999)], "rental_id bigint, inventory_id bigint")
    inv = spark.createDataFrame([(100, 10), (101, 11)], "inventory_id bigint, film_id bigint")
    fc = spark.createDataFrame([(10, 1), (11, 2), (11, 3)], "film_id bigint, category_id bigint")
    paid = spark.createDataFrame(
        [(1, 1, Decimal("5.00")), (2, 2, Decimal("3.00")), (3, 3, Decimal("99.00"))],
        "payment_id bigint, rental_id bigint, amount decimal(5,2)",
    )
    # Categories 2 and 3 share a name, and each counts the film in both of them.
    cat = _cats(spark, [(1, "Comedy"), (2, "Drama"), (3, "Drama")])
    got = rentals.top_category_by_revenue_inner(rental, inv, fc, cat, paid).collect()
    assert [r.name for r in got] == ["Drama"]


def test_films_without_copies_are_sorted(spark, scratch):
    spark.createDataFrame([(1, "B"), (2, "A"), (3, "C"), (4, "B")], "film_id bigint, title string").write.parquet(f"{scratch}/film.parquet")
    spark.createDataFrame([(1, 3), (2, None)], "inventory_id bigint, film_id bigint").write.parquet(f"{scratch}/inventory.parquet")
    assert [r.film_name for r in rentals.films_not_in_inventory_sql(spark, scratch).collect()] == ["A", "B", "B"]
