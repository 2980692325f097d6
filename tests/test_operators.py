"""Exact medians under skew, graph jobs against brute force, approximate reports within bounds."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from tallyspark.operators.quantiles import exact_median, exact_quantile
from tallyspark.plans import graphs, sales_analytics, warehouse

from .conftest import tables_dir


def test_exact_median_with_a_hot_group(spark):
    rnd = random.Random(5)
    rows = [("hot", float(rnd.randint(0, 500))) for _ in range(3000)]
    rows += [("cold", float(v)) for v in (1, 2, 3, 4)] + [("one", 7.0)] + [(None, 1.0), (None, 3.0)]
    rows += [("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    assert got == {g: statistics.median(vs) for g, vs in groups.items()}


def test_exact_median_of_many_values_ignores_how_input_is_stored(spark):
    n = 400_001
    # 7919 and n have no common factor, so every value from 0 to n - 1 occurs once.
    df = spark.range(n).select(F.lit("g").alias("g"), (F.col("id") * 7919 % n).alias("v"))
    assert exact_median(df, ["g"], "v", "m").first().m == n // 2
    assert exact_quantile(df, ["g"], "v", 0.9, "q").first().q == -(-n * 9 // 10) - 1
    cached = df.persist()
    assert exact_median(cached, ["g"], "v", "m").first().m == n // 2
    cached.unpersist()
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert exact_median(df, ["g"], "v", "m").first().m == n // 2
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_exact_quantile_definition(spark):
    df = spark.createDataFrame([("a", float(v)) for v in range(1, 101)], "g string, v double")
    got = exact_quantile(df, ["g"], "v", 0.9, "q").first().q
    assert got == 90.0


def _brute_components(pairs, isolated):
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    for v in isolated:
        adj[v]
    comp = {}
    for v in sorted(adj):
        if v in comp:
            continue
        stack, members = [v], []
        comp[v] = v
        while stack:
            u = stack.pop()
            members.append(u)
            for w in adj[u]:
                if w not in comp:
                    comp[w] = v
                    stack.append(w)
    return comp


def test_components_and_hops_on_a_built_graph(spark):
    # films: 1 -> actors 1,2 ; 2 -> 2,3 ; 3 -> 5,6 (repeated row) ; 4 -> 9 alone
    fa = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (3, 2), (5, 3), (6, 3), (6, 3), (9, 4)], "actor_id bigint, film_id bigint")
    actor = spark.createDataFrame([(a,) for a in (1, 2, 3, 5, 6, 9, 11)], "actor_id bigint")
    comps = {r.actor_id: (r.component_id, r.component_size) for r in graphs.connected_components(fa, actor).collect()}
    assert comps == {1: (1, 3), 2: (1, 3), 3: (1, 3), 5: (5, 2), 6: (5, 2), 9: (9, 1), 11: (11, 1)}
    hops = {r.actor_id: r.hops for r in graphs.degrees_from(fa, 1).collect()}
    assert hops == {1: 0, 2: 1, 3: 2}
    assert {r.actor_id: r.hops for r in graphs.degrees_from(fa, 11).collect()} == {11: 0}


def test_pagerank_matches_power_iteration(spark):
    fa_rows = [(1, 1), (2, 1), (3, 1), (3, 2), (4, 2), (5, 3), (6, 4)]
    fa = spark.createDataFrame(fa_rows, "actor_id bigint, film_id bigint")
    got = {r.actor_id: (r.rank, r.degree) for r in graphs.pagerank(fa).collect()}
    casts = defaultdict(set)
    for a, f in fa_rows:
        casts[f].add(a)
    adj = defaultdict(set)
    for members in casts.values():
        for a in members:
            adj[a] |= members - {a}
    nodes = sorted({a for a, _ in fa_rows})
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        dangling = sum(r[v] for v in nodes if not adj[v])
        r = {v: 0.15 / n + 0.85 * (sum(r[u] / len(adj[u]) for u in adj[v]) + dangling / n) for v in nodes}
    for v in nodes:
        assert abs(got[v][0] - r[v]) < 1e-9
        assert got[v][1] == len(adj[v])
    assert abs(sum(x for x, _ in got.values()) - 1.0) < 1e-9


def test_approximate_reports_within_bounds(spark):
    folder = tables_dir("sf0.01")
    silver = warehouse.silver_sales_frame(spark, folder).persist()
    exact_days = {
        r.day: r.n
        for r in silver.where(F.col("purchase_date").isNotNull())
        .groupBy(F.to_date("purchase_date").alias("day"))
        .agg(F.countDistinct("client_id").alias("n"))
        .collect()
    }
    approx_days = {r.day: r.approx_customers for r in sales_analytics.approx_distinct_customers_per_day(silver).collect()}
    assert set(approx_days) == set(exact_days)
    for d, n in exact_days.items():
        assert abs(approx_days[d] - n) <= 0.05 * n
    counts = {r.product: r.n for r in silver.groupBy(sales_analytics.product_key().alias("product")).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    top = {r.product: r.approx_sales for r in sales_analytics.best_sellers(silver).collect()}
    for p, n in counts.items():
        if n >= 0.025 * total:
            assert p in top and abs(top[p] - n) <= 0.02 * n
        if n < 0.015 * total:
            assert p not in top
    prices = defaultdict(list)
    for r in silver.select(sales_analytics.product_key().alias("product"), "price").collect():
        prices[r.product].append(r.price)
    for r in sales_analytics.approx_quantiles(silver).collect():
        vals = sorted(prices[r.product])
        assert r.sales == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            def exact(qq):
                k = max(1, -(-qq * len(vals) // 1))
                return vals[min(len(vals), int(k)) - 1]
            lo, hi = exact(max(q - 0.01, 0.0)), exact(min(q + 0.01, 1.0))
            assert lo <= got <= hi
    silver.unpersist()


def test_approx_film_renters_within_bounds(spark):
    from tallyspark.plans import rental_analytics

    folder = tables_dir("sf0.01")
    rental = spark.read.parquet(f"{folder}/rental.parquet")
    inventory = spark.read.parquet(f"{folder}/inventory.parquet")
    exact = {
        r.film_id: r.n
        for r in rental.join(inventory, "inventory_id")
        .groupBy("film_id")
        .agg(F.countDistinct("customer_id").alias("n"))
        .collect()
    }
    approx = {r.film_id: r.approx_renters for r in rental_analytics.approx_film_renters(spark, folder).collect()}
    assert set(approx) == set(exact)
    for film, n in exact.items():
        assert abs(approx[film] - n) <= 0.05 * n
