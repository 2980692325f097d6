"""The co-star graph: actors linked by acting in the same film.

Components and degrees of separation never build the actor-actor edge list:
they iterate over the bipartite actor-film graph (distinct film_actor rows),
so a film with a huge cast costs its cast size per step, not its square.
Each step is a join plus a grouped min; the loop stops when nothing changes.
Every step's result is written with ``checkpoint()`` into the shared
checkpoint folder: a step reads the previous labels twice, so without cutting
lineage the plan would double in size with every step, and a lost executor
would recompute all earlier steps.

PageRank needs each actor's number of distinct neighbours and shares rank
along distinct edges, so it runs over the distinct co-star pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import components
from ..sources.tables import Tables
from .rental_analytics import actor_pairs

CHECKPOINT_EVERY = 1


def _checkpointed(df: DataFrame, step: int) -> DataFrame:
    return df.checkpoint(eager=True) if step % CHECKPOINT_EVERY == 0 else df


def actor_film_edges(film_actor: DataFrame) -> DataFrame:
    return film_actor.select("actor_id", "film_id").distinct()


def connected_components(film_actor: DataFrame, actor: DataFrame | None = None) -> DataFrame:
    """Label every actor with the smallest actor_id of its co-star component.

    Actors and films are the nodes of one graph, so a large cast costs its size only.
    Actors of ``actor`` without any film are their own component.
    """
    pairs = actor_film_edges(film_actor).where(F.col("actor_id").isNotNull() & F.col("film_id").isNotNull())
    nodes = pairs.select(F.concat(F.lit("a"), "actor_id").alias("node"), F.concat(F.lit("f"), "film_id").alias("film"))
    labels = components.connected_components(nodes)
    labels = pairs.select("actor_id", F.concat(F.lit("a"), "actor_id").alias("node")).distinct().join(labels, "node")
    smallest = labels.groupBy("component").agg(F.min("actor_id").alias("component_id"))
    labels = labels.join(smallest, "component").select("actor_id", "component_id")
    if actor is not None:
        lone = actor.select("actor_id").distinct().join(labels.select("actor_id"), "actor_id", "left_anti")
        labels = labels.unionByName(lone.withColumn("component_id", F.col("actor_id")))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("actor_id", "component_id", "component_size")


def degrees_from(film_actor: DataFrame, source: int, max_steps: int = 1000) -> DataFrame:
    """Breadth-first hops from ``source`` to every actor reachable through shared films."""
    spark = film_actor.sparkSession
    session.shared_root(spark)
    edges = actor_film_edges(film_actor).persist()
    reached = spark.createDataFrame([(int(source), 0)], "actor_id bigint, hops int")
    frontier = reached
    seen_films = spark.createDataFrame([], "film_id bigint")
    for step in range(1, max_steps + 1):
        films = frontier.join(edges, "actor_id").select("film_id").distinct().join(seen_films, "film_id", "left_anti")
        films = films.persist()
        nxt = (
            films.join(edges, "film_id")
            .select("actor_id")
            .distinct()
            .join(reached.select("actor_id"), "actor_id", "left_anti")
            .withColumn("hops", F.lit(step))
        )
        nxt = _checkpointed(nxt.persist(), step)
        if nxt.limit(1).count() == 0:
            break
        seen_films = seen_films.unionByName(films)
        reached = _checkpointed(reached.unionByName(nxt), step)
        frontier = nxt
    else:
        raise RuntimeError("search did not finish")
    return reached


def pagerank(
    film_actor: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_steps: int = 500
) -> DataFrame:
    """PageRank of every actor of the undirected co-star graph.

    r(v) = (1-d)/N + d * (sum over neighbours u of r(u)/deg(u) + sum over
    isolated w of r(w)/N). Iterates until the L1 change is below ``tol``.
    """
    spark = film_actor.sparkSession
    session.shared_root(spark)
    pairs = actor_pairs(film_actor).select("actor_a", "actor_b")
    both = pairs.select(F.col("actor_a").alias("src"), F.col("actor_b").alias("dst")).unionByName(
        pairs.select(F.col("actor_b").alias("src"), F.col("actor_a").alias("dst"))
    )
    vertices = film_actor.select("actor_id").distinct()
    degree = both.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    nodes = (
        vertices.join(degree.withColumnRenamed("src", "actor_id"), "actor_id", "left")
        .select("actor_id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"))
        .checkpoint(eager=True)
    )
    n = nodes.count()
    edges = both.join(nodes.withColumnRenamed("actor_id", "src"), "src").select("src", "dst", "degree")
    edges = edges.checkpoint(eager=True)
    ranks = nodes.select("actor_id", "degree", F.lit(1.0 / n).alias("rank")).persist()
    dangling = ranks.where(F.col("degree") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for step in range(1, max_steps + 1):
        base = (1.0 - damping) / n + damping * dangling / n
        contrib = (
            edges.join(ranks.select(F.col("actor_id").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") / F.col("degree")).alias("inflow"))
        )
        new = ranks.select("actor_id", "degree", F.col("rank").alias("old")).join(
            contrib.withColumnRenamed("dst", "actor_id"), "actor_id", "left"
        ).select(
            "actor_id",
            "degree",
            "old",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
        )
        new = _checkpointed(new.persist(), step)
        # One pass gives both the change and the rank mass of isolated actors.
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))),
            F.coalesce(F.sum(F.when(F.col("degree") == 0, F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks.unpersist()
        ranks = new.drop("old")
        if delta < tol:
            break
    else:
        raise RuntimeError("ranks did not converge")
    return ranks.select("actor_id", "rank", "degree")


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    session.prepare(spark)
    return Tables(spark, tables_dir)


def actor_costar_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return connected_components(t("film_actor", "actor_id", "film_id"), t("actor", "actor_id"))


def actor_degrees_from(spark: SparkSession, tables_dir: str, source: int | None = None) -> DataFrame:
    """Hops from ``source`` (by default the smallest actor_id of actor) to every reachable actor."""
    t = _tables(spark, tables_dir)
    if source is None:
        source = t("actor", "actor_id").agg(F.min("actor_id")).first()[0]
    return degrees_from(t("film_actor", "actor_id", "film_id"), source)


def actor_influence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return pagerank(t("film_actor", "actor_id", "film_id"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): recursive closures over the co-star pairs.
# ---------------------------------------------------------------------------

ACTOR_COSTAR_COMPONENTS_SQL = """
WITH RECURSIVE fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
e AS (SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst FROM fa a JOIN fa b ON a.film_id = b.film_id),
reach(src, dst) AS (
  SELECT src, dst FROM e
  UNION
  SELECT r.src, e.dst FROM reach r JOIN e ON r.dst = e.src),
comp AS (SELECT src AS actor_id, MIN(dst) AS component_id FROM reach GROUP BY 1),
allc AS (
  SELECT * FROM comp
  UNION ALL
  SELECT actor_id, actor_id FROM (SELECT DISTINCT actor_id FROM actor) a
  WHERE actor_id NOT IN (SELECT actor_id FROM comp))
SELECT actor_id, component_id, COUNT(*) OVER (PARTITION BY component_id) AS component_size FROM allc
"""

ACTOR_DEGREES_FROM_SQL = """
WITH RECURSIVE fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
e AS (SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst FROM fa a JOIN fa b ON a.film_id = b.film_id
      WHERE a.actor_id <> b.actor_id),
src AS (SELECT MIN(actor_id) AS actor_id FROM actor),
bfs(actor_id, hops) AS (
  SELECT actor_id, 0 FROM src
  UNION
  SELECT e.dst, b.hops + 1 FROM bfs b JOIN e ON e.src = b.actor_id WHERE b.hops < 64)
SELECT actor_id, CAST(MIN(hops) AS INTEGER) AS hops FROM bfs GROUP BY actor_id
"""
