"""Exact order statistics per group that stay correct and bounded under skew.

A group may hold a large share of all rows, so no group is ever sorted whole.
Approximate percentiles first bracket the wanted rank: their error is bounded, and
the bracket is ten times as wide. Rows below the bracket are only counted, rows above
it are left out, and the few values inside get exact ranks. All aggregations are
partial before they shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The percentiles' rank error is at most 1 / ACCURACY of a group's rows.
ACCURACY = 10_000
MARGIN = 10 / ACCURACY


def _ranks_near(df: DataFrame, groups: list[str], value: str, q: float) -> DataFrame:
    """Distinct values around quantile ``q`` of each group with the ranks that they hold.

    Columns: groups..., value, ``n`` (rows of the group), ``lo`` and ``hi`` (first and last
    1-based rank of the value in its group). NULL values do not count.
    """
    # Brackets compare as doubles, which keeps the order of any numeric type.
    rows = df.where(F.col(value).isNotNull()).select(*groups, value, F.col(value).cast("double").alias("_number"))
    around = F.percentile_approx("_number", [max(q - MARGIN, 0.0), min(q + MARGIN, 1.0)], ACCURACY)
    found = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.min("_number").alias("least"), F.max("_number").alias("most"), around.alias("near")
    )
    # The margin of a group of up to ACCURACY rows may be less than the one rank lost to rounding.
    small = F.col("n") <= ACCURACY
    brackets = found.select(
        *groups,
        "n",
        F.when(small, F.col("least")).otherwise(F.col("near")[0]).alias("low"),
        F.when(small, F.col("most")).otherwise(F.col("near")[1]).alias("high"),
    )
    same_group = [F.col(f"r.{g}").eqNullSafe(F.col(f"b.{g}")) for g in groups]
    inside = rows.alias("r").join(brackets.alias("b"), same_group).where(F.col("_number") <= F.col("high"))
    # NULL stands for all values below the bracket.
    counted = (
        inside.select(
            *[F.col(f"r.{g}").alias(g) for g in groups],
            "n",
            F.when(F.col("_number") >= F.col("low"), F.col(f"r.{value}")).alias(value),
        )
        .groupBy(*groups, "n", value)
        .agg(F.count(F.lit(1)).alias("c"))
    )
    running = Window.partitionBy(*groups).orderBy(F.col(value).asc_nulls_first())
    hi = F.sum("c").over(running.rowsBetween(Window.unboundedPreceding, 0))
    ranked = counted.withColumn("hi", hi).where(F.col(value).isNotNull())
    return ranked.select(*groups, value, "n", (F.col("hi") - F.col("c") + 1).alias("lo"), "hi")


def exact_median(df: DataFrame, groups: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Per group: the middle value, or the mean of the two middle values.

    NULL values are ignored; groups with only NULL values are absent.
    """
    near = _ranks_near(df, list(groups), value, 0.5)

    def at(rank):
        return F.max(F.when(rank.between(F.col("lo"), F.col("hi")), F.col(value)))

    middle = (F.col("n") + 1) / 2
    return near.groupBy(*groups).agg(((at(F.floor(middle)) + at(F.ceil(middle))) / 2).alias(out))


def exact_quantile(df: DataFrame, groups: Sequence[str], value: str, q: float, out: str) -> DataFrame:
    """Per group: the smallest value v such that at least q*n values are <= v."""
    rank = F.greatest(F.ceil(F.lit(q) * F.col("n")), F.lit(1))
    near = _ranks_near(df, list(groups), value, q)
    return near.where(rank.between(F.col("lo"), F.col("hi"))).select(*groups, F.col(value).alias(out))
