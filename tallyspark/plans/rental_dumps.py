"""Loading the rental store's table dumps.

Each dump is a folder of CSV files with a header line. Column names come from
the header and value types are inferred, so ids load as integers, amounts
and rates as numbers and dates as timestamps. Every table is registered as a
temporary view under its name, ready for the rental questions in SQL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..sources.files import read_csv_inferred

RENTAL_TABLES = ("actor", "category", "film", "film_actor", "film_category", "inventory", "rental", "payment")


def load_dumps(spark: SparkSession, root: str, names: Iterable[str] = RENTAL_TABLES) -> dict[str, DataFrame]:
    """Read ``<root>/<name>/`` for each name and register it as a view of that name."""
    session.prepare(spark)
    frames = {}
    for name in names:
        df = read_csv_inferred(spark, f"{root.rstrip('/')}/{name}")
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def dump_summary(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """One row per loaded table: its name, row count and header columns in order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(",".join(df.columns)).alias("columns")
        )
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
