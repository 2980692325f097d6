"""Reading the delivered Parquet tables.

Each table is one Parquet data set named ``<root>/<name>.parquet``. Readers
ask only for the columns a job uses, so the scan's ReadSchema stays narrow
and filters reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one delivered table, pruned to ``columns`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


class Tables:
    """Named access to the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.root, name, columns or None)
