"""Tables that are merged by key, rewriting only the parts that a merge touches.

The rows lie in partitions by a hash of their key. A merge reads the partitions that hold keys
of the new rows, writes them anew in a folder of its own, and then points the table's partitions
there. Other partitions keep their files, and the old files stay for readers that still use them.
Partitions change one after the other; a merge that was stopped is simply run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedTable:
    """A catalog table with one partition for each bucket of keys; NULL is a key too."""

    def __init__(self, spark: SparkSession, name: str, folder: str, key: str, columns: str, buckets: int):
        """Open the table, or create it empty; an existing table keeps its number of buckets."""
        self.spark, self.name, self.folder, self.key = spark, name, folder, key
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}, bucket INT) USING parquet PARTITIONED BY (bucket) "
            f"LOCATION '{folder}/empty' TBLPROPERTIES ('key_buckets' = '{buckets}')"
        )
        self.buckets = int(spark.sql(f"SHOW TBLPROPERTIES {name} ('key_buckets')").first()["value"])

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.buckets)).cast("int")

    def rows(self) -> DataFrame:
        return self.spark.table(self.name).drop("bucket")

    def merge(self, new: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Replace the rows of all touched buckets by ``combine(stored rows, new rows)``; returns these buckets.

        ``combine`` works key by key and keeps a row of every key that it gets.
        """
        touched = sorted(r.bucket for r in new.select(self._bucket().alias("bucket")).distinct().collect())
        if not touched:
            return []
        stored = self.spark.table(self.name)
        merged = combine(stored.where(F.col("bucket").isin(touched)).drop("bucket"), new)
        folder = f"{self.folder}/merge-{uuid.uuid4().hex[:12]}"
        merged.withColumn("bucket", self._bucket()).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        known = {r.partition for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
        added = ""
        for bucket in touched:
            place = f"PARTITION (bucket = {bucket})"
            location = f"LOCATION '{folder}/bucket={bucket}'"
            if f"bucket={bucket}" in known:
                self.spark.sql(f"ALTER TABLE {self.name} {place} SET {location}")
            else:
                added += f" {place} {location}"
        if added:
            self.spark.sql(f"ALTER TABLE {self.name} ADD{added}")
        self.spark.catalog.refreshTable(self.name)
        return touched
