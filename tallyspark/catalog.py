"""Layered warehouse tables: bronze, silver and gold.

Every layer is a catalog database whose tables live under one root folder on
shared storage. A table's rows lie in a version table with a folder of its own,
and the table's name is a view of one version. Replacing a table writes a new
version first and then points the view to it, which is a single change of the
catalog: a run that stops at any moment leaves the old table or the new one,
and readers of the old version are never cut off.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import session

LAYERS = ("bronze", "silver", "gold")


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


class Warehouse:
    """A set of bronze, silver and gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, prefix: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        for layer in LAYERS:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
                f"LOCATION '{_quote(self.root)}/{layer}'"
            )

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """An empty warehouse in a new folder with unused database names."""
        session.prepare(spark)
        return cls(spark, session.fresh_folder(spark, label), session.unique_name(label))

    def database(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.prefix}_{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def _version(self, layer: str, table: str) -> str:
        """The version table that the table's name points to."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(layer, table)} ('version')").collect()
        return rows[0]["value"]

    def _point(self, layer: str, table: str, version: str) -> str:
        """Let the table's name stand for a complete version."""
        name = self.name(layer, table)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('version' = '{version}') AS SELECT * FROM {version}")
        return name

    def _new_version(self, layer: str, table: str) -> tuple[str, str]:
        """Name and folder of a version that does not exist yet."""
        key = uuid.uuid4().hex[:12]
        return f"{self.name(layer, table)}__{key}", f"{self.location(layer, table)}/v-{key}"

    def create_if_absent(
        self,
        layer: str,
        table: str,
        schema: T.StructType,
        partition_by: list[str] | None = None,
        fmt: str = "parquet",
    ) -> str:
        """Create an empty table from a field list; an existing table is kept."""
        if self.exists(layer, table):
            return self.name(layer, table)
        version, folder = self._new_version(layer, table)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {version} ({cols}) USING {fmt}{part} LOCATION '{_quote(folder)}'")
        return self._point(layer, table, version)

    def replace(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        schema: T.StructType | None = None,
        partition_by: list[str] | None = None,
    ) -> str:
        """Replace a table's rows and schema with ``df``."""
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        version, folder = self._new_version(layer, table)
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(folder)
        part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        self.spark.sql(f"CREATE TABLE {version} ({cols}) USING parquet{part} LOCATION '{_quote(folder)}'")
        if partition_by:
            self.spark.catalog.recoverPartitions(version)
        return self._point(layer, table, version)

    def insert(self, layer: str, table: str, df: DataFrame) -> str:
        """Append to an existing table, matching columns by name."""
        version = self._version(layer, table)
        df.select(*self.spark.table(version).columns).write.insertInto(version)
        return self.name(layer, table)

    def external(self, layer: str, table: str, location: str, schema: T.StructType, fmt: str = "json") -> str:
        """Register an external table over delivered files; nothing is copied."""
        version, _ = self._new_version(layer, table)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE {version} ({cols}) USING {fmt} "
            f"OPTIONS (mode 'FAILFAST', multiLine 'false') LOCATION '{_quote(location)}'"
        )
        return self._point(layer, table, version)

    def refresh(self, layer: str, table: str) -> None:
        self.spark.catalog.refreshTable(self._version(layer, table))
