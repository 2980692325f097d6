"""File sources and sinks for delivered and staged data.

CSV options are chosen so that text survives a round trip exactly: doubled
quotes escape quotes, white space is never trimmed, an unquoted empty field is
NULL and a quoted empty field is the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A marker that never occurs in delivered text; it makes Spark keep quoted
# empty fields as '' while unquoted empty fields still read as NULL.
_NULL_MARKER = "\u0001"

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_declared(
    spark: SparkSession,
    prefix: str,
    schema: T.StructType,
    glob: str = "*.csv",
    recursive: bool = True,
    line_breaks: bool = False,
) -> DataFrame:
    """Read every CSV file under ``prefix`` into declared text columns.

    One header line per file is skipped; nested day folders are included;
    nothing is inferred, so a malformed file fails the read. With ``line_breaks``
    a quoted field may hold them; such a file is read by one task.
    """
    reader = spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("multiLine", str(line_breaks).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.csv(prefix)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a table dump with header names and inferred column types."""
    return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write CSV with a header, doubled-quote escaping and no trimming."""
    writer = df.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType, glob: str | None = None) -> DataFrame:
    """Read JSON Lines (or one-line JSON arrays) with a declared schema."""
    reader = spark.read.schema(schema).option("mode", "FAILFAST").option("multiLine", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.json(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON Lines, keeping NULL fields so records stay unchanged."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


# Avro is built into Spark as an external module; its data source class name
# resolves even when the short name 'avro' is not registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(
    df: DataFrame, path: str, avro_schema: str, mode: str = "overwrite", partition_by=None, options=None
) -> None:
    writer = df.write.mode(mode).format(AVRO_FORMAT).option("avroSchema", avro_schema).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)
