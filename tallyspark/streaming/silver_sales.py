"""Silver sales cleaned continuously as sales files land.

The file source remembers which files it has processed in the checkpoint,
and the Parquet file sink commits each micro-batch exactly once, so a restart
neither loses nor repeats a file, however late or out of order files land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas, session
from ..plans.warehouse import SILVER_SALES_COLUMNS, clean_sales
from ..sources.files import CSV_READ_OPTIONS


def sales_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New sales CSV files under ``landing`` (nested folders included) as a stream."""
    reader = (
        spark.readStream.schema(schemas.BRONZE_SALES)
        .options(**CSV_READ_OPTIONS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(landing)


def start_silver_sales_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clean every new sales file into the day-partitioned silver folder ``target``."""
    session.prepare(spark)
    rows = clean_sales(sales_file_stream(spark, landing, max_files_per_trigger)).withColumn(
        "purchase_day", F.to_date("purchase_date")
    )
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("purchase_day")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)


def read_silver_sales(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*SILVER_SALES_COLUMNS)
