"""Customer history from the daily customer drops.

Each drop is the folder ``customers/<yyyy-MM-dd>/`` of the delivered files.
``latest_customers`` keeps the latest known row of every id (a MERGE of the
drops in day order); ``customer_versions`` keeps every change as a version
with validity days (slowly changing dimension, type 2). Both are pure
aggregations over (id, day), so merging a drop again changes nothing.

``merge_latest`` and ``merge_history`` keep these results in stored tables:
a drop rewrites only the key buckets of its own customers. Drops are merged
whole and in day order; several days can be merged at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..catalog import Warehouse
from ..functions.parsing import folder_day, lenient_timestamp
from ..operators.keyed_table import KeyedTable
from ..sources.tables import Tables

SILVER_COLUMNS = ["client_id", "first_name", "last_name", "email", "registration_date", "state"]
STORED = (
    "client_id STRING, first_name STRING, last_name STRING, email STRING, registration_date TIMESTAMP, state STRING, "
    "registration_text STRING"
)
# Delivered rows for each bucket of a stored customer table.
BUCKET_ROWS = 1_000_000
MIN_BUCKETS = 8


def drop_rows(bronze_customers: DataFrame) -> DataFrame:
    """Bronze customer rows as silver columns plus their drop day.

    ``registration_text`` keeps the delivered date text, which breaks ties
    between different rows of one id on one day.
    """
    return bronze_customers.select(
        F.col("Id").alias("client_id"),
        F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"),
        F.col("Email").alias("email"),
        lenient_timestamp("RegistrationDate").alias("registration_date"),
        F.col("State").alias("state"),
        F.col("RegistrationDate").alias("registration_text"),
        folder_day("source_file", "customers").alias("drop_day"),
    )


def _pick_key() -> list:
    # Greatest (email, state, last_name, first_name, date text) wins; struct
    # comparison is binary on text and puts NULL lowest.
    return ["email", "state", "last_name", "first_name", "registration_text"]


def row_per_id_and_day(drops: DataFrame) -> DataFrame:
    """The row each drop day keeps for each id (one row per id and day).

    Built with ``max`` over a struct, a partially aggregated reduction, so a
    heavily re-sent id never gathers all its rows in one task.
    """
    keep = F.max(F.struct(*_pick_key(), "registration_date")).alias("k")
    return drops.groupBy("client_id", "drop_day").agg(keep).select(
        "client_id",
        F.col("k.first_name").alias("first_name"),
        F.col("k.last_name").alias("last_name"),
        F.col("k.email").alias("email"),
        F.col("k.registration_date").alias("registration_date"),
        F.col("k.state").alias("state"),
        F.col("k.registration_text").alias("registration_text"),
        "drop_day",
    )


def merge_drops(current: DataFrame | None, drops: DataFrame) -> DataFrame:
    """MERGE drops into a latest-row table: matching ids are updated, new ids inserted.

    ``current`` has the output columns of this function (or is None for an
    empty table). The result keeps, per id, the row of the latest day; merging
    a drop that is already merged gives the same table.
    """
    newest = F.max(F.struct("drop_day", *_pick_key(), "registration_date")).alias("k")
    candidates = drops.select(
        "client_id", "first_name", "last_name", "email", "registration_date", "state",
        "registration_text", "drop_day",
    )
    if current is not None:
        candidates = candidates.unionByName(
            current.select(
                "client_id", "first_name", "last_name", "email", "registration_date", "state",
                "registration_text", F.col("last_seen_day").alias("drop_day"),
            )
        )
    return candidates.groupBy("client_id").agg(newest).select(
        "client_id",
        F.col("k.first_name").alias("first_name"),
        F.col("k.last_name").alias("last_name"),
        F.col("k.email").alias("email"),
        F.col("k.registration_date").alias("registration_date"),
        F.col("k.state").alias("state"),
        F.col("k.registration_text").alias("registration_text"),
        F.col("k.drop_day").alias("last_seen_day"),
    )


def latest_customers(bronze_customers: DataFrame) -> DataFrame:
    """One row per customer id: its row from its latest drop day."""
    return merge_drops(None, drop_rows(bronze_customers)).select(*SILVER_COLUMNS, "last_seen_day")


def merge_versions(current: DataFrame | None, drops: DataFrame) -> DataFrame:
    """Versions of each customer with validity days, after merging drops into ``current`` ones.

    A version starts on the id's first day and on every later day whose row
    differs from the previous day's row in any silver column (NULLs equal).
    The window runs over one row per id and day, so its groups are bounded by
    the number of drop days.
    """
    stored = [*SILVER_COLUMNS, "registration_text"]
    rows = drops.select(*stored, "drop_day")
    if current is not None:
        # A version stands for its first day; the days that repeat it change nothing.
        rows = rows.unionByName(current.select(*stored, F.col("valid_from").alias("drop_day")))
    daily = row_per_id_and_day(rows)
    by_day = Window.partitionBy("client_id").orderBy("drop_day")
    same = F.lit(True)
    for c in SILVER_COLUMNS[1:]:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(by_day))
    marked = daily.withColumn("_first", F.lag("drop_day").over(by_day).isNull()).withColumn("_same", same)
    starts = marked.where(F.col("_first") | ~F.coalesce(F.col("_same"), F.lit(False)))
    next_start = F.lead("drop_day").over(Window.partitionBy("client_id").orderBy("drop_day"))
    return starts.select(
        *stored,
        F.col("drop_day").alias("valid_from"),
        next_start.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def customer_versions(bronze_customers: DataFrame) -> DataFrame:
    """All versions of each customer, straight from the delivered rows."""
    return merge_versions(None, drop_rows(bronze_customers)).drop("registration_text")


def latest_table(spark: SparkSession, name: str, folder: str, buckets: int = MIN_BUCKETS) -> KeyedTable:
    return KeyedTable(spark, name, folder, "client_id", f"{STORED}, last_seen_day DATE", buckets)


def history_table(spark: SparkSession, name: str, folder: str, buckets: int = MIN_BUCKETS) -> KeyedTable:
    columns = f"{STORED}, valid_from DATE, valid_to DATE, is_current BOOLEAN"
    return KeyedTable(spark, name, folder, "client_id", columns, buckets)


def merge_latest(table: KeyedTable, bronze_customers: DataFrame) -> list[int]:
    """Merge delivered rows into a table of latest rows; returns the rewritten buckets."""
    return table.merge(drop_rows(bronze_customers), merge_drops)


def merge_history(table: KeyedTable, bronze_customers: DataFrame) -> list[int]:
    """Merge delivered rows into a table of versions; returns the rewritten buckets."""
    return table.merge(drop_rows(bronze_customers), merge_versions)


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return Tables(spark, tables_dir)("bronze_customers")


def latest_customers_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known customer rows derived from the delivered ones; nothing is written."""
    return latest_customers(_bronze(spark, tables_dir))


def customer_versions_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer versions derived from the delivered rows; nothing is written."""
    return customer_versions(_bronze(spark, tables_dir))


def _merged(spark: SparkSession, tables_dir: str, label: str, create, merge) -> DataFrame:
    """A new customer table after the backlog of drops and then the newest drop were merged."""
    bronze = _bronze(spark, tables_dir)
    day = folder_day("source_file", "customers")
    newest, rows = bronze.agg(F.max(day), F.count(F.lit(1))).first()
    is_newest = F.coalesce(day == F.lit(newest), F.lit(False))
    house = Warehouse.fresh(spark, label)
    table = create(spark, house.name("silver", label), house.location("silver", label), max(MIN_BUCKETS, rows // BUCKET_ROWS))
    merge(table, bronze.where(~is_newest))
    merge(table, bronze.where(is_newest))
    return table.rows().drop("registration_text")


def customers_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest known row of each customer, from a stored table that drops are merged into."""
    return _merged(spark, tables_dir, "customers_latest", latest_table, merge_latest)


def customers_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer, from a stored table that drops are merged into."""
    return _merged(spark, tables_dir, "customers_history", history_table, merge_history)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the delivered tables.
# ---------------------------------------------------------------------------

_DROPS_SQL_TEMPLATE = """
SELECT Id AS client_id, FirstName AS first_name, LastName AS last_name, Email AS email,
       {ts} AS registration_date, State AS state, RegistrationDate AS registration_text,
       CAST(regexp_extract(source_file, 'customers/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS drop_day
FROM bronze_customers
"""


def _drops_sql() -> str:
    from .warehouse import lenient_timestamp_sql

    return _DROPS_SQL_TEMPLATE.format(ts=lenient_timestamp_sql("RegistrationDate"))


# Latest row per customer id, ties broken by the greatest row in binary order.
CUSTOMERS_LATEST_SQL = f"""
WITH d AS ({_drops_sql()}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY drop_day DESC,
      email DESC NULLS LAST, state DESC NULLS LAST, last_name DESC NULLS LAST,
      first_name DESC NULLS LAST, registration_text DESC NULLS LAST) AS rn
  FROM d)
SELECT client_id, first_name, last_name, email, registration_date, state, drop_day AS last_seen_day
FROM ranked WHERE rn = 1
"""

# Versions with validity days.
CUSTOMERS_HISTORY_SQL = f"""
WITH d AS ({_drops_sql()}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client_id, drop_day ORDER BY
      email DESC NULLS LAST, state DESC NULLS LAST, last_name DESC NULLS LAST,
      first_name DESC NULLS LAST, registration_text DESC NULLS LAST) AS rn
  FROM d),
daily AS (SELECT * FROM ranked WHERE rn = 1),
marked AS (
  SELECT *, lag(drop_day) OVER w AS prev_day,
         (first_name IS NOT DISTINCT FROM lag(first_name) OVER w AND last_name IS NOT DISTINCT FROM lag(last_name) OVER w
          AND email IS NOT DISTINCT FROM lag(email) OVER w
          AND registration_date IS NOT DISTINCT FROM lag(registration_date) OVER w
          AND state IS NOT DISTINCT FROM lag(state) OVER w) AS same
  FROM daily WINDOW w AS (PARTITION BY client_id ORDER BY drop_day)),
starts AS (SELECT * FROM marked WHERE prev_day IS NULL OR NOT same)
SELECT client_id, first_name, last_name, email, registration_date, state, drop_day AS valid_from,
       lead(drop_day) OVER (PARTITION BY client_id ORDER BY drop_day) AS valid_to,
       lead(drop_day) OVER (PARTITION BY client_id ORDER BY drop_day) IS NULL AS is_current
FROM starts
"""
