"""Bronze, silver and gold jobs of the sales warehouse.

Bronze tables hold delivered text unchanged; silver tables are typed and
cleaned; gold enriches customers with their user profiles. Transforms are pure
DataFrame functions; the ``run_*`` jobs add the table reads and writes, and
the ``*_query`` functions run a job into a fresh warehouse over the delivered
tables of one folder and return the resulting table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas, session
from ..catalog import Warehouse
from ..functions.parsing import (
    lenient_timestamp,
    name_part,
    parse_price,
    strict_date,
    strip_space,
)
from ..operators.joins import left_join_null_safe_keys
from ..sources import files
from ..sources.tables import Tables

SALES_COLUMNS = [f.name for f in schemas.BRONZE_SALES.fields]
CUSTOMER_COLUMNS = [f.name for f in schemas.BRONZE_CUSTOMERS.fields]
SILVER_SALES_COLUMNS = [f.name for f in schemas.SILVER_SALES.fields]


# ---------------------------------------------------------------------------
# Transforms
# ---------------------------------------------------------------------------


def clean_sales(bronze: DataFrame) -> DataFrame:
    """Typed silver sales rows from bronze text.

    Rows whose price fails the price rule are dropped; rows whose date fails
    stay with a NULL purchase_date; nothing is deduplicated.
    """
    price = parse_price("Price")
    return bronze.select(
        F.col("CustomerId").alias("client_id"),
        lenient_timestamp("PurchaseDate").alias("purchase_date"),
        F.col("Product").alias("product_name"),
        price.alias("price"),
    ).where(F.col("price").isNotNull())


def rejected_sales(bronze: DataFrame) -> DataFrame:
    """Bronze sales rows the silver job drops, with the reason.

    Together with ``clean_sales`` this accounts for every bronze row once.
    """
    blank = F.col("Price").isNull() | (strip_space("Price") == "")
    return bronze.where(parse_price("Price").isNull()).select(
        "source_file",
        *SALES_COLUMNS,
        F.when(blank, F.lit("missing_price")).otherwise(F.lit("bad_price")).alias("reason"),
    )


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Silver customers: renamed, registration date parsed, exact repeats dropped."""
    return bronze.select(
        F.col("Id").alias("client_id"),
        F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"),
        F.col("Email").alias("email"),
        lenient_timestamp("RegistrationDate").alias("registration_date"),
        F.col("State").alias("state"),
    ).distinct()


def clean_profiles(bronze: DataFrame) -> DataFrame:
    """Silver user profiles: names split at single spaces, birth date parsed strictly.

    A third name piece is lost, as the warehouse always did. An unparseable
    birth date fails the job.
    """
    return bronze.select(
        "email",
        name_part("full_name", 0).alias("first_name"),
        name_part("full_name", 1).alias("last_name"),
        "state",
        strict_date("birth_date").alias("birth_date"),
        "phone_number",
    ).distinct()


def enrich_customers(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Gold rows: each customer with every profile of exactly its email.

    Profile names and state win when not NULL (an empty string wins too);
    customers without a profile keep theirs and get NULL profile columns.
    """
    u = profiles.select(
        F.col("email").alias("profile_email"),
        F.col("first_name").alias("u_first_name"),
        F.col("last_name").alias("u_last_name"),
        F.col("state").alias("u_state"),
        "birth_date",
        "phone_number",
    )
    c = customers.withColumnRenamed("email", "c_email")
    joined = left_join_null_safe_keys(
        c.withColumn("profile_key", F.col("c_email")),
        u.withColumn("profile_key", F.col("profile_email")),
        "profile_key",
    )
    return joined.select(
        "client_id",
        F.coalesce("u_first_name", "first_name").alias("first_name"),
        F.coalesce("u_last_name", "last_name").alias("last_name"),
        F.col("c_email").alias("email"),
        "registration_date",
        F.coalesce("u_state", "state").alias("state"),
        "profile_email",
        "birth_date",
        "phone_number",
    )


# ---------------------------------------------------------------------------
# Jobs with table reads and writes
# ---------------------------------------------------------------------------


def load_bronze_sales(wh: Warehouse, delivered: DataFrame) -> str:
    """Replace all bronze sales rows with the delivered rows, as text."""
    cols = [F.col(c).cast("string").alias(c) for c in SALES_COLUMNS]
    src = F.col("source_file") if "source_file" in delivered.columns else F.lit(None).cast("string")
    return wh.replace("bronze", "sales", delivered.select(*cols, src.alias("source_file")))


def run_silver_sales(wh: Warehouse, mode: str = "append") -> str:
    """Clean bronze sales into silver sales, partitioned by purchase day.

    ``append`` (the default) adds this run's rows; ``overwrite`` replaces the
    table's rows, so a rerun leaves the same rows. The rejected rows are
    written next to the silver table on every run.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    bronze = wh.table("bronze", "sales")
    # Rebalance on the partition column: adaptive execution splits a busy day
    # over several tasks and merges quiet ones, so each day gets a few
    # well-sized files instead of one file per input task.
    rows = clean_sales(bronze).withColumn("purchase_day", F.to_date("purchase_date")).hint("rebalance", "purchase_day")
    by_day = ["purchase_day"]
    if mode == "overwrite":
        name = wh.replace("silver", "sales", rows, schemas.SILVER_SALES_BY_DAY, partition_by=by_day)
    else:
        wh.create_if_absent("silver", "sales", schemas.SILVER_SALES_BY_DAY, partition_by=by_day)
        name = wh.insert("silver", "sales", rows)
    wh.replace("silver", "sales_quarantine", rejected_sales(bronze))
    return name


def silver_sales_table(wh: Warehouse) -> DataFrame:
    """The public columns of the silver sales table."""
    return wh.table("silver", "sales").select(*SILVER_SALES_COLUMNS)


def load_bronze_customers(wh: Warehouse, delivered: DataFrame) -> str:
    cols = [F.col(c).cast("string").alias(c) for c in CUSTOMER_COLUMNS]
    src = F.col("source_file") if "source_file" in delivered.columns else F.lit(None).cast("string")
    return wh.replace("bronze", "customers", delivered.select(*cols, src.alias("source_file")))


def run_silver_customers(wh: Warehouse) -> str:
    return wh.replace("silver", "customers", clean_customers(wh.table("bronze", "customers")))


def load_bronze_profiles(wh: Warehouse, location: str) -> str:
    """Expose the profile JSON Lines files under ``location`` as an external table."""
    return wh.external("bronze", "user_profiles", location, schemas.BRONZE_PROFILES, fmt="json")


def run_silver_profiles(wh: Warehouse, bronze: DataFrame | None = None) -> str:
    """Rebuild silver user profiles; fails before replacing on a bad birth date."""
    if bronze is None:
        wh.refresh("bronze", "user_profiles")
        bronze = wh.table("bronze", "user_profiles")
    return wh.replace("silver", "user_profiles", clean_profiles(bronze), schema=schemas.SILVER_PROFILES)


def run_gold(wh: Warehouse) -> str:
    gold = enrich_customers(wh.table("silver", "customers"), wh.table("silver", "user_profiles"))
    return wh.replace("gold", "user_profiles_enriched", gold, schema=schemas.GOLD_PROFILES)


def daily_refresh(
    wh: Warehouse,
    sales: DataFrame,
    customers: DataFrame,
    profiles_location: str,
    sales_mode: str = "append",
) -> DataFrame:
    """The whole daily refresh: bronze loads, the three silver tables, then gold.

    Sales, customers and profiles are branches of their own: an error stops the rest of its branch and, for
    customers and profiles, gold, while the others go on. Tables that a failed or stopped step would have replaced
    stay as they were. All errors are raised together at the end.
    """
    errors: list[Exception] = []

    def complete(*steps: Callable[[], object]) -> bool:
        try:
            for step in steps:
                step()
        except Exception as error:
            errors.append(error)
            return False
        return True

    complete(lambda: load_bronze_sales(wh, sales), lambda: run_silver_sales(wh, mode=sales_mode))
    branches = [
        complete(lambda: load_bronze_customers(wh, customers), lambda: run_silver_customers(wh)),
        complete(lambda: load_bronze_profiles(wh, profiles_location), lambda: run_silver_profiles(wh)),
    ]
    if all(branches):
        complete(lambda: run_gold(wh))
    if errors:
        raise ExceptionGroup("steps of the daily refresh failed", errors)
    return wh.table("gold", "user_profiles_enriched")


# ---------------------------------------------------------------------------
# Delivered files
# ---------------------------------------------------------------------------


def _relative_source(prefix: str) -> F.Column:
    """The delivered file's path from the prefix's last folder on, e.g. 'sales/<day>/<file>.csv'."""
    area = prefix.rstrip("/").rsplit("/", 1)[-1]
    return F.regexp_extract(F.col("_metadata.file_path"), "(" + re.escape(area) + "/.*)$", 1)


def read_delivered_sales(spark: SparkSession, prefix: str) -> DataFrame:
    """Every sales CSV file under ``prefix`` (nested day folders included), as text."""
    df = files.read_csv_declared(spark, prefix, schemas.BRONZE_SALES)
    return df.select(*SALES_COLUMNS, _relative_source(prefix).alias("source_file"))


def read_delivered_customers(spark: SparkSession, prefix: str) -> DataFrame:
    """Every customer CSV file under ``prefix``, as text."""
    df = files.read_csv_declared(spark, prefix, schemas.BRONZE_CUSTOMERS)
    return df.select(*CUSTOMER_COLUMNS, _relative_source(prefix).alias("source_file"))


def daily_refresh_from_files(
    wh: Warehouse, sales_prefix: str, customers_prefix: str, profiles_location: str, sales_mode: str = "append"
) -> DataFrame:
    """The daily refresh reading the delivered CSV and JSON Lines files."""
    spark = wh.spark
    return daily_refresh(
        wh,
        read_delivered_sales(spark, sales_prefix),
        read_delivered_customers(spark, customers_prefix),
        profiles_location,
        sales_mode=sales_mode,
    )


# ---------------------------------------------------------------------------
# Queries over the delivered tables of one folder
# ---------------------------------------------------------------------------


def bronze_sales_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered bronze sales rows of a folder, with their source file."""
    return Tables(spark, tables_dir)("bronze_sales", *SALES_COLUMNS, "source_file")


def silver_sales_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver sales rows computed lazily from delivered bronze sales (no write)."""
    session.prepare(spark)
    return clean_sales(bronze_sales_frame(spark, tables_dir))


def silver_customers_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return clean_customers(Tables(spark, tables_dir)("bronze_customers", *CUSTOMER_COLUMNS))


def silver_profiles_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    cols = [f.name for f in schemas.BRONZE_PROFILES.fields]
    return clean_profiles(Tables(spark, tables_dir)("bronze_profiles", *cols))


def _silver_sales_warehouse(spark: SparkSession, tables_dir: str, mode: str = "append") -> Warehouse:
    wh = Warehouse.fresh(spark, "sales")
    load_bronze_sales(wh, bronze_sales_frame(spark, tables_dir))
    run_silver_sales(wh, mode=mode)
    return wh


def silver_sales_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver sales after one run into an empty warehouse."""
    return silver_sales_table(_silver_sales_warehouse(spark, tables_dir))


def sales_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected bronze sales rows written next to silver by that run."""
    return _silver_sales_warehouse(spark, tables_dir).table("silver", "sales_quarantine")


def sales_between_days(silver_sales: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Silver rows whose UTC purchase day lies in [first_day, last_day].

    On the stored table the filter is on the partition column, so only the
    requested day folders are listed and read.
    """
    day = F.col("purchase_day") if "purchase_day" in silver_sales.columns else F.to_date("purchase_date")
    return silver_sales.where(day.between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).select(
        *SILVER_SALES_COLUMNS
    )


def sales_between_days_query(
    spark: SparkSession, tables_dir: str, first_day: str = "2022-08-09", last_day: str = "2022-08-11"
) -> DataFrame:
    wh = _silver_sales_warehouse(spark, tables_dir)
    return sales_between_days(wh.table("silver", "sales"), first_day, last_day)


def silver_customers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "customers")
    load_bronze_customers(wh, Tables(spark, tables_dir)("bronze_customers"))
    run_silver_customers(wh)
    return wh.table("silver", "customers")


def silver_user_profiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "profiles")
    cols = [f.name for f in schemas.BRONZE_PROFILES.fields]
    run_silver_profiles(wh, Tables(spark, tables_dir)("bronze_profiles", *cols))
    return wh.table("silver", "user_profiles")


def gold_user_profiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "gold")
    t = Tables(spark, tables_dir)
    load_bronze_customers(wh, t("bronze_customers"))
    run_silver_customers(wh)
    cols = [f.name for f in schemas.BRONZE_PROFILES.fields]
    run_silver_profiles(wh, t("bronze_profiles", *cols))
    run_gold(wh)
    return wh.table("gold", "user_profiles_enriched")


# ---------------------------------------------------------------------------
# Incremental silver sales: only files not processed before
# ---------------------------------------------------------------------------


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    try:
        return spark.read.parquet(ledger)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def incremental_silver_table(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of every committed batch under ``root``.

    A batch is committed once its files are in the ledger; rows of a batch
    whose run stopped before that are never read.
    """
    ledger = _read_ledger(spark, f"{root}/_files")
    if ledger is None:
        return spark.createDataFrame([], schemas.SILVER_SALES)
    rows = spark.read.parquet(f"{root}/sales")
    committed = ledger.select("batch_id").distinct()
    return rows.join(committed, "batch_id", "left_semi").select(*SILVER_SALES_COLUMNS)


def run_silver_sales_incremental(spark: SparkSession, bronze: DataFrame, root: str) -> DataFrame:
    """Clean and append the rows of delivered files no completed run has processed.

    Rows go to a new batch partition first; then one ledger file records each
    processed file with the rows it produced, which commits the batch. A run
    stopped at any point leaves either a committed batch or an invisible one,
    so a restart neither skips nor repeats a file.
    """
    session.prepare(spark)
    ledger_path = f"{root}/_files"
    ledger = _read_ledger(spark, ledger_path)
    new = bronze if ledger is None else bronze.join(ledger.select("source_file"), "source_file", "left_anti")
    batch_id = uuid.uuid4().hex
    rows = (
        clean_sales(new.select(*SALES_COLUMNS, "source_file"))
        .withColumn("purchase_day", F.to_date("purchase_date"))
        .withColumn("batch_id", F.lit(batch_id))
        .hint("rebalance", "purchase_day")
    )
    rows.write.mode("append").partitionBy("purchase_day", "batch_id").parquet(f"{root}/sales")
    produced = new.groupBy("source_file").agg(
        F.count(F.when(parse_price("Price").isNotNull(), 1)).alias("rows")
    )
    # One ledger file per batch, so the batch is recorded whole or not at all;
    # the counting itself stays parallel, only the few result rows meet in one task.
    produced.withColumn("batch_id", F.lit(batch_id)).repartition(1).write.mode("append").parquet(ledger_path)
    return incremental_silver_table(spark, root)


def silver_sales_incremental_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental run over all delivered files into an empty target."""
    return run_silver_sales_incremental(
        spark, bronze_sales_frame(spark, tables_dir), session.fresh_folder(spark, "incremental")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the queries return, used by the
# tests over the delivered tables registered as views under their names.
# ---------------------------------------------------------------------------

# Month number of a trimmed date text's middle piece, or NULL.
_MONTH_CASE_SQL = """CASE
    WHEN regexp_full_match(m, '[0-9]{1,2}') THEN CAST(m AS INTEGER)
    WHEN lower(m) IN ('jan', 'january') THEN 1 WHEN lower(m) IN ('feb', 'february') THEN 2
    WHEN lower(m) IN ('mar', 'march') THEN 3 WHEN lower(m) IN ('apr', 'april') THEN 4
    WHEN lower(m) IN ('may') THEN 5 WHEN lower(m) IN ('jun', 'june') THEN 6
    WHEN lower(m) IN ('jul', 'july') THEN 7 WHEN lower(m) IN ('aug', 'august') THEN 8
    WHEN lower(m) IN ('sep', 'september') THEN 9 WHEN lower(m) IN ('oct', 'october') THEN 10
    WHEN lower(m) IN ('nov', 'november') THEN 11 WHEN lower(m) IN ('dec', 'december') THEN 12
    END"""


def lenient_timestamp_sql(expr: str) -> str:
    """DuckDB expression for the lenient date rule applied to ``expr``."""
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    pat = "'^([0-9]{4})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{1,2})$'"
    m = f"regexp_extract({t}, {pat}, 2)"
    month = _MONTH_CASE_SQL.replace("m,", f"{m},").replace("(m)", f"({m})").replace("CAST(m ", f"CAST({m} ")
    return (
        f"CASE WHEN regexp_matches({t}, {pat}) THEN try_strptime("
        f"regexp_extract({t}, {pat}, 1) || '-' || lpad(CAST({month} AS VARCHAR), 2, '0') || '-' || "
        f"lpad(regexp_extract({t}, {pat}, 3), 2, '0'), '%Y-%m-%d') END"
    )


def price_sql(expr: str) -> str:
    """DuckDB expression for the price rule applied to ``expr``."""
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '[+-]?(nan|infinity)') THEN TRY_CAST({t} AS DOUBLE) END"
    )


# Silver sales rows computed from the delivered bronze_sales table.
SILVER_SALES_SQL = f"""
SELECT CustomerId AS client_id,
       {lenient_timestamp_sql('PurchaseDate')} AS purchase_date,
       Product AS product_name,
       {price_sql('Price')} AS price
FROM bronze_sales
WHERE {price_sql('Price')} IS NOT NULL
"""

# Rejected bronze sales rows with the reason.
SALES_QUARANTINE_SQL = f"""
SELECT source_file, CustomerId, PurchaseDate, Product, Price,
       CASE WHEN Price IS NULL OR regexp_replace(Price, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing_price'
            ELSE 'bad_price' END AS reason
FROM bronze_sales
WHERE {price_sql('Price')} IS NULL
"""

# Silver sales of purchase days 2022-08-09 to 2022-08-11.
SALES_BETWEEN_DAYS_SQL = f"""
SELECT * FROM ({SILVER_SALES_SQL}) s
WHERE CAST(purchase_date AS DATE) BETWEEN DATE '2022-08-09' AND DATE '2022-08-11'
"""

# Silver customers: distinct typed rows.
SILVER_CUSTOMERS_SQL = f"""
SELECT DISTINCT Id AS client_id, FirstName AS first_name, LastName AS last_name, Email AS email,
       {lenient_timestamp_sql('RegistrationDate')} AS registration_date, State AS state
FROM bronze_customers
"""

# Silver user profiles: split names, dates, distinct rows.
SILVER_USER_PROFILES_SQL = """
SELECT DISTINCT email,
       string_split(full_name, ' ')[1] AS first_name,
       CASE WHEN len(string_split(full_name, ' ')) >= 2 THEN string_split(full_name, ' ')[2] END AS last_name,
       state, CAST(strptime(birth_date, '%Y-%m-%d') AS DATE) AS birth_date, phone_number
FROM bronze_profiles
"""

# Gold: customers left-joined to profiles by exact email; profile values win.
GOLD_USER_PROFILES_SQL = f"""
WITH c AS ({SILVER_CUSTOMERS_SQL}), u AS ({SILVER_USER_PROFILES_SQL})
SELECT c.client_id, COALESCE(u.first_name, c.first_name) AS first_name,
       COALESCE(u.last_name, c.last_name) AS last_name, c.email, c.registration_date,
       COALESCE(u.state, c.state) AS state, u.email AS profile_email, u.birth_date, u.phone_number
FROM c LEFT JOIN u ON c.email = u.email
"""
