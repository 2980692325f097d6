"""Session settings and shared working folders.

Jobs run inside a session that the caller owns, so the settings they rely on
are applied at run time. Every file a job writes for itself goes under the
shared folder named by ``spark.checkpoint.dir``; on a cluster that setting must
point at storage all executors see. Only a local-mode session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Settings every job depends on for correct results.
REQUIRED_CONF = {
    # Days, months and hours are UTC days, months and hours.
    "spark.sql.session.timeZone": "UTC",
    # Keep bad input failing loudly where a job asks for a strict parse.
    "spark.sql.ansi.enabled": "true",
}

# Settings that only change the physical plan.
PLANNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows can be large: without a bound in bytes, Python workers get 10,000 of them at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need; safe to call many times."""
    for key, value in {**REQUIRED_CONF, **PLANNING_CONF}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job output, checkpoints and state.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a local
    session gets a fresh temporary folder, registered as its checkpoint folder;
    a cluster session is refused, since a machine-local folder would lose data
    when an executor is lost.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tallyspark-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root, for one run of one job."""
    return f"{shared_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows, stored in the shared folder and read back, so that several uses don't compute them anew."""
    path = fresh_folder(df.sparkSession, label) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def few_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A DataFrame of a few rows, kept in its plan.

    Rows given to Spark as a list are read by Python workers, one more for each core, which stay in memory for a while.
    """
    kind = T.StructType.fromDDL(schema)
    fields = to_arrow_schema(kind)
    columns = [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(fields)]
    return spark.createDataFrame(pa.table(columns, schema=fields), kind)


def unique_name(label: str) -> str:
    """A catalog-safe name that no earlier run used."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for pandas-backed steps).

    Deployments normally pass the package with ``--py-files``; when the
    workers cannot see it yet, a zip of the installed package is added to the
    session once, and Spark copies it to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tallyspark-pkg-"), "tallyspark.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _dirs, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _shipped.add(key)
