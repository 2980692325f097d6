"""Session settings and the shared working folder."""

from __future__ import annotations

from tallyspark import session


def test_shared_root_follows_the_checkpoint_folder(spark):
    root = session.shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/") or root == spark.sparkContext.getConf().get(
        "spark.checkpoint.dir"
    ).rstrip("/")
    a, b = session.fresh_folder(spark, "x"), session.fresh_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_prepare_sets_only_what_jobs_need(spark):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    session.prepare(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before
