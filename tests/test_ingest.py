"""Paging rules, staging and publishing on small response logs built here.

The response logs below are made up for the tests: a handful of feeds with
hand-picked statuses and bodies.
"""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyspark import schemas, session


RAW = "ingest_date date, feed string, page int, position int, record string"


def _log(spark, rows):
    t0 = dt.datetime(2022, 8, 10, 1, 0, 0)
    full = [
        (i, feed, day, page, attempt, status, body, t0 + dt.timedelta(seconds=i))
        for i, (feed, day, page, attempt, status, body) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schemas.API_RESPONSE)


def _page(*records):
    return json.dumps(list(records), ensure_ascii=False)


REC_A = {"client": "Ånna, \"Q\"", "purchase_date": "2022-08-09", "product": "TV", "price": 10}
REC_B = {"client": "Bo", "purchase_date": "2022-08-01", "product": "Fan", "price": 2.5, "extra": 1}
REC_C = {"client": None, "purchase_date": "2022-08-09", "product": "TV", "price": 3}
REC_D = {"client": "Di", "purchase_date": "2022-08-09", "price": None}

LOG = [
    # two pages, then 404; page 2 repeats the last record of page 1
    ("ok", "2022-08-09", 1, 1, 200, _page(REC_A, REC_B)),
    ("ok", "2022-08-09", 2, 1, 429, '{"error": "slow down"}'),
    ("ok", "2022-08-09", 2, 2, 200, _page(REC_B, REC_C, REC_D)),
    ("ok", "2022-08-09", 3, 1, 404, '{"detail": "page not found"}'),
    # no sales that day
    ("none", "2022-08-09", 1, 1, 404, '{"detail": "page not found"}'),
    # an empty page ends paging
    ("emptyend", "2022-08-09", 1, 1, 200, _page(REC_A)),
    ("emptyend", "2022-08-09", 2, 1, 200, "[]"),
    # a lasting 500 fails the feed
    ("broken", "2022-08-09", 1, 1, 200, _page(REC_A)),
    ("broken", "2022-08-09", 2, 1, 500, "{}"),
    ("broken", "2022-08-09", 2, 2, 500, "{}"),
    ("broken", "2022-08-09", 2, 3, 500, "{}"),
    # an unexpected status fails the feed
    ("denied", "2022-08-09", 1, 1, 401, "{}"),
]


def test_large_pages_reach_python_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    session.prepare(spark)

    @F.arrow_udf("int")
    def together(bodies: pa.Array) -> pa.Array:
        return pa.array([len(bodies)] * len(bodies), pa.int32())

    bodies = spark.range(0, 300, 1, 1).select(F.concat(F.col("id").cast("string"), F.repeat(F.lit("x"), 200_000)).alias("body"))
    assert bodies.select(together("body").alias("n")).agg(F.max("n")).first()[0] <= 50
