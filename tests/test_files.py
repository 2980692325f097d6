"""File sources and sinks: exact round trips and the Avro schema's required fields."""

from __future__ import annotations

import os

import pytest

from tallyspark import schemas
from tallyspark.sources import files


def test_json_round_trip_keeps_null_fields(spark, scratch):
    df = spark.createDataFrame([("value", None)], "key string, other string")
    files.write_json(df, f"{scratch}/json")
    text = "".join(open(os.path.join(f"{scratch}/json", f)).read() for f in os.listdir(f"{scratch}/json") if f.endswith(".json"))
    assert '"other":null' in text
    back = files.read_json_records(spark, f"{scratch}/json", df.schema).collect()
    assert [tuple(r) for r in back] == [("value", None)]


def test_csv_round_trip_is_exact(spark, scratch):
    rows = [(" a, \"b\" ", ""), (None, "é x"), ("line", "  ")]
    df = spark.createDataFrame(rows, "a string, b string")
    files.write_csv(df, f"{scratch}/csv/day=1")
    schema = df.schema
    back = files.read_csv_declared(spark, f"{scratch}/csv", schema).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_avro_required_fields(spark, scratch):
    cols = "client string, purchase_date string, product string, price int"
    ok = spark.createDataFrame([("a", "2022-08-09", "TV", 3)], cols)
    files.write_avro(ok, f"{scratch}/ok", schemas.AVRO_SALE_SCHEMA)
    assert [tuple(r) for r in files.read_avro(spark, f"{scratch}/ok").collect()] == [("a", "2022-08-09", "TV", 3)]
    bad = spark.createDataFrame([(None, "2022-08-09", "TV", 3)], cols)
    with pytest.raises(Exception):
        files.write_avro(bad, f"{scratch}/bad", schemas.AVRO_SALE_SCHEMA)
