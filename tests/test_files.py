"""CSV readers on files the test writes: typed, raw, inferred and lenient,
with a surplus field, a bad code and the text NA (all made up here)."""

import os

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from farebox.sources.files import scan_csv_inferred, scan_csv_lenient, scan_csv_raw, scan_csv_typed
from farebox.session import Workspace

SCHEMA = StructType([StructField("id", IntegerType()), StructField("zone", StringType())])


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def _local(ws):
    return ws.root.replace("file:", "")


def test_typed_and_raw(spark):
    ws = Workspace(spark, "csv_typed")
    path = _write(_local(ws), "ok.csv", 'id,zone\n1,NA\n2,""\n3,\n')
    rows = [tuple(r) for r in scan_csv_typed(spark, path, SCHEMA).collect()]
    assert rows == [(1, "NA"), (2, None), (3, None)]
    assert scan_csv_raw(spark, path).schema["id"].dataType == StringType()
    assert scan_csv_inferred(spark, path).schema["id"].dataType == IntegerType()


def test_surplus_field_lenient_accepts_typed_rejects(spark):
    ws = Workspace(spark, "csv_surplus")
    path = _write(_local(ws), "extra.csv", "id,zone\n1,A,surplus\n")
    assert [tuple(r) for r in scan_csv_lenient(spark, path, SCHEMA).collect()] == [(1, "A")]
    with pytest.raises(Exception):
        scan_csv_typed(spark, path, SCHEMA).collect()


def test_bad_code_fails_strict_cast(spark):
    ws = Workspace(spark, "csv_bad")
    path = _write(_local(ws), "bad.csv", "id,zone\nx,A\n")
    with pytest.raises(Exception):
        scan_csv_lenient(spark, path, SCHEMA).collect()


def test_folder_rewrite_replaces_only_its_month(spark):
    from pyspark.sql import functions as F

    from farebox.sinks.writers import write_folders

    ws = Workspace(spark, "landing_rewrite")
    rows = [("yellow", "2020-01", i) for i in range(10)] + [("yellow", "2020-02", i) for i in range(5)]
    df = spark.createDataFrame(rows, "service string, month string, v int")
    write_folders(df, ws.path("trips"), ["service", "month"], 3)
    files = spark.read.parquet(ws.path("trips")).where(F.col("month") == "2020-01").inputFiles()
    assert 1 <= len(files) <= 3
    write_folders(df.where((F.col("month") == "2020-02") & (F.col("v") < 2)), ws.path("trips"), ["service", "month"], 3)
    back = spark.read.parquet(ws.path("trips"))
    assert back.where(F.col("month") == "2020-01").count() == 10
    assert back.where(F.col("month") == "2020-02").count() == 2


def test_writers_and_parquet_reader_round_trip(spark):
    from farebox.sinks.writers import write_dataset, write_files
    from farebox.sources.files import scan_parquet

    ws = Workspace(spark, "writers")
    df = spark.range(100).selectExpr("id", "cast(id % 7 as string) AS k")
    write_dataset(df, ws.path("once"))
    with pytest.raises(Exception):
        write_dataset(df, ws.path("once"))
    write_files(df, ws.path("four"), 4)
    back = scan_parquet(spark, [ws.path("once"), ws.path("four")])
    assert back.count() == 200
    assert len([f for f in spark.read.parquet(ws.path("four")).inputFiles() if f.endswith(".parquet")]) == 4


def test_conform_casts_adds_and_keeps(spark):
    from farebox.operators.conform import conform, normalize_names
    from pyspark.sql.types import DoubleType, LongType

    schema = StructType([StructField("VendorID", LongType()), StructField("ehail_fee", DoubleType())])
    df = spark.createDataFrame([(1, "x")], "vendorid int, extra string")
    out = conform(df, schema)
    assert out.columns == ["VendorID", "ehail_fee", "extra"]
    assert [f.dataType for f in out.schema.fields[:2]] == [LongType(), DoubleType()]
    assert tuple(out.first()) == (1, None, "x")
    assert normalize_names(spark.createDataFrame([(1,)], "`Trip Type` int")).columns == ["trip_type"]
