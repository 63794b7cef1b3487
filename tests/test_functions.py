"""Column expressions on small rows built here, including odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions.columns import (
    base_id, elapsed_hours, fingerprint_of, lenient_int, minute_boundaries, month_labels, row_fingerprint,
    surrogate_key,
)


def test_base_id_examples(spark):
    df = spark.createDataFrame(
        [("B02884",), ("B00009",), ("B00001",), ("B04097",), (None,), ("B01234 ",), ("b00021",), ("Bxyz",), ("B",)],
        "b string",
    )
    got = [r[0] for r in df.select(base_id("b")).collect()]
    assert got == ["s/b44", "a/009", "e/001", "e/1001", None, "e/4d2", "s/015", None, None]


def test_fingerprint_separator_keeps_neighbours_apart(spark):
    df = spark.createDataFrame([(1, 23), (12, 3)], "a int, b int")
    plain = {r[0] for r in df.select(row_fingerprint(["a", "b"])).collect()}
    separated = {r[0] for r in df.select(row_fingerprint(["a", "b"], sep="|")).collect()}
    assert len(plain) == 1 and len(separated) == 2


def test_fingerprint_width_decides_matches(spark):
    df = spark.createDataFrame([(1, 10.0), (1, 12.5)], "v int, fare double")
    five = {r[0] for r in df.select(fingerprint_of(df, ["v"])).collect()}
    seven = {r[0] for r in df.select(fingerprint_of(df, ["v", "fare"])).collect()}
    assert len(five) == 1 and len(seven) == 2


def test_surrogate_key_keeps_null_distinct(spark):
    df = spark.createDataFrame([(None, "x"), ("x", None)], "a string, b string")
    assert df.select(surrogate_key(["a", "b"])).distinct().count() == 2


def test_two_durations(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, 0, 0, 59), dt.datetime(2020, 1, 1, 0, 1, 1)),
         (dt.datetime(2020, 1, 1, 0, 10, 0), dt.datetime(2020, 1, 1, 0, 8, 30))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    rows = df.select(minute_boundaries("a", "b").alias("m"), elapsed_hours("a", "b").alias("h")).collect()
    assert (rows[0]["m"], rows[0]["h"]) == (1, 0.0)
    assert rows[1]["m"] == -2 and rows[1]["h"] == -1 / 60


def test_lenient_int(spark):
    df = spark.createDataFrame([(1.0,), (1.5,), (None,), (float("nan"),), (3e12,), (-2.0,)], "x double")
    assert [r[0] for r in df.select(lenient_int("x")).collect()] == [1, None, None, None, None, -2]


def test_month_labels():
    assert month_labels("2019-11-15", "2020-02-01") == ["2019-11", "2019-12", "2020-01", "2020-02"]
    assert month_labels("2020-03-01", "2020-01-31") == []


def test_strip_timezone_keeps_wall_time(spark):
    df = spark.createDataFrame([("2020-10-21T12:00:00-05:00",)], "t string").select(F.col("t").cast("timestamp").alias("t"))
    from farebox.functions.columns import strip_timezone

    assert df.select(strip_timezone("t", "America/New_York")).first()[0] == "2020-10-21 13:00:00"


def test_window_is_half_open(spark):
    from farebox.functions.columns import window_filter

    df = spark.createDataFrame(
        [(dt.datetime(2019, 5, 1),), (dt.datetime(2019, 6, 1),), (None,)], "ts timestamp_ntz")
    kept = [r[0] for r in df.where(window_filter("ts", "2019-05-01", "2019-06-01")).collect()]
    assert kept == [dt.datetime(2019, 5, 1)]


def test_money_rounds_half_up(spark):
    from decimal import Decimal

    from farebox.functions.columns import money

    df = spark.createDataFrame([(1.0005,), (-2.5005,), (8.300000000002,)], "x double")
    assert [r[0] for r in df.select(money("x")).collect()] == [Decimal("1.001"), Decimal("-2.501"), Decimal("8.300")]
    dec = spark.createDataFrame([(Decimal("1.005"),)], "x decimal(18,3)")
    assert dec.select(F.round("x", 2)).first()[0] == Decimal("1.01")


def test_fingerprints_tell_close_values_apart(spark):
    rows = [(dt.datetime(2020, 1, 1, 0, 0, 0), 1.0), (dt.datetime(2020, 1, 1, 0, 0, 0, 800_000), 1.0),
            (dt.datetime(2020, 1, 1, 0, 0, 0), 1.0 + 1e-12), (dt.datetime(2020, 1, 1, 0, 0, 0), 0.0),
            (dt.datetime(2020, 1, 1, 0, 0, 0), -0.0)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, x double")
    assert df.select(fingerprint_of(df, ["t", "x"]).alias("f")).distinct().count() == 4


def test_money_rejects_nan(spark):
    from farebox.functions.columns import money

    df = spark.createDataFrame([(1.0005,), (None,)], "x double")
    assert [r[0] and str(r[0]) for r in df.select(money("x")).collect()] == ["1.001", None]
    with pytest.raises(Exception, match="NaN"):
        spark.createDataFrame([(float("nan"),)], "x double").select(money("x")).collect()


def test_only_the_mean_price_is_rounded(spark):
    from farebox.plans.api_data import average_price_by_brand

    df = spark.createDataFrame([("a", 1.005), ("a", 1.004), ("b", 1.005), ("c", None)], "brand string, price double")
    assert {r[0]: r[1] and str(r[1]) for r in average_price_by_brand(df).collect()} == {"a": "1.00", "b": "1.01", "c": None}
