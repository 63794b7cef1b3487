"""Table operators on small rows built here: merges, dedup, window
replacement and check suites, with their edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from farebox.functions.columns import ntz
from farebox.operators.dedup import keep_first
from farebox.operators.merges import (
    after_high_water, append_new_columns, delete_insert, earliest_source_rows, insert_only, replace_window, upsert,
)
from farebox.operators.quality import CheckSuite

T = dt.datetime


def test_insert_only_keeps_batch_repeats_and_is_idempotent(spark):
    batch = spark.createDataFrame([("k1", 1), ("k1", 1), ("k2", 2)], "k string, v int")
    first = insert_only(batch, spark.createDataFrame([], "k string, v int"), ["k"])
    assert first.count() == 3
    again = insert_only(batch, first, ["k"])
    assert again.count() == 0


def test_earliest_source_equals_sequential_loads(spark):
    rows = [("a", "f1"), ("a", "f1"), ("a", "f2"), ("b", "f2"), ("c", "f3"), ("b", "f3")]
    df = spark.createDataFrame(rows, "k string, f string")
    got = sorted(tuple(r) for r in earliest_source_rows(df, "k", "f").collect())
    assert got == [("a", "f1"), ("a", "f1"), ("b", "f2"), ("c", "f3")]


def test_high_water_is_strict(spark):
    target = spark.createDataFrame([(T(2020, 1, 1, 10, 0),)], "ts timestamp_ntz")
    source = spark.createDataFrame([(T(2020, 1, 1, 9, 59),), (T(2020, 1, 1, 10, 0),), (T(2020, 1, 1, 10, 1),)],
                                   "ts timestamp_ntz")
    assert [r[0] for r in after_high_water(source, target, "ts").collect()] == [T(2020, 1, 1, 10, 1)]
    empty = spark.createDataFrame([], "ts timestamp_ntz")
    assert after_high_water(source, empty, "ts").count() == 3


def test_upsert_and_new_columns(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    source = spark.createDataFrame([("b", 20, "x"), ("c", 30, "y")], "id string, v int, extra string")
    got = sorted(tuple(r) for r in upsert(target, source, ["id"]).collect())
    assert got == [("a", 1, None), ("b", 20, "x"), ("c", 30, "y")]
    assert append_new_columns(target, source).columns == ["id", "v", "extra"]


def test_delete_insert_ignores_null_keys_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old"), (1, "old2"), (2, "keep"), (None, "nullkey")], "k int, v string")
    batch = spark.createDataFrame([(1, "new"), (None, "nb")], "k int, v string")
    once = delete_insert(target, batch, ["k"])
    twice = delete_insert(once, batch, ["k"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(
        [(1, "new"), (2, "keep"), (None, "nullkey"), (None, "nb")], key=repr)
    assert twice.where(F.col("k") == 1).count() == 1


def test_keep_first_null_order(spark):
    df = spark.createDataFrame([(1, None), (1, T(2020, 1, 1, 10, 9)), (1, T(2020, 1, 1, 10, 5))],
                               "k int, d timestamp_ntz")
    got = keep_first(df, ["k"], [F.col("d").asc_nulls_last()]).collect()
    assert got[0]["d"] == T(2020, 1, 1, 10, 5)


def test_replace_window(spark):
    target = spark.createDataFrame([(T(2019, 4, 30, 23),), (T(2019, 5, 2),), (T(2019, 5, 3),), (None,)],
                                   "ts timestamp_ntz")
    source = spark.createDataFrame([(T(2019, 5, 1),), (T(2019, 5, 2),), (T(2019, 6, 1),)], "ts timestamp_ntz")
    got = replace_window(target, source, "ts", ntz("2019-05-01"), ntz("2019-06-01")).collect()
    assert sorted((r[0] for r in got), key=repr) == sorted(
        [T(2019, 4, 30, 23), None, T(2019, 5, 1), T(2019, 5, 2)], key=repr)


def test_check_suite_passing_and_failing(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "b", -1), (None, "z", 0)], "id int, t string, n int")
    rep = {(r.check_name, r.column_name): r.failing_rows for r in
           CheckSuite("m", df).not_null("id").unique("id").accepted_values("t", ["a", "b"])
           .non_negative("n").positive("n")
           .custom("more_than_one_row", "*", F.when(F.count(F.lit(1)) > 1, 0).otherwise(1)).report().collect()}
    assert rep == {("not_null", "id"): 1, ("unique", "id"): 2, ("accepted_values", "t"): 1,
                   ("non_negative", "n"): 1, ("positive", "n"): 2, ("more_than_one_row", "*"): 0}


def test_truncate_insert_keeps_definition(spark):
    from farebox.session import Workspace
    from farebox.sinks.writers import truncate_insert

    ws = Workspace(spark, "truncate_insert")
    schema = spark.createDataFrame([], "a int, b string").schema
    spark.catalog.createTable("ti_target", path=ws.path("t"), source="parquet", schema=schema)
    truncate_insert(spark.createDataFrame([("x", 1)], "b string, a int"), "ti_target")
    truncate_insert(spark.createDataFrame([("y", 2)], "b string, a int"), "ti_target")
    assert [tuple(r) for r in spark.table("ti_target").collect()] == [(2, "y")]
    spark.sql("DROP TABLE ti_target")


def test_row_checks_are_counted_by_the_write(spark):
    from farebox.operators.quality import CheckSuite
    from farebox.session import Workspace

    df = spark.createDataFrame([(1, 5), (None, -1), (1, None)], "id int, n int")

    def results(suite):
        return sorted((r["check_name"], r["column_name"], r["failing_rows"]) for r in suite.unique("id").report().collect())

    stored = CheckSuite("t", df).not_null("id", "n").non_negative("n")
    back = stored.save(Workspace(spark, "checked"), "t")
    assert back.count() == 3
    assert results(stored) == results(CheckSuite("t", df).not_null("id", "n").non_negative("n"))
