"""The incremental fact table: newer trips only, touched months only, new columns."""

import os

import pytest
from pyspark.sql import functions as F

from farebox.plans import warehouse
from farebox.plans.warehouse import add_newer_facts, dedup_trips, facts_of, trips_unioned, zone_dimension
from farebox.session import Workspace
from farebox.sinks.writers import grouped_rows


def _files(ws, month):
    folder = f"{ws.path('facts')}/pickup_month={month}"
    return {f for f in os.listdir(folder) if f.endswith(".parquet")}


@pytest.fixture
def loaded(spark, small_dir):
    """A table of the trips up to the middle of June 2019, and how to add to it."""
    ws = Workspace(spark, "incremental_facts")
    trips = trips_unioned(spark, small_dir).where("pickup_datetime < timestamp_ntz'2019-09-01'")
    zones = zone_dimension(spark, small_dir)

    def load(run, rows=trips, extra=()):
        return add_newer_facts(ws, "facts", run, rows, lambda t: facts_of(dedup_trips(t), zones).select("*", *extra))

    load("first", trips.where("pickup_datetime < timestamp_ntz'2019-06-15'"))
    return ws, trips, load


def test_second_load_rewrites_only_its_months_and_appends_columns(loaded):
    ws, trips, load = loaded
    may, june = _files(ws, "2019-05-01"), _files(ws, "2019-06-01")
    facts = load("second", extra=[F.lit("new").alias("channel")])
    assert _files(ws, "2019-05-01") == may and _files(ws, "2019-06-01").isdisjoint(june)
    assert facts.count() == dedup_trips(trips).count()
    old = F.col("pickup_datetime") < F.lit("2019-06-15").cast("timestamp_ntz")
    assert facts.where(old & F.col("channel").isNotNull()).count() == 0
    assert facts.where(~old & F.col("channel").isNull()).count() == 0
    # A load without newer trips keeps the table and its columns.
    assert "channel" in load("third").columns and load("third").count() == facts.count()


def test_interrupted_load_is_finished_under_its_name(loaded, spark):
    ws, trips, load = loaded
    complete = load("second").count()
    # As after a crash between the removal of a month's old files and the arrival of its new ones.
    folder = f"{ws.path('facts')}/pickup_month=2019-07-01"
    spark.createDataFrame([], spark.read.parquet(folder).schema).write.mode("overwrite").parquet(folder)
    assert load("second").count() == complete


def test_mart_build_adds_to_a_stable_folder(spark, small_dir, tmp_path):
    first = sorted(map(repr, warehouse.revenue_mart_build(spark, small_dir, str(tmp_path), "a").collect()))
    may = set(os.listdir(tmp_path / "trip_facts" / "pickup_month=2019-05-01"))
    again = sorted(map(repr, warehouse.revenue_mart_build(spark, small_dir, str(tmp_path), "b").collect()))
    assert again == first
    clean = spark.read.parquet(str(tmp_path / "trips_clean"))
    # The second run found no newer trips, so it deduplicated none.
    assert {r.run for r in clean.select("run").distinct().collect()} == {"a"}
    assert clean.count() == warehouse.trips_clean(spark, small_dir).count()
    assert set(os.listdir(tmp_path / "trip_facts" / "pickup_month=2019-05-01")) == may


def test_first_build_is_not_compared_with_an_empty_table(spark, small_dir, monkeypatch):
    def compared(*_):
        raise AssertionError("the first facts were matched against stored ones")

    monkeypatch.setattr(warehouse, "upsert", compared)
    assert warehouse.revenue_mart_build(spark, small_dir).count() == warehouse.monthly_zone_revenue(spark, small_dir).count()


def test_months_are_written_without_sorting_their_trips(loaded, spark, monkeypatch):
    ws, trips, load = loaded
    spark.sql(f"CREATE TABLE by_month (a INT, month INT) USING parquet PARTITIONED BY (month) LOCATION '{ws.path('by_month')}'")
    insert, plans, refresh = "EXPLAIN INSERT INTO by_month SELECT id, id % 2 FROM range(9)", [], warehouse.refresh_partitions

    def watched(*args, **options):
        plans.append(spark.sql(insert).first()[0])
        return refresh(*args, **options)

    monkeypatch.setattr(warehouse, "refresh_partitions", watched)
    try:
        assert load("second").count() == dedup_trips(trips).count()
        # Other writes sort as before.
        assert "Sort" not in plans[0] and "Sort" in spark.sql(insert).first()[0]
    finally:
        spark.sql("DROP TABLE by_month")


def test_more_months_than_open_files(spark):
    ws = Workspace(spark, "many_months")
    rows = spark.range(2000).selectExpr("id", "nullif(id % 40, 0) AS month").coalesce(1)
    with grouped_rows(spark):
        rows.write.partitionBy("month").parquet(ws.path("t"))
    assert sorted(map(str, spark.read.parquet(ws.path("t")).collect())) == sorted(map(str, rows.collect()))
