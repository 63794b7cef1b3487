"""Laws the jobs promise: reloading adds nothing, backfills are idempotent
and splittable, mart counts add up, estimates stay within their bounds."""

from pyspark.sql import functions as F

from farebox.plans import warehouse
from farebox.session import Workspace


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_mart_trip_counts_sum_to_facts(spark, small_dir):
    facts = warehouse.trip_facts(spark, small_dir).count()
    total = warehouse.monthly_zone_revenue(spark, small_dir).agg(F.sum("total_monthly_trips")).first()[0]
    assert facts == total


def test_contract_gate_refuses_a_drifted_schema(spark, small_dir):
    import pytest

    facts = warehouse.trip_facts(spark, small_dir)
    drifted = facts.withColumn("vendor_id", F.col("vendor_id").cast("bigint"))
    with pytest.raises(ValueError):
        warehouse.write_facts_checked(Workspace(spark, "gate"), drifted)
    report = warehouse.fact_contract_gate(spark, small_dir).collect()
    assert len(report) == 27 and all(r.ok for r in report)


def test_interval_refresh_keeps_rows_outside_window(spark, small_dir):
    from farebox.plans import daily_report

    refreshed = daily_report.interval_refresh(spark, small_dir)
    outside = refreshed.where(F.col("pickup_datetime") < F.lit("2019-05-01").cast("timestamp_ntz"))
    assert outside.count() > 0


def test_report_written_as_one_file(spark, small_dir):
    from farebox.plans import batch_reports

    report = batch_reports.monthly_location_revenue(spark, small_dir)
    assert len([f for f in report.inputFiles() if f.endswith(".parquet")]) == 1


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from farebox.plans import daily_report

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((_rows(warehouse.monthly_zone_revenue(spark, small_dir)),
                            _rows(daily_report.trips_latest(spark, small_dir))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_rerun_into_the_same_folder_replaces_tables(spark, small_dir):
    from farebox.plans import api_data, daily_report

    target = Workspace(spark, "stable").root
    first = _rows(api_data.players_copy(spark, small_dir, target_dir=target))
    assert _rows(api_data.players_copy(spark, small_dir, target_dir=target)) == first
    n = api_data.rest_trips_load(spark, small_dir, target_dir=target).count()
    assert api_data.rest_trips_load(spark, small_dir, target_dir=target).count() == n
    books = api_data.books_load(spark, small_dir, target_dir=target).count()
    assert api_data.books_load(spark, small_dir, target_dir=target).count() == books
    rows = daily_report.month_window_ingest(spark, small_dir, target_dir=target).count()
    assert daily_report.month_window_ingest(spark, small_dir, target_dir=target).count() == rows
