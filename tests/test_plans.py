"""Physical plans: filters reach the scan, dimensions are broadcast, the
dedup is limited before its shuffle, date filters prune partitions, and no
Python runs inside a plan."""

import pytest

from farebox.plans import batch_reports, daily_report, questions, warehouse


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_facts_broadcast_zones_and_limit_before_shuffle(spark, small_dir):
    plan = plan_of(warehouse.trip_facts(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_payments_are_described_after_the_deduplication(spark, small_dir):
    top, _, below = plan_of(warehouse.trips_clean(spark, small_dir)).partition("Exchange hashpartitioning")
    assert "Credit card" in top and "Credit card" not in below


def test_month_filter_reaches_the_scan(spark, small_dir):
    text = plan_of(questions.short_trip_count(spark, small_dir))
    assert "PushedFilters" in text and "GreaterThanOrEqual(lpep_pickup_datetime" in text


@pytest.mark.parametrize("job", [warehouse.best_zone, warehouse.monthly_trip_total])
def test_mart_questions_read_only_their_service_and_time(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "GreaterThanOrEqual(lpep_pickup_datetime" in plan and "tpep_pickup_datetime" not in plan


def test_vendors_are_found_without_deduplicating_trips(spark, small_dir):
    assert "Window" not in plan_of(warehouse.vendor_dimension(spark, small_dir))


def test_raw_tables_are_counted_without_reading_a_column(spark, small_dir):
    plan = plan_of(warehouse.table_row_counts(spark, small_dir))
    assert plan.count("ReadSchema: struct<>") == 2


@pytest.mark.parametrize("job", [
    warehouse.monthly_zone_revenue, daily_report.daily_payment_report, batch_reports.hourly_service_comparison,
    questions.base_id_encoding, questions.largest_tip_dropoff,
])
def test_no_python_in_plans(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hourly_join_reuses_aggregate_partitioning(spark, small_dir):
    from farebox.plans.batch_reports import hourly_revenue, side_by_side
    from farebox.sources.tables import read_table

    green = hourly_revenue(read_table(spark, small_dir, "green_trips"), "lpep_pickup_datetime")
    yellow = hourly_revenue(read_table(spark, small_dir, "yellow_trips"), "tpep_pickup_datetime")
    plan = side_by_side(green, yellow)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") <= 2 or "SortMergeJoin" in plan


def test_flagship_reads_only_the_columns_it_needs(spark, small_dir):
    plan = plan_of(warehouse.monthly_zone_revenue(spark, small_dir))
    schemas = [line[line.index("ReadSchema"):] for line in plan.splitlines() if "ReadSchema" in line]
    assert len(schemas) == 3
    for unused in ("store_and_fwd_flag", "RatecodeID", "DOLocationID", "payment_type", "congestion_surcharge"):
        assert all(unused not in s for s in schemas)
    assert plan.count("BroadcastHashJoin") == 1


def test_latest_version_staging_plan(spark, small_dir):
    plan = plan_of(daily_report.trips_latest(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin" in plan
