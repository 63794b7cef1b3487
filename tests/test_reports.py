"""Report semantics on rows made up for these tests: payment names, zone-name
merging, the two averaging rules, and window ingest bookkeeping."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from farebox.plans.daily_report import daily_report_of, latest_trips, payment_lookup
from farebox.plans.warehouse import zone_revenue_by_month
from farebox.sources.landed import ingest_window

T = dt.datetime


def test_payment_names_and_latest_version(spark):
    cols = ("taxi_type string, extracted_at string, source_file string, tpep_pickup_datetime timestamp_ntz, "
            "tpep_dropoff_datetime timestamp_ntz, pulocationid bigint, dolocationid bigint, passenger_count double, "
            "trip_distance double, payment_type double, fare_amount double, extra double, mta_tax double, "
            "tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double")
    base = ["yellow", "x", "yellow_tripdata_2020-01", None, T(2020, 1, 1, 1), 1, 2, 1.0, 1.0, None,
            5.0, 0.0, 0.5, 0.0, 0.0, 0.3, 6.0]
    rows = []
    for minute, payment in ((1, None), (2, 0.0), (3, 7.0)):
        r = list(base)
        r[3] = T(2020, 1, 1, 0, minute)
        r[9] = payment
        rows.append(tuple(r))
    # The same trip re-delivered in a later file with a higher tip.
    later = list(rows[0])
    later[2], later[13], later[16] = "yellow_tripdata_2020-02", 2.0, 8.0
    rows.append(tuple(later))
    # A refund row is invalid and dropped.
    refund = list(base)
    refund[3], refund[10], refund[16] = T(2020, 1, 1, 0, 9), -5.0, -6.0
    rows.append(tuple(refund))
    staged = latest_trips(spark.createDataFrame(rows, cols), payment_lookup(spark))
    got = {r.pickup_datetime.minute: (r.payment_type_name, r.tip_amount) for r in staged.collect()}
    assert got == {1: ("unknown", 2.0), 2: ("flex_fare", 0.0), 3: ("unknown", 0.0)}


def test_daily_report_counts_missing_as_zero(spark):
    staged = spark.createDataFrame(
        [(T(2020, 1, 1, 1), "green", "cash", 2.0, 10.0), (T(2020, 1, 1, 2), "green", "cash", None, None)],
        "pickup_datetime timestamp_ntz, taxi_type string, payment_type_name string, passenger_count double, "
        "fare_amount double",
    ).withColumns({c: F.lit(1.0) for c in ("trip_distance", "tip_amount", "total_amount")})
    r = daily_report_of(staged).first()
    assert (r.trip_count, r.total_passengers, r.avg_passengers, r.avg_fare) == (2, 2.0, 1.0, 5.0)


def test_mart_merges_names_and_skips_nulls(spark):
    facts = spark.createDataFrame(
        [("Same", 2, Decimal("1.000")), ("Same", None, Decimal("2.000")), (None, 4, Decimal("3.000"))],
        "pickup_zone string, passenger_count int, total_amount decimal(18,3)",
    ).select(
        "pickup_zone", "passenger_count", "total_amount",
        F.lit(T(2020, 3, 5)).cast("timestamp_ntz").alias("pickup_datetime"),
        F.lit("Green").alias("service_type"),
        *[F.lit(None).cast("decimal(18,3)").alias(c) for c in (
            "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
            "improvement_surcharge", "trip_distance")],
    )
    got = {r.pickup_zone: r for r in zone_revenue_by_month(facts).collect()}
    assert set(got) == {"Same", "Unknown Zone"}
    assert got["Same"].total_monthly_trips == 2 and got["Same"].avg_monthly_passenger_count == 2.0
    assert got["Same"].revenue_monthly_fare is None and got["Same"].avg_monthly_trip_distance is None
    assert str(got["Same"].revenue_monthly_total_amount) == "3.000"


def test_window_ingest_reports_skipped_months(spark, small_dir):
    result = ingest_window(spark, small_dir, "2018-12-01", "2019-02-10", ["yellow", "green"], "2024-01-01 00:00:00")
    assert "yellow_tripdata_2018-12" in result.skipped and "green_tripdata_2019-02" in result.loaded
    assert result.rows.columns[:3] == ["taxi_type", "extracted_at", "source_file"]
    assert {"lpep_pickup_datetime", "tpep_pickup_datetime", "vendorid"} <= set(result.rows.columns)
    empty = ingest_window(spark, small_dir, "2019-03-01", "2019-01-01")
    assert empty.rows.count() == 0 and empty.loaded == []


def test_a_large_refreshed_month_is_written_by_several_tasks(spark, tmp_path):
    from farebox.plans.daily_report import refresh_window
    from farebox.session import Workspace

    source = spark.range(0, 40_000, 1, 8).selectExpr(
        "timestamp_ntz'2019-05-01 00:00:00' + make_dt_interval(0, 0, 0, id) as at", "sha2(cast(id as string), 256) as note",
        "date'2019-05-01' as month",
    )
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "256k")
    try:
        refresh_window(Workspace.at(spark, str(tmp_path)), "trips", source, "at", "2019-05-01", "2019-06-01", "month")
    finally:
        spark.conf.unset(size)
    assert len(list(tmp_path.glob("trips__refresh_*/month=2019-05-01/*.parquet"))) > 1
    assert spark.read.parquet(f"{tmp_path}/trips").count() == 40_000
