"""The daily payment report flow: window ingest of landed monthly files, a
latest-version staging table, the daily report, their checks, and window
refresh of the staged table.

Staging keeps, per trip key, the version from the latest extraction (a later
file wins).  ``row_number() = 1`` is limited per map task before the shuffle,
so a trip repeated across many files costs one row per task.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import month_labels, ntz
from farebox.operators.conform import coalesce_present
from farebox.operators.dedup import keep_first
from farebox.operators.lookups import bounded_broadcast
from farebox.operators.merges import delete_insert, replace_window
from farebox.operators.quality import CheckSuite, enforce, union_reports
from farebox.plans.batch_reports import exact_sum
from farebox.plans.staging import staged_yellow
from farebox.schemas import REPORT_PAYMENT_NAMES
from farebox.session import Workspace, prepare
from farebox.sinks.writers import refresh_partitions
from farebox.sources.landed import ingest_window, landed_month_range
from farebox.sources.tables import read_table

LATEST_KEY = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount"]
STAGED_COLUMNS = [
    "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "taxi_type",
    "passenger_count", "trip_distance", "payment_type_name", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "source_file",
]
REPORT_START = "2019-01-01 00:00:00"
REPORT_END = "2021-01-01 00:00:00"


def payment_lookup(spark: SparkSession) -> DataFrame:
    """The payment-name seed: seven rows, id 0-6."""
    rows = sorted(REPORT_PAYMENT_NAMES.items())
    return spark.createDataFrame(rows, "payment_type_id int, payment_type_name string")


def payment_lookup_checks(seed: DataFrame) -> DataFrame:
    return (
        CheckSuite("payment_lookup", seed)
        .not_null("payment_type_id", "payment_type_name")
        .unique("payment_type_id")
        .report()
    )


def latest_trips(ingested: DataFrame, payments: DataFrame) -> DataFrame:
    """Fold service timestamps, drop invalid rows, keep the latest version of each
    trip and name its payment."""
    folded = ingested.select(
        coalesce_present(ingested, ["tpep_pickup_datetime", "lpep_pickup_datetime"]).alias("pickup_datetime"),
        coalesce_present(ingested, ["tpep_dropoff_datetime", "lpep_dropoff_datetime"]).alias("dropoff_datetime"),
        F.col("pulocationid").cast("bigint").alias("pickup_location_id"),
        F.col("dolocationid").cast("bigint").alias("dropoff_location_id"),
        "taxi_type", "extracted_at", "source_file",
        F.col("passenger_count").cast("double").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("payment_type").cast("double").alias("payment_type"),
        *[F.col(c).cast("double").alias(c) for c in
          ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount")],
    )
    valid = folded.where(
        F.col("pickup_datetime").isNotNull() & (F.col("fare_amount") >= 0) & (F.col("total_amount") >= 0)
    )
    order = [
        F.col("extracted_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col("tip_amount").desc_nulls_last(),
        F.col("total_amount").desc_nulls_last(),
    ] + [F.col(c).asc_nulls_last() for c in (
        "taxi_type", "passenger_count", "trip_distance", "payment_type", "extra", "mta_tax",
        "tolls_amount", "improvement_surcharge")]
    kept = keep_first(valid, LATEST_KEY, order)
    names = bounded_broadcast(payments.select("payment_type_id", "payment_type_name"), 1000)
    named = kept.join(names, kept["payment_type"] == names["payment_type_id"], "left").withColumn(
        "payment_type_name", F.coalesce(F.col("payment_type_name"), F.lit("unknown"))
    )
    return named.select(*STAGED_COLUMNS)


def zero_filled(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def daily_report_of(staged: DataFrame, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Per pickup date, service and payment name: count, totals and averages,
    with missing values counted as zero (so averages run over all rows)."""
    window = (F.col("pickup_datetime") >= ntz(start)) & (F.col("pickup_datetime") < ntz(end))
    n = F.count(F.lit(1))
    return (
        staged.where(window)
        .groupBy(
            F.to_date("pickup_datetime").alias("trip_date"), "taxi_type", "payment_type_name"
        )
        .agg(
            n.alias("trip_count"),
            exact_sum(zero_filled("passenger_count")).alias("total_passengers"),
            exact_sum(zero_filled("trip_distance")).alias("total_distance"),
            exact_sum(zero_filled("fare_amount")).alias("total_fare"),
            exact_sum(zero_filled("tip_amount")).alias("total_tips"),
            exact_sum(zero_filled("total_amount")).alias("total_revenue"),
            (exact_sum(zero_filled("fare_amount")) / n).alias("avg_fare"),
            (exact_sum(zero_filled("trip_distance")) / n).alias("avg_trip_distance"),
            (exact_sum(zero_filled("passenger_count")) / n).alias("avg_passengers"),
        )
    )


def staging_tests(staged: DataFrame, pickup_not_null: bool = False) -> DataFrame:
    """The staged-trips checks; the full daily run also requires a pickup time."""
    suite = CheckSuite("trips", staged)
    if pickup_not_null:
        suite = suite.not_null("pickup_datetime")
    return (
        suite
        .non_negative("fare_amount", "trip_distance", "total_amount")
        .not_null("taxi_type")
        .accepted_values("taxi_type", ["yellow", "green"])
        .custom("row_count_positive", "*", F.when(F.count(F.lit(1)) == 0, 1).otherwise(0))
        .report()
    )


def report_tests(report: DataFrame) -> DataFrame:
    return (
        CheckSuite("trips_report", report)
        .unique_combination(["trip_date", "taxi_type", "payment_type_name"])
        .not_null("trip_date", "taxi_type", "payment_type_name")
        .positive("trip_count")
        .non_negative("total_passengers", "total_distance", "total_fare", "total_tips", "total_revenue")
        .report()
    )


# ---------------------------------------------------------------- jobs
def month_window_ingest(
    spark: SparkSession, tables_dir: str, start: str = "2019-01-01", end: str = "2019-06-30",
    services=("yellow", "green"), extracted_at: str | None = None, target_dir: str | None = None,
) -> DataFrame:
    """The window's monthly files of each service, rebuilt as a table each run."""
    prepare(spark)
    result = ingest_window(spark, tables_dir, start, end, list(services), extracted_at)
    return Workspace.for_job(spark, "month_window_ingest", target_dir).save(result.rows, "trips_raw")


def _all_months_latest(spark: SparkSession, tables_dir: str, ws: Workspace | None = None,
                       last_month: str | None = None) -> DataFrame:
    first, last = landed_month_range(spark, tables_dir)
    ingested = ingest_window(spark, tables_dir, first, last_month or last).rows
    if ws is not None:
        ingested = ws.save(ingested, "trips_raw")
    return latest_trips(ingested, payment_lookup(spark))


def trips_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return _all_months_latest(spark, tables_dir)


def daily_payment_report(spark: SparkSession, tables_dir: str,
                         start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    prepare(spark)
    return daily_report_of(_all_months_latest(spark, tables_dir), start, end)


def staging_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    staged = Workspace(spark, "staging_checks").save(_all_months_latest(spark, tables_dir), "staging_trips")
    return staging_tests(staged)


def report_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = daily_payment_report(spark, tables_dir)
    return report_tests(Workspace(spark, "report_checks").save(report, "trips_report"))


def daily_report_build(
    spark: SparkSession, tables_dir: str, start: str = "2019-01-01", end: str = "2020-12-31",
    report_end: str = REPORT_END,
) -> DataFrame:
    """Whole run: ingest table, checked payment seed, staging table with checks,
    report table with checks; the check results are written beside them."""
    prepare(spark)
    ws = Workspace(spark, "daily_report_build")
    ingested = ws.save(ingest_window(spark, tables_dir, start, end).rows, "ingestion_trips")
    seed = ws.save(payment_lookup(spark), "payment_lookup")
    seed_checks = payment_lookup_checks(seed)
    enforce(seed_checks.collect(), "payment lookup")
    staged = ws.save(latest_trips(ingested, seed), "staging_trips")
    report_start = dt.date.fromisoformat(start).strftime("%Y-%m-%d 00:00:00")
    report = ws.save(daily_report_of(staged, report_start, report_end), "reports_trips_report")
    ws.save(union_reports([seed_checks, staging_tests(staged, pickup_not_null=True), report_tests(report)]),
            "check_results")
    return report


def interval_refresh(
    spark: SparkSession, tables_dir: str, start: str = "2019-05-01", end: str = "2019-06-01",
    target_last_month: str = "2019-05",
) -> DataFrame:
    """Refresh the staged trips of ``[start, end)``: the target (built from files
    up to ``target_last_month``) is partitioned by pickup month, and only the
    months the window touches are rewritten from the recomputed source."""
    prepare(spark)
    ws = Workspace(spark, "interval_refresh")
    month = F.trunc(F.to_date("pickup_datetime"), "month").alias("pickup_month")
    target = _all_months_latest(spark, tables_dir, last_month=target_last_month)
    ws.save(target.select("*", month).hint("rebalance", "pickup_month"), "trips", partition_by=["pickup_month"])
    source = _all_months_latest(spark, tables_dir)
    refresh_window(ws, "trips", source.select("*", month), "pickup_datetime", start, end, "pickup_month")
    return ws.load("trips").select(*STAGED_COLUMNS)


def refresh_window(ws: Workspace, name: str, source: DataFrame, ts: str, start: str, end: str,
                   partition: str) -> None:
    """Replace the rows of ``[start, end)`` in a table partitioned by month.

    The window's months follow from its bounds; only they are read and
    rewritten, and one that the source no longer has rows for is emptied.
    """
    lo, hi = ntz(start), ntz(end)
    last = (dt.datetime.fromisoformat(end) - dt.timedelta(microseconds=1)).strftime("%Y-%m-%d")
    months = [dt.date.fromisoformat(f"{m}-01") for m in month_labels(start[:10], last)]
    refresh_partitions(
        ws.spark, ws.path(name), ws.path(f"{name}__refresh_{uuid.uuid4().hex[:8]}"), source.schema, partition, months,
        lambda old: replace_window(old, source, ts, lo, hi).hint("rebalance", partition), files_per_partition=None,
    )


def delete_insert_load(
    spark: SparkSession, tables_dir: str, target_file: str = "yellow_tripdata_2019-03",
    batch_file: str = "yellow_tripdata_2019-04", key=("pickup_datetime", "pickup_location_id"),
) -> DataFrame:
    """Replace every stored row whose (non-unique) key occurs in a new batch.

    The table is partitioned by pickup day.  With the pickup time in the key,
    only the days of the batch are read and rewritten."""
    prepare(spark)
    ws = Workspace(spark, "delete_insert_load")
    raw = read_table(spark, tables_dir, "yellow_trips")
    day = F.to_date("pickup_datetime").alias("pickup_date")
    target, batch = (
        staged_yellow(raw.where(F.col("source_file") == name)).select("*", day) for name in (target_file, batch_file)
    )
    ws.save(target.hint("rebalance", "pickup_date"), "trips", partition_by=["pickup_date"])
    reached = batch if "pickup_datetime" in key else batch.unionByName(target)
    days = [r[0] for r in reached.select("pickup_date").distinct().collect()]
    refresh_partitions(
        spark, ws.path("trips"), ws.path("trips__batch"), batch.schema, "pickup_date", days,
        lambda old: delete_insert(old, batch, list(key)).hint("rebalance", "pickup_date"), files_per_partition=None,
    )
    return ws.load("trips", batch.schema).drop("pickup_date")
