"""Staging: raw trip records renamed to shared names and cast to declared types.

Yellow casts are strict (a bad value fails the job); green code columns are
cast leniently (a value that is not a whole int becomes NULL).  Rows without
a vendor (meter trips) or a dispatching base (for-hire trips) are dropped;
nothing else is filtered and repeats are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import lenient_int, money, window_filter
from farebox.session import prepare
from farebox.sources.tables import read_table

CHARGES = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount",
]


def _meter_columns(prefix: str, lenient_codes: bool) -> list:
    code = lenient_int if lenient_codes else (lambda c: F.col(c).cast("int"))
    return [
        F.col("VendorID").cast("int").alias("vendor_id"),
        code("RatecodeID").alias("rate_code_id"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col(f"{prefix}_pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col(f"{prefix}_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        money("trip_distance").alias("trip_distance"),
        *[money(c).alias(c) for c in CHARGES],
        code("payment_type").alias("payment_type"),
    ]


def staged_yellow(raw: DataFrame) -> DataFrame:
    """Yellow meter records with shared names and strict casts."""
    return raw.where(F.col("VendorID").isNotNull()).select(*_meter_columns("tpep", False))


def staged_green(raw: DataFrame) -> DataFrame:
    """Green meter records: rate code, trip type and payment cast leniently."""
    return raw.where(F.col("VendorID").isNotNull()).select(
        *_meter_columns("lpep", True),
        lenient_int("trip_type").alias("trip_type"),
        money("ehail_fee").alias("ehail_fee"),
    )


def staged_fhv(raw: DataFrame) -> DataFrame:
    """For-hire dispatches with shared names; values unchanged."""
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        F.col("dispatching_base_num"),
        F.col("PUlocationID").cast("bigint").alias("pickup_location_id"),
        F.col("DOlocationID").cast("bigint").alias("dropoff_location_id"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
        F.col("pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("dropOff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("SR_Flag").alias("sr_flag"),
    )


def development_sample(staged: DataFrame, start: str = "2019-01-01", end: str = "2019-02-01") -> DataFrame:
    """Limit a development run to a pickup-date range (a date filter, not a row cap)."""
    return staged.where(window_filter("pickup_datetime", start, end))


def stage_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return staged_yellow(read_table(spark, tables_dir, "yellow_trips"))


def stage_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return staged_green(read_table(spark, tables_dir, "green_trips"))


def stage_fhv(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return staged_fhv(read_table(spark, tables_dir, "fhv_trips"))


def dev_sample_staging(spark: SparkSession, tables_dir: str, dev: bool = True) -> DataFrame:
    """Green staging as the development target runs it: January 2019 pickups only."""
    staged = stage_green(spark, tables_dir)
    return development_sample(staged) if dev else staged
