"""Ad-hoc questions over the raw trip tables: counts, argmax rows and top-k lists.

Each filter is written as a range on the stored timestamp so it reaches the
Parquet scan; top-k answers use ``orderBy().limit()``, which Spark runs as a
per-partition top-k followed by a merge (no full sort).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import base_id, elapsed_hours, month_bounds, window_filter
from farebox.operators.lookups import bounded_broadcast
from farebox.plans.batch_reports import exact_sum
from farebox.session import prepare
from farebox.sources.tables import read_table

ZONE_ROWS_BOUND = 100_000


def _day_bounds(day: str) -> tuple[dt.date, dt.date]:
    d = dt.date.fromisoformat(day)
    return d, d + dt.timedelta(days=1)


def short_trip_count(spark: SparkSession, tables_dir: str, month: str = "2019-11", max_miles: float = 1.0) -> DataFrame:
    """Green trips of at most ``max_miles`` picked up in ``month``."""
    prepare(spark)
    start, end = month_bounds(month)
    green = read_table(spark, tables_dir, "green_trips")
    return green.where(window_filter("lpep_pickup_datetime", start, end) & (F.col("trip_distance") <= max_miles)).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def longest_trip_day(spark: SparkSession, tables_dir: str, below_miles: float = 100.0) -> DataFrame:
    """The pickup date of the longest green trip shorter than ``below_miles``."""
    prepare(spark)
    green = read_table(spark, tables_dir, "green_trips")
    per_day = (
        green.where(F.col("trip_distance") < below_miles)
        .groupBy(F.to_date("lpep_pickup_datetime").alias("pickup_date"))
        .agg(F.max("trip_distance").alias("max_trip_distance"))
    )
    return per_day.orderBy(F.col("max_trip_distance").desc(), F.col("pickup_date").asc()).limit(1)


def top_pickup_zone(spark: SparkSession, tables_dir: str, day: str = "2019-11-18") -> DataFrame:
    """The pickup location with the largest summed total on ``day``, with its zone.

    Aggregates first (one row per location), then labels the single winner.
    """
    prepare(spark)
    start, end = _day_bounds(day)
    green = read_table(spark, tables_dir, "green_trips")
    zones = read_table(spark, tables_dir, "taxi_zones")
    totals = (
        green.where(window_filter("lpep_pickup_datetime", start, end))
        .groupBy("PULocationID")
        .agg(exact_sum("total_amount").alias("total_amount"))
    )
    top = totals.orderBy(F.col("total_amount").desc_nulls_last(), F.col("PULocationID").asc()).limit(1)
    labelled = top.join(
        bounded_broadcast(zones.select("LocationID", "Zone", "Borough"), ZONE_ROWS_BOUND),
        F.col("PULocationID") == F.col("LocationID"),
        "left",
    )
    return labelled.select("PULocationID", "Zone", "Borough", "total_amount")


def largest_tip_dropoff(
    spark: SparkSession, tables_dir: str, zone_name: str | None = None, month: str = "2019-11"
) -> DataFrame:
    """Drop-off zone of the largest single tip among a month's green trips from a
    named pickup zone.  The name resolves to the lowest id carrying it (a
    semi-join), so trips are never joined to every id sharing the name."""
    prepare(spark)
    start, end = month_bounds(month)
    zones = read_table(spark, tables_dir, "taxi_zones")
    if zone_name is None:
        name_col = zones.where(F.col("LocationID") == 132).select("Zone")
    else:
        name_col = zones.sparkSession.createDataFrame([(zone_name,)], "Zone string")
    pickup_id = (
        zones.join(name_col, "Zone", "left_semi").agg(F.min("LocationID").alias("__pickup_id"))
    )
    green = read_table(spark, tables_dir, "green_trips")
    trips = green.where(window_filter("lpep_pickup_datetime", start, end) & F.col("tip_amount").isNotNull())
    from_zone = trips.join(F.broadcast(pickup_id), F.col("PULocationID") == F.col("__pickup_id"), "left_semi")
    best = from_zone.orderBy(F.col("tip_amount").desc(), F.col("DOLocationID").asc_nulls_last()).limit(1)
    return best.join(
        bounded_broadcast(zones.select("LocationID", F.col("Zone").alias("dropoff_zone")), ZONE_ROWS_BOUND),
        F.col("DOLocationID") == F.col("LocationID"),
        "left",
    ).select("DOLocationID", "dropoff_zone", "tip_amount")


def zero_fare_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    yellow = read_table(spark, tables_dir, "yellow_trips")
    return yellow.where(F.col("fare_amount") == 0).agg(F.count(F.lit(1)).alias("trip_count"))


def trips_on_day(spark: SparkSession, tables_dir: str, day: str = "2019-11-15") -> DataFrame:
    prepare(spark)
    start, end = _day_bounds(day)
    yellow = read_table(spark, tables_dir, "yellow_trips")
    return yellow.where(window_filter("tpep_pickup_datetime", start, end)).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def longest_durations(spark: SparkSession, tables_dir: str, month: str = "2019-11", k: int = 3) -> DataFrame:
    """Per distinct trip distance, the longest duration in hours; the ``k`` largest."""
    prepare(spark)
    start, end = month_bounds(month)
    yellow = read_table(spark, tables_dir, "yellow_trips")
    per_distance = (
        yellow.where(window_filter("tpep_pickup_datetime", start, end))
        .groupBy("trip_distance")
        .agg(F.max(elapsed_hours("tpep_pickup_datetime", "tpep_dropoff_datetime")).alias("max_trip_duration_hours"))
    )
    return per_distance.orderBy(
        F.col("max_trip_duration_hours").desc_nulls_last(), F.col("trip_distance").asc_nulls_last()
    ).limit(k)


def least_frequent_zones(spark: SparkSession, tables_dir: str, month: str = "2019-11", k: int = 5) -> DataFrame:
    """The ``k`` zone names with the fewest yellow pickups in ``month``.

    Pickups are counted per location id first (partial aggregation absorbs a
    hot zone), then the at most 265 counts are joined to the lookup and merged
    by name.
    """
    prepare(spark)
    start, end = month_bounds(month)
    yellow = read_table(spark, tables_dir, "yellow_trips")
    zones = read_table(spark, tables_dir, "taxi_zones")
    per_id = (
        yellow.where(window_filter("tpep_pickup_datetime", start, end))
        .groupBy("PULocationID")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    named = per_id.join(
        bounded_broadcast(zones.select("LocationID", "Zone"), ZONE_ROWS_BOUND),
        F.col("PULocationID") == F.col("LocationID"),
        "inner",
    )
    per_zone = named.groupBy("Zone").agg(F.sum("n").cast("bigint").alias("pickup_count"))
    return per_zone.orderBy(F.col("pickup_count").asc(), F.col("Zone").asc_nulls_last()).limit(k)


def hvfhv_license_trips(spark: SparkSession, tables_dir: str, license_num: str = "HV0003") -> DataFrame:
    prepare(spark)
    hv = read_table(spark, tables_dir, "hvfhv_trips")
    return hv.where(F.col("hvfhs_license_num") == license_num).select(
        "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"
    )


def base_id_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every for-hire row's base number with its short encoded id."""
    prepare(spark)
    fhv = read_table(spark, tables_dir, "fhv_trips")
    return fhv.select("dispatching_base_num", base_id("dispatching_base_num").alias("base_id"))
