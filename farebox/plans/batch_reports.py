"""Batch revenue reports over raw green and yellow trips: monthly per location
id, hourly per location, and the two services side by side with zone names.

Both hourly aggregates are hash-partitioned on (hour, zone), which is exactly
the distribution their full outer join needs, so the join adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import time_bucket, window_filter
from farebox.operators.conform import union_common
from farebox.operators.lookups import bounded_broadcast
from farebox.schemas import MONEY, MONEY_TOTAL
from farebox.session import Workspace, prepare
from farebox.sinks.writers import write_single_file
from farebox.sources.tables import read_table

EXACT_SUM_TYPE = "decimal(38,12)"
ZONE_ROWS_BOUND = 100_000


def exact_sum(c: str | Column) -> Column:
    """Sum of a double column that does not depend on row order: the values are
    added as decimals (12 places) and the total is returned as a double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(EXACT_SUM_TYPE)).cast("double")


def exact_avg(c: str) -> Column:
    """Order-independent average of a double column, NULLs skipped."""
    return F.try_divide(exact_sum(c), F.count(c).cast("double"))


def services_union(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Both services with shared time names, on their common columns, tagged
    'green' / 'yellow'; repeats kept, no vendor filter."""
    g = green.withColumnsRenamed(
        {"lpep_pickup_datetime": "pickup_datetime", "lpep_dropoff_datetime": "dropoff_datetime"}
    )
    y = yellow.withColumnsRenamed(
        {"tpep_pickup_datetime": "pickup_datetime", "tpep_dropoff_datetime": "dropoff_datetime"}
    )
    return union_common([(g, {"service_type": "green"}), (y, {"service_type": "yellow"})])


REVENUE_COLUMNS = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
    ("congestion_surcharge", "revenue_monthly_congestion_surcharge"),
]


def location_revenue_by_month(trips: DataFrame) -> DataFrame:
    """Revenue per pickup location id, month start and service; ids never merge."""
    aggs = [F.sum(F.col(c).cast(MONEY)).cast(MONEY_TOTAL).alias(n) for c, n in REVENUE_COLUMNS]
    aggs += [
        exact_avg("passenger_count").alias("avg_monthly_passenger_count"),
        exact_avg("trip_distance").alias("avg_monthly_trip_distance"),
    ]
    return trips.groupBy(
        F.col("PULocationID").alias("revenue_zone"),
        time_bucket("pickup_datetime", "month").alias("revenue_month"),
        "service_type",
    ).agg(*aggs)


def hourly_revenue(trips: DataFrame, pickup: str, since: str = "2020-01-01") -> DataFrame:
    """Total amount and row count per (pickup hour, location id) from ``since`` on."""
    return (
        trips.where(window_filter(pickup, since))
        .groupBy(time_bucket(pickup, "hour").alias("hour"), F.col("PULocationID").alias("zone"))
        .agg(exact_sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("number_records"))
    )


def side_by_side(green_hourly: DataFrame, yellow_hourly: DataFrame) -> DataFrame:
    """Full outer join on (hour, zone); the side a pair is missing from stays NULL."""
    g = green_hourly.select(
        "hour", "zone", F.col("amount").alias("green_amount"), F.col("number_records").alias("green_number_records")
    )
    y = yellow_hourly.select(
        "hour", "zone", F.col("amount").alias("yellow_amount"), F.col("number_records").alias("yellow_number_records")
    )
    return g.join(y, ["hour", "zone"], "full")


def with_zone_attributes(hourly: DataFrame, zones: DataFrame, name_column: str = "Zone") -> DataFrame:
    """Inner-join zone borough, name and service zone; unknown ids drop out.

    Column names are case-insensitive, so the zone name and the zone id
    (``Zone`` and ``zone``) cannot both be stored in one table; pass another
    ``name_column`` for a table that is written.
    """
    lookup = bounded_broadcast(
        zones.select(
            F.col("LocationID").alias("__location_id"),
            F.col("Borough").alias("__borough"),
            F.col("Zone").alias("__zone_name"),
            F.col("service_zone").alias("__service_zone"),
        ),
        ZONE_ROWS_BOUND,
    )
    joined = hourly.join(lookup, hourly["zone"] == lookup["__location_id"], "inner")
    return joined.select(
        "hour", "zone", "green_amount", "green_number_records", "yellow_amount",
        "yellow_number_records", F.col("__borough").alias("Borough"),
        F.col("__zone_name").alias(name_column), F.col("__service_zone").alias("service_zone"),
    )


# ---------------------------------------------------------------- jobs
def _union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return services_union(read_table(spark, tables_dir, "green_trips"), read_table(spark, tables_dir, "yellow_trips"))


def monthly_location_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly report, written as a single file and read back."""
    prepare(spark)
    report = location_revenue_by_month(_union(spark, tables_dir))
    ws = Workspace(spark, "monthly_location_revenue")
    write_single_file(report, ws.path("revenue_report"))
    return ws.load("revenue_report", report.schema)


def trips_per_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return _union(spark, tables_dir).groupBy("service_type").count()


def _hourly_written(spark: SparkSession, tables_dir: str, ws: Workspace) -> tuple[DataFrame, DataFrame]:
    green = hourly_revenue(read_table(spark, tables_dir, "green_trips"), "lpep_pickup_datetime")
    yellow = hourly_revenue(read_table(spark, tables_dir, "yellow_trips"), "tpep_pickup_datetime")
    return ws.save(green, "revenue_green"), ws.save(yellow, "revenue_yellow")


def hourly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each service's hourly revenue, written as its own dataset; both returned
    together with a ``service`` column."""
    prepare(spark)
    green, yellow = _hourly_written(spark, tables_dir, Workspace(spark, "hourly_zone_revenue"))
    return green.select(F.lit("green").alias("service"), "*").unionByName(
        yellow.select(F.lit("yellow").alias("service"), "*")
    )


def hourly_service_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    ws = Workspace(spark, "hourly_service_comparison")
    green = hourly_revenue(read_table(spark, tables_dir, "green_trips"), "lpep_pickup_datetime")
    yellow = hourly_revenue(read_table(spark, tables_dir, "yellow_trips"), "tpep_pickup_datetime")
    return ws.save(side_by_side(green, yellow), "revenue_joined")


def hourly_revenue_with_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    ws = Workspace(spark, "hourly_revenue_with_zones")
    green = hourly_revenue(read_table(spark, tables_dir, "green_trips"), "lpep_pickup_datetime")
    yellow = hourly_revenue(read_table(spark, tables_dir, "yellow_trips"), "tpep_pickup_datetime")
    joined = ws.save(side_by_side(green, yellow), "revenue_joined")
    return ws.save(
        with_zone_attributes(joined, read_table(spark, tables_dir, "taxi_zones"), name_column="zone_name"),
        "revenue_zones",
    )
