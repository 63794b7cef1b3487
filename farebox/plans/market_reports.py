"""Reports across services and years: quarterly growth, taxis against for-hire
cars per zone, taxis under way at the same moment, and for-hire routes with
their travel times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.columns import month_start_date
from farebox.operators.lookups import bounded_broadcast
from farebox.plans.staging import staged_fhv, staged_green, staged_yellow
from farebox.plans.warehouse import TRIP_KEY, dedup_trips, union_services
from farebox.schemas import MONEY_TOTAL
from farebox.session import Workspace, prepare
from farebox.sources.tables import read_table

ZONE_ROWS_BOUND = 100_000

# Table, pickup time and pickup location of each service.
PICKUPS = {
    "yellow": ("yellow_trips", "tpep_pickup_datetime", "PULocationID"),
    "green": ("green_trips", "lpep_pickup_datetime", "PULocationID"),
    "fhv": ("fhv_trips", "pickup_datetime", "PUlocationID"),
    "hvfhv": ("hvfhv_trips", "pickup_datetime", "PULocationID"),
}


def growth_by_quarter(trips: DataFrame) -> DataFrame:
    """Revenue per service and quarter beside that of the same quarter a year before.

    Every quarter's total is listed twice, under its own year and as the
    previous revenue of the next, so the trips are aggregated once and the small
    result meets itself without a join.
    """
    quarters = trips.groupBy(
        "service_type", F.year("pickup_datetime").alias("year"), F.quarter("pickup_datetime").alias("quarter")
    ).agg(F.sum("total_amount").cast(MONEY_TOTAL).alias("revenue"), F.count(F.lit(1)).alias("trips"))
    no_money, no_trips = F.lit(None).cast(MONEY_TOTAL), F.lit(None).cast("long")
    listed = quarters.select("service_type", "quarter", F.inline(F.array(
        F.struct("year", "revenue", "trips", no_money.alias("previous_revenue")),
        F.struct((F.col("year") + 1).alias("year"), no_money.alias("revenue"), no_trips.alias("trips"),
                 F.col("revenue").alias("previous_revenue")),
    )))
    paired = listed.groupBy("service_type", "year", "quarter").agg(
        *[F.max(c).alias(c) for c in ("revenue", "trips", "previous_revenue")]
    ).where(F.col("trips").isNotNull())
    change = (F.col("revenue") - F.col("previous_revenue")).cast("double")
    before = F.when(F.col("previous_revenue") != 0, F.col("previous_revenue").cast("double"))
    return paired.withColumn("growth_pct", 100 * change / before)


def quarterly_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly revenue per service over deduplicated trips, and its growth."""
    prepare(spark)
    green, yellow = read_table(spark, tables_dir, "green_trips"), read_table(spark, tables_dir, "yellow_trips")
    return growth_by_quarter(dedup_trips(union_services(staged_green(green), staged_yellow(yellow)), measures_only=True))


def zone_service_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly pickups per zone and service, and the taxis' share of them."""
    prepare(spark)
    pickups = None
    for service, (table, time, location) in PICKUPS.items():
        part = read_table(spark, tables_dir, table).select(
            month_start_date(time).alias("month"), F.col(location).cast("long").alias("location_id"),
            F.lit(service).alias("service"),
        )
        pickups = part if pickups is None else pickups.unionByName(part)
    counts = pickups.groupBy("month", "location_id").agg(
        *[F.count_if(F.col("service") == s).alias(s) for s in PICKUPS]
    )
    zones = bounded_broadcast(
        read_table(spark, tables_dir, "taxi_zones").select(
            F.col("LocationID").alias("__id"), F.col("Borough").alias("borough"), F.col("Zone").alias("zone")
        ),
        ZONE_ROWS_BOUND,
    )
    taxis, cars = F.col("yellow") + F.col("green"), F.col("fhv") + F.col("hvfhv")
    return counts.join(zones, F.col("location_id") == F.col("__id"), "left").select(
        "month", "location_id", "borough", "zone", *PICKUPS, (taxis / (taxis + cars)).alias("taxi_share")
    )


def busiest_moments(trips: DataFrame) -> DataFrame:
    """Per service and day, how many trips were under way, the most at one moment,
    and the first such moment.

    A trip is under way from its pickup up to, but not including, its drop-off, on
    every day that it touches; trips that do not end after they begin are left out.

    Trips become changes in the number under way, added up per moment before
    anything is ordered.  So a window over a day has at most a row for each of its
    moments, and the one that carries trips over midnight a row for each day.
    """
    def change(day, time, begun: int, ended: int):
        return F.struct(
            day.alias("day"), F.timestamp_diff("MICROSECOND", day.cast("timestamp_ntz"), time).alias("since_midnight"),
            F.lit(begun).alias("begun"), F.lit(ended).alias("ended"),
        )

    begin, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    # A trip that ends at midnight sharp ends on the day before.
    last_day = (end - F.expr("INTERVAL '0.000001' SECOND")).cast("date")
    moments = trips.where(end > begin).select("service_type", F.inline(F.array(
        change(begin.cast("date"), begin, 1, 0), change(last_day, end, 0, 1),
    ))).groupBy("service_type", "day", "since_midnight").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))

    net = F.col("begun") - F.col("ended")
    within_day = Window.partitionBy("service_type", "day").orderBy("since_midnight")
    days = moments.withColumn("rise", F.sum(net).over(within_day)).groupBy("service_type", "day").agg(
        F.sum("begun").alias("begun"), F.sum(net).alias("net"),
        F.max(F.struct("rise", (-F.col("since_midnight")).alias("earliness"))).alias("top"),
    )
    by_day = Window.partitionBy("service_type").orderBy("day")
    carried = F.coalesce(F.sum("net").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.select("*", carried.alias("carried"), F.lead("day").over(by_day).alias("next_day"))

    # Days without a pickup or drop-off count if trips go on through them.
    left = F.col("carried") + F.col("net")
    until = F.when(left > 0, F.date_sub("next_day", 1)).otherwise(F.col("day"))
    listed = days.select("*", F.explode(F.sequence("day", until)).alias("on"))
    eventful, rises = F.col("on") == F.col("day"), F.col("top.rise") > 0
    midnight = F.col("on").cast("timestamp_ntz")
    return listed.select(
        "service_type", F.col("on").alias("day"),
        F.when(eventful, F.col("carried") + F.col("begun")).otherwise(left).alias("trips"),
        F.when(eventful, F.col("carried") + F.greatest("top.rise", F.lit(0))).otherwise(left).alias("peak_trips"),
        F.when(eventful & rises, F.timestamp_add("MICROSECOND", -F.col("top.earliness"), midnight))
        .otherwise(midnight).alias("peak_at"),
    )


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most taxis carrying passengers at one moment, per service and day.

    Of a trip's versions the clean trips keep the one with the earliest drop-off,
    so a minimum per trip key replaces their deduplication here.
    """
    prepare(spark)
    green, yellow = read_table(spark, tables_dir, "green_trips"), read_table(spark, tables_dir, "yellow_trips")
    trips = union_services(staged_green(green), staged_yellow(yellow))
    return busiest_moments(trips.groupBy(*TRIP_KEY).agg(F.min("dropoff_datetime").alias("dropoff_datetime")))


def fhv_route_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly for-hire trips per route with the median and 90th percentile of
    their travel times, written as a table.

    Percentiles are exact: Spark counts each distinct number of seconds, so a
    busy route costs its distinct travel times and not its trips.
    """
    prepare(spark)
    trips = staged_fhv(read_table(spark, tables_dir, "fhv_trips"))
    seconds = F.timestamp_diff("SECOND", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    routes = trips.groupBy(
        month_start_date("pickup_datetime").alias("month"), "pickup_location_id", "dropoff_location_id"
    ).agg(F.count(F.lit(1)).alias("trips"), F.percentile(seconds, F.array(F.lit(0.5), F.lit(0.9))).alias("seconds"))
    zones = read_table(spark, tables_dir, "taxi_zones")
    for end in ("pickup", "dropoff"):
        names = zones.select(F.col("LocationID").alias(f"__{end}"), F.col("Zone").alias(f"{end}_zone"))
        routes = routes.join(
            bounded_broadcast(names, ZONE_ROWS_BOUND), F.col(f"{end}_location_id") == F.col(f"__{end}"), "left"
        )
    return Workspace(spark, "fhv_route_mart").save(routes.select(
        "month", "pickup_location_id", "dropoff_location_id", "pickup_zone", "dropoff_zone", "trips",
        F.col("seconds")[0].alias("median_seconds"), F.col("seconds")[1].alias("p90_seconds"),
    ), "routes")
