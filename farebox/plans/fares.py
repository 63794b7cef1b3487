"""What a trip should cost: a tariff learnt from past trips, to audit newer fares with."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import ntz
from farebox.plans.staging import staged_green, staged_yellow
from farebox.plans.warehouse import dedup_trips, union_services
from farebox.session import prepare
from farebox.sources.tables import read_table

# Distances and durations beyond these are taken for faults of the meter.
LONGEST_MILES, LONGEST_MINUTES = 100, 180
MINUTES_PER_CELL = 5
# Rate codes 1 to 6 are real ones; one with enough trips has a tariff of its own
# (airport trips at a flat fare, for example), all others share their service's.
RATE_CODES = range(1, 7)
LEAST_TRIPS_PER_TARIFF = 1000

TARIFF = (
    "service_type string, rate_code int, knows_miles boolean, knows_minutes boolean, "
    "base double, per_mile double, per_minute double"
)


def with_usable_facts(trips: DataFrame) -> DataFrame:
    """Adds ``miles``, ``minutes`` and ``rate_code``: the trip's own where they are
    plausible, otherwise NULL (rate code 0)."""
    miles = F.col("trip_distance")
    minutes = F.timestamp_diff("SECOND", F.col("pickup_datetime"), F.col("dropoff_datetime")) / 60
    return trips.select(
        "*",
        F.when((miles > 0) & (miles <= LONGEST_MILES), miles).alias("miles"),
        F.when((minutes > 0) & (minutes <= LONGEST_MINUTES), minutes).alias("minutes"),
        F.when(F.col("rate_code_id").isin(*RATE_CODES), F.col("rate_code_id")).otherwise(0).alias("rate_code"),
    )


def typical_fares(trips: DataFrame) -> DataFrame:
    """The median fare of trips alike in service, rate code, distance and duration.

    A cell's median withstands refunds, zero fares and typing errors among its
    trips.  The bounds on distance and duration also bound the number of cells, to
    some 50,000, however many trips there are.  The medians are exact: Spark counts
    each distinct fare, so a busy cell costs its distinct fares and not its trips.
    """
    cell = [F.floor("miles").alias("mile"), F.floor(F.col("minutes") / MINUTES_PER_CELL).alias("span")]
    known = with_usable_facts(trips).where("miles is not null and minutes is not null and fare_amount is not null")
    return known.groupBy("service_type", "rate_code", *cell).agg(
        F.percentile("fare_amount", F.lit(0.5)).alias("fare"), F.count("*").alias("trips"),
        F.avg("miles").cast("double").alias("miles"),
        F.avg(F.round("minutes", 3).cast("decimal(9,3)")).cast("double").alias("minutes"),
    )


def least_absolute_deviations(facts: np.ndarray, fares: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Coefficients with the smallest weighted sum of absolute errors, by repeatedly
    reweighted least squares.  Single wrong fares hardly move them."""
    pull = weights.astype(float)
    for _ in range(50):
        root = np.sqrt(pull)
        found = np.linalg.lstsq(facts * root[:, None], fares * root, rcond=None)[0]
        pull = weights / np.maximum(np.abs(fares - facts @ found), 0.01)
    return found


def learn_tariffs(cells: list) -> list[tuple]:
    """One ``TARIFF`` row per service, rate code and set of known facts, from the rows
    of ``typical_fares``.  A service without any cells uses those of the other; with no
    cells at all every fare is expected to be 0."""
    cells = sorted(cells, key=lambda c: (c.service_type, c.rate_code, c.mile, c.span))
    tariffs = []
    for service in ("Green", "Yellow"):
        of_service = [c for c in cells if c.service_type == service] or cells
        for rate_code in (0, *RATE_CODES):
            alike = [c for c in of_service if c.rate_code == rate_code]
            if rate_code == 0 or sum(c.trips for c in alike) < LEAST_TRIPS_PER_TARIFF:
                alike = of_service
            fares, weights = (np.array([float(c[name]) for c in alike]) for name in ("fare", "trips"))
            for knows_miles in (True, False):
                for knows_minutes in (True, False):
                    facts = np.array([(1.0, c.miles * knows_miles, c.minutes * knows_minutes) for c in alike])
                    found = least_absolute_deviations(facts, fares, weights) if alike else np.zeros(3)
                    tariffs.append((service, rate_code, knows_miles, knows_minutes, *map(float, found)))
    return tariffs


def expected_fares(trips: DataFrame, tariffs: list[tuple]) -> DataFrame:
    """Adds ``predicted_fare``, to the cent, and ``deviation`` of the trip's own fare from it."""
    listed = trips.sparkSession.createDataFrame(tariffs, TARIFF).withColumnsRenamed(
        {"service_type": "__service", "rate_code": "__rate_code"}
    )
    known = with_usable_facts(trips)
    # 56 tariffs: two services, seven rate codes, four sets of known facts.
    priced = known.join(
        F.broadcast(listed),
        (F.col("service_type") == F.col("__service")) & (F.col("rate_code") == F.col("__rate_code"))
        & (F.col("miles").isNotNull() == F.col("knows_miles")) & (F.col("minutes").isNotNull() == F.col("knows_minutes")),
    )
    nothing = F.lit(0.0)
    fare = F.round(
        F.col("base") + F.col("per_mile") * F.coalesce(F.col("miles").cast("double"), nothing)
        + F.col("per_minute") * F.coalesce("minutes", nothing), 2,
    )
    return priced.select(*trips.columns, fare.alias("predicted_fare")).withColumn(
        "deviation", F.col("fare_amount").cast("double") - F.col("predicted_fare")
    )


def fare_audit(spark: SparkSession, tables_dir: str, since: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Each trip picked up from ``since`` on with the fare that earlier trips suggest.

    The tariff knows a trip's distance, duration, service and rate code, and none of
    its charges.  The date is part of a trip's key, so it splits the trips before
    their deduplication and each scan reads its own side only.
    """
    prepare(spark)
    green, yellow = read_table(spark, tables_dir, "green_trips"), read_table(spark, tables_dir, "yellow_trips")
    trips = union_services(staged_green(green), staged_yellow(yellow))
    is_new = F.col("pickup_datetime") >= ntz(since)
    tariffs = learn_tariffs(typical_fares(dedup_trips(trips.where(~is_new))).collect())
    return expected_fares(dedup_trips(trips.where(is_new)), tariffs).select(
        "vendor_id", "pickup_datetime", "pickup_location_id", "service_type", "fare_amount", "predicted_fare", "deviation"
    )
