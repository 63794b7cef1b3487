"""The warehouse: unioned and deduplicated trips, zone and vendor dimensions,
trip facts (full and incremental), the monthly zone revenue mart, and the
declared tests of the star schema.

The read path is one Catalyst plan: two staged scans, a union, one shuffle to
deduplicate trips (partially limited per key before the shuffle), two
broadcast lookups of the 265-row zone dimension, and a partially aggregated
group-by for the mart.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.functions.columns import (
    decode, minute_boundaries, month_bounds, month_start_date, surrogate_key, window_filter,
)
from farebox.operators.dedup import keep_first, tie_breakers
from farebox.operators.lookups import bounded_broadcast, lookup_roles
from farebox.operators.merges import after_high_water, append_new_columns, upsert
from farebox.operators.quality import CheckSuite, union_reports
from farebox.plans.staging import CHARGES, staged_green, staged_yellow
from farebox.schemas import (
    MONEY, MONEY_TOTAL, TRIP_FACTS_CONTRACT, VENDOR_NAMES, WAREHOUSE_PAYMENT_NAMES,
)
from farebox.session import Workspace, prepare
from farebox.sinks.writers import grouped_rows, path_exists, refresh_partitions, rewrite_partitions
from farebox.sources.tables import read_table

TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]
ZONE_DIM_MAX_ROWS = 100_000


# ---------------------------------------------------------------- transforms
def union_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged green and yellow trips in one shape; yellow gets trip type 1 and
    a zero e-hail fee.  Repeats kept."""
    g = green.withColumn("service_type", F.lit("Green"))
    y = yellow.withColumns(
        {
            "trip_type": F.lit(1).cast("int"),
            "ehail_fee": F.lit(0).cast(MONEY),
            "service_type": F.lit("Yellow"),
        }
    )
    return g.unionByName(y.select(*g.columns))


TRIP_ORDER = ["dropoff_datetime", "total_amount", "tip_amount"]


def code_payments(trips: DataFrame) -> DataFrame:
    """A NULL payment code becomes 0."""
    return trips.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))


def describe_payments(trips: DataFrame) -> DataFrame:
    """A NULL payment code becomes 0; every code gets its description."""
    return code_payments(trips).withColumn(
        "payment_type_description", decode("payment_type", WAREHOUSE_PAYMENT_NAMES, "Unknown")
    )


# Columns the revenue mart adds up or averages.  Among versions that tie on
# these (and on the ordering columns), the choice cannot change the mart.
MART_MEASURES = [
    "fare_amount", "extra", "mta_tax", "tolls_amount", "ehail_fee", "improvement_surcharge",
    "passenger_count", "trip_distance",
]


def trip_version_order(df: DataFrame, measures_only: bool = False) -> list:
    """Which version of a trip wins: earliest drop-off (NULL last), then the
    lowest total, then the lowest tip, then the lowest of each mart measure;
    the remaining columns break any further tie the same way on every run.

    Versions that tie up to the measures give the mart the same values, so
    ``measures_only`` (the order's prefix) picks mart-equivalent rows without
    reading the other columns.
    """
    used = TRIP_ORDER + MART_MEASURES
    order = [F.col(c).asc_nulls_last() for c in used]
    if measures_only:
        return order
    return order + tie_breakers(df, TRIP_KEY + used)


def dedup_trips(unioned: DataFrame, measures_only: bool = False, by_month: bool = False) -> DataFrame:
    """Trip id, payment description, and one row per trip key (vendor, pickup
    second, pickup location, service), chosen by ``trip_version_order``.

    Reports that read only the mart measures pass ``measures_only``: the
    other columns then no longer feed the ordering, and Catalyst drops them
    before the shuffle instead of moving whole rows.

    ``by_month`` brings the rows of a pickup month together, for a table that is
    partitioned by it, while they are still without id and looked-up names.
    """
    coded = code_payments(unioned)
    kept = keep_first(coded, TRIP_KEY, trip_version_order(coded, measures_only))
    if by_month:
        kept = kept.withColumn("__month", month_start_date("pickup_datetime")).hint("rebalance", "__month").drop("__month")
    # Texts that follow from other columns come last, so that no sort or shuffle holds them.
    return describe_payments(kept).select(surrogate_key(TRIP_KEY).alias("trip_id"), "*")


def zone_dimension_of(zones: DataFrame) -> DataFrame:
    """Zone lookup with the warehouse's names; borough zones relabelled green."""
    return zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def facts_of(clean: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Trip facts: zone and borough at both ends, duration in minute boundaries."""
    joined = lookup_roles(
        clean,
        zone_dim,
        "location_id",
        {
            "pickup": ("pickup_location_id", {"borough": "pickup_borough", "zone": "pickup_zone"}),
            "dropoff": ("dropoff_location_id", {"borough": "dropoff_borough", "zone": "dropoff_zone"}),
        },
        max_rows=ZONE_DIM_MAX_ROWS,
    )
    joined = joined.withColumn(
        "trip_duration_minutes", minute_boundaries("pickup_datetime", "dropoff_datetime")
    )
    return joined.select(*TRIP_FACTS_CONTRACT.fieldNames())


def vendor_dimension_of(facts: DataFrame) -> DataFrame:
    """One row per vendor seen in the facts, with its company name."""
    vendors = facts.select("vendor_id").where(F.col("vendor_id").isNotNull()).distinct()
    return vendors.withColumn("vendor_name", decode("vendor_id", VENDOR_NAMES))


def zone_revenue_by_month(facts: DataFrame) -> DataFrame:
    """The revenue mart: per pickup zone name, month and service.

    Ids sharing a zone name merge; a trip without a zone counts under
    'Unknown Zone'.  Money is summed in decimal; averages skip NULLs.
    """
    money_cols = CHARGES[:5] + ["ehail_fee"] + CHARGES[5:]
    out_names = {"fare_amount": "fare"}
    aggs = [
        F.sum(c).cast(MONEY_TOTAL).alias(f"revenue_monthly_{out_names.get(c, c)}") for c in money_cols
    ]
    aggs += [
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.try_divide(F.sum("passenger_count").cast("double"), F.count("passenger_count")).alias(
            "avg_monthly_passenger_count"
        ),
        F.try_divide(F.sum("trip_distance").cast("double"), F.count("trip_distance")).alias(
            "avg_monthly_trip_distance"
        ),
    ]
    return facts.groupBy(
        F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone"),
        month_start_date("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(*aggs)


def fact_row_tests(facts: DataFrame) -> CheckSuite:
    """The declared tests of the facts that look at one row at a time."""
    return (
        CheckSuite("trip_facts", facts)
        .not_null("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")
        .accepted_values("service_type", ["Green", "Yellow"])
        .accepted_values("payment_type", [1, 2, 3, 4, 5, 6])
    )


def warehouse_tests(zone_dim: DataFrame, vendor_dim: DataFrame, fact_tests: CheckSuite) -> DataFrame:
    """The star schema's declared tests, one result row per test; ``fact_tests``
    are those of single fact rows."""
    zones = CheckSuite("zone_dimension", zone_dim).unique("location_id").not_null("location_id")
    vendors = CheckSuite("vendor_dimension", vendor_dim).unique("vendor_id").not_null("vendor_id")
    fact_suite = (
        fact_tests
        .unique("trip_id")
        .relationships("pickup_location_id", zone_dim, "location_id")
        .relationships("dropoff_location_id", zone_dim, "location_id")
    )
    return union_reports([zones.report(), vendors.report(), fact_suite.report()])


def fact_violation_rows(facts: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Fact rows breaking a row-level test, one row per (fact row, broken test)."""
    ids = bounded_broadcast(
        zone_dim.select(F.col("location_id").alias("__zone_id")).distinct(), ZONE_DIM_MAX_ROWS
    )
    flagged = (
        facts.select(*TRIP_KEY, "dropoff_location_id", "payment_type")
        .join(ids.withColumnRenamed("__zone_id", "__pu"), F.col("pickup_location_id") == F.col("__pu"), "left")
        .join(ids.withColumnRenamed("__zone_id", "__do"), F.col("dropoff_location_id") == F.col("__do"), "left")
    )
    violations = F.array(
        F.when(
            F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(1, 2, 3, 4, 5, 6),
            F.lit("payment_type_accepted"),
        ),
        F.when(
            F.col("pickup_location_id").isNotNull() & F.col("__pu").isNull(),
            F.lit("pickup_location_relationship"),
        ),
        F.when(
            F.col("dropoff_location_id").isNotNull() & F.col("__do").isNull(),
            F.lit("dropoff_location_relationship"),
        ),
    )
    return (
        flagged.select(
            "vendor_id", "pickup_datetime", "pickup_location_id", "service_type",
            "dropoff_location_id", "payment_type",
            F.explode(F.array_compact(violations)).alias("violation"),
        )
    )


def mart_tests(mart: DataFrame) -> DataFrame:
    return (
        CheckSuite("monthly_zone_revenue", mart)
        .unique_combination(["pickup_zone", "revenue_month", "service_type"])
        .not_null("pickup_zone", "revenue_month", "service_type",
                  "revenue_monthly_total_amount", "total_monthly_trips")
        .accepted_values("service_type", ["Green", "Yellow"])
        .report()
    )


def contract_comparison(df: DataFrame, contract=TRIP_FACTS_CONTRACT) -> list[tuple]:
    """(column, declared type, actual type or None, ok) per declared column,
    plus rows for columns the contract does not declare."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for f in contract.fields:
        got = actual.get(f.name)
        rows.append((f.name, f.dataType.simpleString(), got, got == f.dataType.simpleString()))
    declared = set(contract.fieldNames())
    rows += [(n, None, t, False) for n, t in actual.items() if n not in declared]
    return rows


def require_contract(facts: DataFrame, new_columns: bool = False) -> None:
    """Refuse facts whose columns, types or column order differ from the contract;
    ``new_columns`` lets further columns follow the declared ones."""
    bad = [r for r in contract_comparison(facts) if not r[3] and not (new_columns and r[1] is None)]
    declared = TRIP_FACTS_CONTRACT.fieldNames()
    if bad or facts.columns[:len(declared)] != declared:
        raise ValueError(f"trip facts do not match their contract: {bad}")


def write_facts_checked(ws: Workspace, facts: DataFrame, name: str = "trip_facts") -> DataFrame:
    """Write the facts only if their columns and types equal the contract, in order."""
    require_contract(facts)
    return ws.save(facts, name)


def add_newer_facts(
    ws: Workspace, name: str, run: str, trips: DataFrame, facts_from: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Upsert the facts of trips picked up after the table's latest pickup, on trip_id.

    The table is partitioned by pickup month.  The latest stored pickup filters
    ``trips`` before ``facts_from`` turns them into facts (a trip's versions share
    their pickup second, so none is split off), and only the months of those
    trips are read and rewritten.  Columns that the facts gained are appended to
    the table; rows stored earlier read NULL there.  The first load stores the facts
    as they come, so ``facts_from`` should bring a month's trips together.

    ``run`` names one load.  A load that failed half-way is repeated under its
    name and finishes what it began; every later load needs a name of its own.
    """
    spark, path = ws.spark, ws.path(name)
    staging = ws.path(f"{name}__run_{run}")
    month = month_start_date("pickup_datetime").alias("pickup_month")
    if path_exists(spark, f"{staging}/_SUCCESS"):
        known, months, facts = spark.read.parquet(staging).drop("pickup_month"), [], None
    else:
        latest = None
        if path_exists(spark, path):
            latest = ws.load(name, StructType().add("pickup_month", "date")).agg(F.max("pickup_month")).first()[0]
        # Every load rewrites the month that is then the latest, so that month has
        # the latest pickup and all columns.
        newest = None if latest is None else spark.read.parquet(f"{path}/pickup_month={latest}")
        trips = after_high_water(trips, newest, "pickup_datetime")
        # One value per calendar month that the newer trips reach.
        months = [r[0] for r in trips.select(month).distinct().collect()]
        facts = facts_from(trips)
        require_contract(facts, new_columns=True)
        known = facts if newest is None else append_new_columns(newest, facts)
        facts = facts.select("*", month)
    schema = StructType([*known.schema.fields]).add("pickup_month", "date")

    def rebuilt(old: DataFrame) -> DataFrame:
        return facts if newest is None else upsert(old, facts, ["trip_id"]).hint("rebalance", "pickup_month")

    if months or facts is None:
        with grouped_rows(spark):
            refresh_partitions(spark, path, staging, schema, "pickup_month", months, rebuilt, files_per_partition=None)
    table = ws.load(name, schema) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return table.drop("pickup_month")


# ---------------------------------------------------------------- jobs
def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_zones")


def _unioned(spark: SparkSession, tables_dir: str, file_filter=None) -> DataFrame:
    green = read_table(spark, tables_dir, "green_trips")
    yellow = read_table(spark, tables_dir, "yellow_trips")
    if file_filter is not None:
        green, yellow = green.where(file_filter), yellow.where(file_filter)
    return union_services(staged_green(green), staged_yellow(yellow))


def trips_unioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return _unioned(spark, tables_dir)


def trips_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return dedup_trips(_unioned(spark, tables_dir))


def zone_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return zone_dimension_of(_zones(spark, tables_dir))


def trip_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return facts_of(dedup_trips(_unioned(spark, tables_dir)), zone_dimension_of(_zones(spark, tables_dir)))


def vendor_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendors of all trips.  The vendor is part of a trip's key, so the facts
    have the same ones as the trips before deduplication."""
    prepare(spark)
    return vendor_dimension_of(_unioned(spark, tables_dir))


def _picked_up(trips: DataFrame, service: str, start: str, end: str) -> DataFrame:
    """One service's trips of a date range.  Service and pickup time are part of a
    trip's key, so this may come before the deduplication and reach the scan."""
    return trips.where((F.col("service_type") == service) & window_filter("pickup_datetime", start, end))


def monthly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship mart over the whole warehouse read path, as one plan: the mart
    of ``trip_facts`` without building the columns it does not read.  Ties
    between trip versions are broken on the measured columns only and only
    the pickup zone is looked up, so the deduplication shuffles just the
    columns the mart needs."""
    prepare(spark)
    return _zone_revenue_of(spark, tables_dir, _unioned(spark, tables_dir))


def _zone_revenue_of(spark: SparkSession, tables_dir: str, trips: DataFrame) -> DataFrame:
    with_zone = lookup_roles(
        dedup_trips(trips, measures_only=True),
        zone_dimension_of(_zones(spark, tables_dir)),
        "location_id",
        {"pickup": ("pickup_location_id", {"zone": "pickup_zone"})},
        max_rows=ZONE_DIM_MAX_ROWS,
    )
    return zone_revenue_by_month(with_zone)


def best_zone(spark: SparkSession, tables_dir: str, service: str = "Green", year: int = 2020) -> DataFrame:
    """The pickup zone whose best single month had the largest total revenue."""
    prepare(spark)
    trips = _picked_up(_unioned(spark, tables_dir), service, f"{year}-01-01 00:00:00", f"{year + 1}-01-01 00:00:00")
    best = _zone_revenue_of(spark, tables_dir, trips).groupBy("pickup_zone").agg(
        F.max("revenue_monthly_total_amount").alias("highest_total_revenue")
    )
    return best.orderBy(F.col("highest_total_revenue").desc_nulls_last(), F.col("pickup_zone").asc()).limit(1)


def monthly_trip_total(spark: SparkSession, tables_dir: str, service: str = "Green", month: str = "2019-10") -> DataFrame:
    prepare(spark)
    trips = _picked_up(_unioned(spark, tables_dir), service, *month_bounds(month))
    return _zone_revenue_of(spark, tables_dir, trips).agg(
        F.sum("total_monthly_trips").cast("bigint").alias("total_monthly_trips")
    )


def warehouse_test_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared tests over stored facts and dimensions.  The facts are written
    once; tests of single rows are counted by that write, and the others scan the
    stored copy instead of recomputing the deduplication."""
    prepare(spark)
    ws = Workspace(spark, "warehouse_test_report")
    zone_dim = ws.save(zone_dimension_of(_zones(spark, tables_dir)), "zone_dimension")
    fact_tests = fact_row_tests(facts_of(dedup_trips(_unioned(spark, tables_dir)), zone_dim))
    facts = fact_tests.save(ws, "trip_facts")
    vendor_dim = ws.save(vendor_dimension_of(facts), "vendor_dimension")
    return warehouse_tests(zone_dim, vendor_dim, fact_tests)


def fact_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    zone_dim = zone_dimension_of(_zones(spark, tables_dir))
    facts = facts_of(dedup_trips(_unioned(spark, tables_dir)), zone_dim)
    return fact_violation_rows(facts, zone_dim)


def mart_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = monthly_zone_revenue(spark, tables_dir)
    return mart_tests(Workspace(spark, "mart_checks").save(mart, "monthly_zone_revenue"))


def fact_contract_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the facts with their contract; write them only on an exact match."""
    facts = trip_facts(spark, tables_dir)
    rows = contract_comparison(facts)
    report = spark.createDataFrame(
        [r for r in rows if r[1] is not None],
        "column_name string, declared_type string, actual_type string, ok boolean",
    )
    if all(r[3] for r in rows) and facts.columns == TRIP_FACTS_CONTRACT.fieldNames():
        write_facts_checked(Workspace(spark, "fact_contract_gate"), facts)
    return report


def trip_facts_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run 1 stores facts from the 2019 files; run 2 adds newer trips from all files."""
    prepare(spark)
    ws = Workspace(spark, "trip_facts_incremental")
    zone_dim = zone_dimension_of(_zones(spark, tables_dir))
    in_2019 = F.substring(F.col("source_file"), -7, 4) == F.lit("2019")
    for run, files in [("first", in_2019), ("second", None)]:
        facts = add_newer_facts(
            ws, "trip_facts", run, _unioned(spark, tables_dir, files),
            lambda trips: facts_of(dedup_trips(trips, by_month=True), zone_dim),
        )
    return facts


def revenue_mart_build(
    spark: SparkSession, tables_dir: str, target_dir: str | None = None, run: str | None = None
) -> DataFrame:
    """Whole warehouse run: staging views, deduplicated trips table, dimensions,
    incremental fact table behind its contract gate, declared tests, and the
    mart table.  Failed tests are reported (in ``test_report``) without
    changing the mart.

    With a stable ``target_dir``, later runs read, deduplicate and add only trips
    newer than its facts; ``run`` names the run, as in ``add_newer_facts``, and the
    part of the ``trips_clean`` table that the run writes."""
    prepare(spark)
    run = run or uuid.uuid4().hex[:12]
    ws = Workspace.for_job(spark, "revenue_mart_build", target_dir)
    green = staged_green(read_table(spark, tables_dir, "green_trips"))
    yellow = staged_yellow(read_table(spark, tables_dir, "yellow_trips"))
    green.createOrReplaceTempView("stg_green_tripdata")
    yellow.createOrReplaceTempView("stg_yellow_tripdata")
    zone_dim = ws.save(zone_dimension_of(_zones(spark, tables_dir)), "zone_dimension")
    facts = add_newer_facts(
        ws, "trip_facts", run, union_services(green, yellow),
        lambda trips: facts_of(ws.save(dedup_trips(trips, by_month=True), f"trips_clean/run={run}"), zone_dim),
    )
    vendor_dim = ws.save(vendor_dimension_of(facts), "vendor_dimension")
    mart = ws.save(zone_revenue_by_month(facts), "monthly_zone_revenue")
    ws.save(union_reports([warehouse_tests(zone_dim, vendor_dim, fact_row_tests(facts)), mart_tests(mart)]), "test_report")
    return mart


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the raw inputs, the for-hire staging, the facts and the mart.

    The facts have one row per trip key, and the mart one per zone name, month
    and service, which follow from the key.  So both are counted by their
    distinct keys, without deduplicating or adding up any trip.
    """
    from farebox.plans.staging import stage_fhv

    prepare(spark)
    trips = _unioned(spark, tables_dir)
    zoned = lookup_roles(
        trips, zone_dimension_of(_zones(spark, tables_dir)), "location_id",
        {"pickup": ("pickup_location_id", {"zone": "pickup_zone"})}, max_rows=ZONE_DIM_MAX_ROWS,
    )
    parts = {
        "yellow_trips": read_table(spark, tables_dir, "yellow_trips"),
        "fhv_trips": read_table(spark, tables_dir, "fhv_trips"),
        "stg_fhv": stage_fhv(spark, tables_dir),
        "trip_facts": trips.select(*TRIP_KEY).distinct(),
        "monthly_zone_revenue": zoned.select(
            F.coalesce("pickup_zone", F.lit("Unknown Zone")), month_start_date("pickup_datetime"), "service_type"
        ).distinct(),
    }
    out = None
    for name, df in parts.items():
        counted = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = counted if out is None else out.unionByName(counted)
    return out


def refresh_fact_months(
    ws: Workspace, name: str, spark: SparkSession, tables_dir: str, new_files_filter, zone_dim: DataFrame
) -> DataFrame:
    """Recompute the pickup months that newly landed files touch, from every
    file, and swap those month partitions of the stored facts.

    All versions of a trip share its pickup second, hence its month, so a
    month recomputed from all files is exactly that month of a full rebuild;
    rows arriving late for an old month are kept, unlike with a high-water
    mark.  Only the touched months are scanned (a timestamp range per month,
    pushed to Parquet) and rewritten.
    """
    month = month_start_date("pickup_datetime")
    fresh = _unioned(spark, tables_dir, new_files_filter).select(month.alias("pickup_month")).distinct()
    # At most one value per calendar month the new files reach.
    months = [r[0] for r in fresh.collect()]
    # One half-open range per touched month on the stored pickup column, so
    # the filter reaches the Parquet scans of both services.
    inside = F.lit(False)
    for m in months:
        if m is None:
            inside = inside | F.col("pickup_datetime").isNull()
        else:
            start, end = month_bounds(m.strftime("%Y-%m"))
            inside = inside | window_filter("pickup_datetime", start, end)
    unioned = _unioned(spark, tables_dir).where(inside)
    facts = facts_of(dedup_trips(unioned), zone_dim).withColumn("pickup_month", month)
    rewrite_partitions(facts, ws.path(name), ws.path(f"{name}__staging"), "pickup_month", None)
    return ws.load(name, facts.schema).select(*TRIP_FACTS_CONTRACT.fieldNames())


def trip_facts_month_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run 1 stores facts of the 2019 files by pickup month; run 2 refreshes the
    months touched by all other files.  The result equals the full facts."""
    prepare(spark)
    ws = Workspace(spark, "trip_facts_month_refresh")
    zone_dim = ws.save(zone_dimension_of(_zones(spark, tables_dir)), "zone_dimension")
    first_run = F.substring(F.col("source_file"), -7, 4) == F.lit("2019")
    refresh_fact_months(ws, "trip_facts", spark, tables_dir, first_run, zone_dim)
    return refresh_fact_months(ws, "trip_facts", spark, tables_dir, ~first_run, zone_dim)
