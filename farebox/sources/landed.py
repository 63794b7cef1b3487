"""Monthly files landed as rows of a service table, selected by run window.

A trip table holds one row per record with ``source_file`` naming the monthly
file (``<service>_tripdata_<yyyy-MM>``) it arrived in.  A window ingest reads
the requested files of each service with one pruned scan per service (an IN
filter on ``source_file`` pushed to Parquet), never one job per month.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import month_labels
from farebox.operators.conform import normalize_names, union_superset
from farebox.schemas import RAW_SCHEMAS
from farebox.sources.tables import read_table

log = logging.getLogger(__name__)

# Column order of an ingest of meter records (lower-cased names); columns a
# service lacks read NULL, and any further columns follow these.
INGEST_COLUMNS = [
    "taxi_type", "extracted_at", "source_file", "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime",
    "lpep_pickup_datetime", "lpep_dropoff_datetime", "passenger_count", "trip_distance", "ratecodeid",
    "store_and_fwd_flag", "pulocationid", "dolocationid", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "trip_type",
    "congestion_surcharge",
]

SERVICE_TABLES = {
    "yellow": "yellow_trips",
    "green": "green_trips",
    "fhv": "fhv_trips",
    "fhvhv": "hvfhv_trips",
}


def file_name(service: str, month: str) -> str:
    return f"{service}_tripdata_{month}"


@dataclass
class WindowIngest:
    """Result of a window ingest: the rows plus what was loaded and skipped."""

    rows: DataFrame
    loaded: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)


def ingest_window(
    spark: SparkSession,
    tables_dir: str,
    start: str | dt.date,
    end: str | dt.date,
    services: list[str] = ("yellow", "green"),
    extracted_at: str | None = None,
) -> WindowIngest:
    """Every service x month of the window, both end months included.

    Names are lower-cased, rows tagged with ``taxi_type`` and the run's
    ``extracted_at`` text, and services unioned by name (a column one service
    lacks reads NULL).  Months without a file are reported as skipped; the
    declared columns are there even if a service, or everything, is absent.
    """
    if extracted_at is None:
        extracted_at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    months = month_labels(start, end)
    parts: list[DataFrame] = []
    loaded: list[str] = []
    skipped: list[str] = []
    for service in services:
        wanted = [file_name(service, m) for m in months]
        if not wanted:
            continue
        raw = read_table(spark, tables_dir, SERVICE_TABLES[service])
        selected = raw.where(F.col("source_file").isin(wanted))
        # One small aggregate tells which requested files exist (at most one
        # row per requested month).
        present = {r[0] for r in selected.select("source_file").distinct().collect()}
        loaded += [f for f in wanted if f in present]
        skipped += [f for f in wanted if f not in present]
        if not present:
            continue
        tagged = normalize_names(selected).select(
            F.lit(service).alias("taxi_type"),
            F.lit(extracted_at).alias("extracted_at"),
            "*",
        )
        parts.append(tagged)
    for f in skipped:
        log.warning("no landed file %s; month skipped", f)
    # The meter services' declared columns are there whatever was loaded.
    for service in ("yellow", "green"):
        declared = normalize_names(spark.createDataFrame([], RAW_SCHEMAS[SERVICE_TABLES[service]]))
        parts.append(declared.select(F.lit(service).alias("taxi_type"), F.lit(extracted_at).alias("extracted_at"), "*"))
    rows = union_superset(parts)
    lead = [c for c in INGEST_COLUMNS if c in rows.columns]
    rows = rows.select(*lead, *[c for c in rows.columns if c not in lead])
    return WindowIngest(rows, loaded, skipped)


def landed_month_range(spark: SparkSession, tables_dir: str, services=("yellow", "green")) -> tuple[str, str]:
    """First and last month (``yyyy-MM``) with a landed file across services.

    One aggregate over the ``source_file`` column of each table (a pruned,
    dictionary-encoded column), returning one row.
    """
    parts = [
        read_table(spark, tables_dir, SERVICE_TABLES[s]).select("source_file") for s in services
    ]
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    row = files.agg(F.min(F.substring("source_file", -7, 7)).alias("lo"),
                    F.max(F.substring("source_file", -7, 7)).alias("hi")).first()
    return row["lo"], row["hi"]
