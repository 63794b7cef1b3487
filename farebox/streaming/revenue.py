"""Revenue reports kept current as trip files arrive.

Hourly revenue is a streaming aggregation without a watermark: every (hour,
zone) stays in the state store, so rows arriving years late still update
their hour.  Updated groups are upserted into a result table partitioned by
month (its size grows with hours x zones, not with trips), rewriting only the
months a batch touched.

Monthly zone revenue needs trips deduplicated across files, where the kept
version may arrive after the one it replaces.  The current version of every
trip lives in a table partitioned by pickup month; each batch rewrites the
months it touches (old versions plus new rows, best version per trip) and
recomputes those months of the mart from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import month_start_date, time_bucket, window_filter
from farebox.operators.dedup import keep_first
from farebox.operators.lookups import bounded_broadcast
from farebox.plans.warehouse import MART_MEASURES, TRIP_KEY, TRIP_ORDER, trip_version_order
from farebox.schemas import MONEY_TOTAL
from farebox.session import Workspace
from farebox.sinks.writers import refresh_partitions
from farebox.streaming.sources import BatchFolders, run_until_caught_up

EXACT = "decimal(38,12)"


# ---------------------------------------------------------------- hourly
def hourly_revenue_updates(trips: DataFrame, pickup: str, since: str = "2020-01-01") -> DataFrame:
    """Running amount and record count per (pickup hour, location id)."""
    return (
        trips.where(window_filter(pickup, since))
        .groupBy(time_bucket(pickup, "hour").alias("hour"), F.col("PULocationID").alias("zone"))
        .agg(F.sum(F.col("total_amount").cast(EXACT)).alias("amount_exact"), F.count(F.lit(1)).alias("number_records"))
    )


def maintain_hourly_revenue(
    ws: Workspace, trips_stream: DataFrame, pickup: str, table: str, checkpoint: str, since: str = "2020-01-01",
    state_partitions: int | None = None,
) -> None:
    """Upsert each batch's updated (hour, zone) totals into ``table``."""
    spark = ws.spark
    path = ws.path(table)

    folders = BatchFolders(ws, checkpoint)

    def upsert(updates: DataFrame, batch_id: int) -> None:
        folders.begin(batch_id)
        # The batch is written once and read back, so the stateful aggregation
        # behind it runs once however often the rows are used below.
        changed = ws.save(
            updates.select(
                "hour", "zone", F.col("amount_exact").cast("double").alias("amount"), "number_records",
                F.trunc(F.to_date("hour"), "month").alias("month"),
            ),
            folders.name(f"{table}__updates"), register=False,
        )
        # At most one value per calendar month the batch reaches.
        months = [r[0] for r in changed.select("month").distinct().collect()]

        def merge(old: DataFrame) -> DataFrame:
            kept = old.join(changed.select("hour", "zone"), ["hour", "zone"], "left_anti")
            return kept.select(*changed.columns).unionByName(changed)

        staging = ws.path(folders.name(f"{table}__staging"))
        refresh_partitions(spark, path, staging, changed.schema, "month", months, merge)

    writer = (
        hourly_revenue_updates(trips_stream, pickup, since)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
    )
    run_until_caught_up(writer, checkpoint, state_partitions)


# ---------------------------------------------------------------- monthly zone revenue
def _mart_of(versions: DataFrame, zone_dim: DataFrame) -> DataFrame:
    zones = bounded_broadcast(
        zone_dim.select(F.col("location_id").alias("__zone_id"), F.col("zone").alias("__zone")), 100_000
    )
    named = versions.join(zones, versions["pickup_location_id"] == zones["__zone_id"], "left")
    return named.groupBy(
        F.coalesce(F.col("__zone"), F.lit("Unknown Zone")).alias("pickup_zone"),
        F.col("revenue_month"),
        F.col("service_type"),
    ).agg(
        F.sum("total_amount").cast(MONEY_TOTAL).alias("revenue_monthly_total_amount"),
        F.count(F.lit(1)).alias("total_monthly_trips"),
    )


def maintain_zone_revenue(
    ws: Workspace, unioned_stream: DataFrame, zone_dim: DataFrame, checkpoint: str,
    versions_table: str = "trip_versions", mart_table: str = "zone_revenue", files_per_partition: int | None = None,
) -> None:
    """Keep the best version of every trip and the monthly zone revenue of
    the months each batch touches.  By default a month of trip versions is
    written by as many tasks as hold it (see ``rewrite_partitions``)."""
    spark = ws.spark
    versions_path, mart_path = ws.path(versions_table), ws.path(mart_table)

    # The stored versions keep only what the mart and the version order read:
    # versions that tie up to the mart measures give the mart the same values.
    kept_columns = list(dict.fromkeys(TRIP_KEY + TRIP_ORDER + MART_MEASURES))

    folders = BatchFolders(ws, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        folders.begin(batch_id)
        rows = batch.select(*kept_columns).withColumn("revenue_month", month_start_date("pickup_datetime"))
        order = trip_version_order(rows, measures_only=True)
        best = ws.save(keep_first(rows, TRIP_KEY, order), folders.name(f"{versions_table}__batch"))
        months = [r[0] for r in best.select("revenue_month").distinct().collect()]
        versions = refresh_partitions(
            spark, versions_path, ws.path(folders.name(f"{versions_table}__staging")), rows.schema, "revenue_month", months,
            lambda stored: keep_first(stored.unionByName(best.select(*stored.columns)), TRIP_KEY, order),
            files_per_partition,
        )
        mart = _mart_of(versions, zone_dim)
        refresh_partitions(
            spark, mart_path, ws.path(folders.name(f"{mart_table}__staging")), mart.schema, "revenue_month", months,
            lambda stored: mart,
        )

    run_until_caught_up(unioned_stream.writeStream.foreachBatch(apply), checkpoint)


def zone_revenue_table(ws: Workspace, mart_table: str = "zone_revenue") -> DataFrame:
    mart = ws.spark.read.parquet(ws.path(mart_table))
    return mart.select(
        "pickup_zone", F.col("revenue_month").cast("date"), "service_type",
        "revenue_monthly_total_amount", "total_monthly_trips",
    )
