"""Hourly revenue with bounded lateness: hours close, and nothing is lost.

A monthly file may still change hours up to ``lateness`` before its month.
Earlier pickups are late: they never reopen an hour of the revenue table but add
up in a table of their own.  Both tables are partitioned by pickup month, and a
batch reads and rewrites only the months it brings rows for, so closed months
are never touched again.  The limit comes from each row's own file: a stray
pickup in a far future makes no other row late.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import month_start_date, time_bucket, window_filter
from farebox.session import Workspace
from farebox.sinks.writers import path_exists, refresh_partitions
from farebox.streaming.revenue import EXACT
from farebox.streaming.sources import BatchFolders, run_until_caught_up

KEYS = ["hour", "zone", "month"]
TOTALS = "hour timestamp_ntz, zone long, month date, amount decimal(38,12), number_records long"


def is_late(pickup: str, source_file: str, lateness: str) -> Column:
    """Whether the pickup lies more than ``lateness`` before the month that ends
    the file's name; false for a name without a month."""
    month = F.regexp_extract(source_file, r"(\d{4}-\d{2})$", 1)
    start = F.when(month != "", F.concat(month, F.lit("-01")).cast("timestamp_ntz"))
    return F.coalesce(F.col(pickup) < start - F.expr(f"INTERVAL {lateness}"), F.lit(False))


def add_up(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*KEYS).agg(
        F.sum("amount").cast(EXACT).alias("amount"), F.sum("number_records").alias("number_records")
    )


def maintain_bounded_hourly_revenue(
    ws: Workspace, trips_stream: DataFrame, pickup: str, table: str, late_table: str, checkpoint: str,
    lateness: str = "3 days", since: str = "2020-01-01",
) -> None:
    """Add each batch's trips to the hours of ``table``, late ones to ``late_table``.

    A batch that is repeated after a crash finds its staged months and swaps
    them in again instead of adding its trips twice.
    """
    trips = trips_stream.where(window_filter(pickup, since)).select(
        time_bucket(pickup, "hour").alias("hour"), F.col("PULocationID").alias("zone"),
        month_start_date(pickup).alias("month"), F.col("total_amount").cast(EXACT).alias("amount"),
        F.lit(1).cast("long").alias("number_records"), is_late(pickup, "source_file", lateness).alias("late"),
    )

    folders = BatchFolders(ws, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        folders.begin(batch_id)
        for name, rows in ((table, batch.where("NOT late")), (late_table, batch.where("late"))):
            new = ws.save(add_up(rows), folders.name(f"{name}__batch"))
            months = [r[0] for r in new.select("month").distinct().collect()]
            if months:
                refresh_partitions(
                    ws.spark, ws.path(name), ws.path(folders.name(f"{name}__staging")), new.schema, "month", months,
                    lambda stored, new=new: add_up(stored.unionByName(new)),
                )

    run_until_caught_up(trips.writeStream.foreachBatch(apply), checkpoint)


def revenue_with_late_rows(ws: Workspace, table: str, late_table: str) -> DataFrame:
    """Both tables together, one row per hour, zone and ``late``; a table that no
    row has reached yet counts as empty."""
    parts = []
    for name, late in ((table, False), (late_table, True)):
        stored = path_exists(ws.spark, ws.path(name))
        rows = ws.spark.read.schema(TOTALS).parquet(ws.path(name)) if stored else ws.spark.createDataFrame([], TOTALS)
        parts.append(rows.select(
            "hour", "zone", F.lit(late).alias("late"), F.col("amount").cast("double").alias("amount"), "number_records"
        ))
    return reduce(DataFrame.unionByName, parts)
