"""Accounting for delivered trip rows: what each file brought, what became of it,
and how it changed the revenue reported before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.columns import money, month_start_date
from farebox.operators.dedup import keep_first
from farebox.plans.warehouse import TRIP_KEY, TRIP_ORDER
from farebox.schemas import MONEY_TOTAL
from farebox.session import prepare
from farebox.sources.tables import read_table


def delivered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered rows of both services, with what decides which version of a
    trip the facts keep, and the file each row came in."""
    parts = []
    for service, table, prefix in (("Green", "green_trips", "lpep"), ("Yellow", "yellow_trips", "tpep")):
        parts.append(read_table(spark, tables_dir, table).select(
            F.lit(service).alias("service_type"), "source_file", F.col("VendorID").cast("int").alias("vendor_id"),
            F.col(f"{prefix}_pickup_datetime").alias("pickup_datetime"), F.col("PULocationID").cast("int").alias("pickup_location_id"),
            F.col(f"{prefix}_dropoff_datetime").alias("dropoff_datetime"),
            money("total_amount").alias("total_amount"), money("tip_amount").alias("tip_amount"),
        ))
    return parts[0].unionByName(parts[1])


def trip_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and file: rows delivered, dropped for want of a vendor,
    superseded by another version of their trip, and kept; with the money of the
    delivered and of the kept rows.

    Files are counted before and after the deduplication, so only the few
    columns that decide it are shuffled.
    """
    prepare(spark)
    rows = delivered_rows(spark, tables_dir)
    amount = F.sum("total_amount").cast("decimal(38,3)")
    delivered = rows.groupBy("service_type", "source_file").agg(
        F.count("*").alias("delivered"), F.count_if(F.col("vendor_id").isNull()).alias("without_vendor"), amount.alias("delivered_amount")
    )
    order = [F.asc_nulls_last(c) for c in (*TRIP_ORDER, "source_file")]
    kept = keep_first(rows.where("vendor_id is not null"), TRIP_KEY, order).groupBy(
        F.col("service_type").alias("__service"), F.col("source_file").alias("__file")
    ).agg(F.count("*").alias("__kept"), amount.alias("kept_amount"))
    n_kept = F.coalesce("__kept", F.lit(0))
    return delivered.join(
        kept, (F.col("service_type") == F.col("__service")) & F.col("source_file").eqNullSafe(F.col("__file")), "left"
    ).select(
        "service_type", "source_file", "delivered", "without_vendor",
        (F.col("delivered") - F.col("without_vendor") - n_kept).alias("superseded"), n_kept.alias("kept"),
        "delivered_amount", "kept_amount",
    )


# What the versions of a trip have in common; tips and totals get corrected.
SAME_TRIP = ["vendor", "pickup", "dropoff", "pickup_location", "dropoff_location", "fare", "distance"]


def restated_revenue(rows: DataFrame) -> DataFrame:
    """Revenue per service and pickup month as known after each file, and its change.

    Files load in the order of their names.  A trip counts with its total in the
    latest file that holds it: the highest there, 0 if it has none.  So a file
    changes a month by what its trips cost now, less what they cost before, and
    only these changes are added up over the files.
    """
    totals = rows.groupBy("service", *SAME_TRIP, "source_file").agg(
        F.coalesce(F.max("total"), F.lit(0)).alias("total")
    )
    before = F.lag("total").over(Window.partitionBy("service", *SAME_TRIP).orderBy("source_file"))
    changes = totals.select("service", month_start_date("pickup").alias("revenue_month"), "source_file", "total", before.alias("before"))
    files = changes.groupBy("service", "revenue_month", "source_file").agg(
        F.count_if(F.col("before").isNull()).alias("new_trips"),
        F.sum(F.col("total") - F.coalesce("before", F.lit(0))).cast(MONEY_TOTAL).alias("change"),
    )
    so_far = Window.partitionBy("service", "revenue_month").orderBy("source_file")
    return files.select(
        "service", "revenue_month", "source_file", F.sum("new_trips").over(so_far).alias("trips"),
        F.sum("change").over(so_far).cast(MONEY_TOTAL).alias("revenue"), "change",
    )


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late trips and corrections change each month's revenue, file by file."""
    prepare(spark)
    parts = []
    for service, prefix in (("green", "lpep"), ("yellow", "tpep")):
        delivered = [
            "VendorID", f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime", "PULocationID", "DOLocationID",
            "fare_amount", "trip_distance",
        ]
        parts.append(read_table(spark, tables_dir, f"{service}_trips").select(
            F.lit(service).alias("service"), "source_file", money("total_amount").alias("total"),
            *[F.col(c).alias(name) for c, name in zip(delivered, SAME_TRIP)],
        ))
    return restated_revenue(parts[0].unionByName(parts[1]))
