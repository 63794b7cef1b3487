"""Loading trip files as delivered: typed CSV records, their faults and types, and
their merge into one lasting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from farebox.descriptions import DELIVERED_TRIPS
from farebox.functions.columns import fingerprint_of, money, month_start_date
from farebox.operators.dedup import keep_first
from farebox.operators.lookups import bounded_broadcast
from farebox.session import Workspace, prepare
from farebox.sinks.catalog import add_columns, described, ensure_table, table_name
from farebox.sinks.writers import truncate_insert
from farebox.sources.delivered_csv import TRIP_COLUMNS, infer_types, parse_records, read_records, with_header
from farebox.sources.tables import read_table

# What makes two delivered records the same trip.
TRIP_IDENTITY = [
    "service", "VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount", "trip_distance",
]
STAMPS = {"unique_row_id": "string", "filename": "string", "service": "string"}
ARRIVAL = {"delivered_at": "timestamp_ntz", "file_id": "bigint"}
MOST_ZONES = 100_000


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_csv_files")


def service_of(file_name: str):
    return F.regexp_extract(file_name, "^(yellow|green)", 1)


def csv_typed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered record with declared types, and whether a strict read
    would accept it."""
    prepare(spark)
    return read_records(_files(spark, tables_dir).select("file_id", "file_name", "body"), "body")


def csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The faults of all records that a strict read rejects, with their lines, as
    a table for whoever delivers the files."""
    prepare(spark)
    records = parse_records(_files(spark, tables_dir).select("file_id", "file_name", "body"), "body")
    faults = records.select("file_id", "file_name", "line_no", "raw_line", F.inline("faults"))
    return Workspace(spark, "csv_rejects").save(
        faults.select("file_id", "file_name", "line_no", "fault", "value", "raw_line"), "rejects"
    )


def csv_inferred_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type that each column's values have in each file, beside the declared one."""
    prepare(spark)
    found = infer_types(_files(spark, tables_dir).select("file_id", "file_name", "body"), "body")
    declared = F.create_map(*[F.lit(x) for c, kind in TRIP_COLUMNS.items() for x in (c.lower(), kind)])
    return found.withColumn("declared_type", F.try_element_at(declared, F.col("column_name")))


def undeclared_columns(files: DataFrame, body: str) -> list[str]:
    """Header names of the files beyond the declared ones, each once."""
    names = with_header(files.select(body), body).select(F.explode("__names").alias("name")).distinct()
    known = [c.lower() for c in (*TRIP_COLUMNS, *STAMPS, *ARRIVAL)]
    return sorted(r["name"] for r in names.where((F.col("name") != "") & ~F.col("name").isin(known)).collect())


def load_deliveries(files: DataFrame, folder: str) -> DataFrame:
    """Merge delivered files into the lasting trip table below ``folder``.

    ``files`` holds file_id, file_name, delivered_at and body.  The table is
    created with its column descriptions if absent, and gains a text column for
    every header name that is new to it.  The files' records refill a staging
    table; those of a trip that the stored table lacks are inserted, from the
    first file that has it.  So loading a file again adds nothing, and many
    files load in one job as if one by one.

    Both tables keep their rows by trip id in buckets: a merge shuffles only the
    new records, never what is stored.
    """
    spark = files.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    trips, staging = table_name("delivered_trips", folder), table_name("delivered_trips_staging", folder)
    columns = {**STAMPS, **TRIP_COLUMNS}
    ensure_table(spark, trips, f"{folder}/trips", described(columns, DELIVERED_TRIPS), "unique_row_id", buckets)
    ensure_table(spark, staging, f"{folder}/staging", described({**ARRIVAL, **columns}, DELIVERED_TRIPS), "unique_row_id", buckets)
    later = undeclared_columns(files, "body")
    text_columns = StructType([StructField(c, StringType()) for c in later])
    for table in (trips, staging):
        add_columns(spark, table, text_columns)

    records = parse_records(files.select("delivered_at", "file_id", "file_name", "body"), "body", later)
    records = records.withColumn("service", service_of("file_name")).withColumnRenamed("file_name", "filename")
    stamped = records.withColumn("unique_row_id", fingerprint_of(records, TRIP_IDENTITY, "|"))
    missing = [c for c in spark.table(staging).columns if c not in stamped.columns]
    stamped = stamped.withColumns({c: F.lit(None).cast("string") for c in missing})
    truncate_insert(stamped.repartition(buckets, "unique_row_id"), staging)

    fresh, stored = spark.table(staging), spark.table(trips)
    arrival = F.struct("delivered_at", "file_id")
    first = fresh.groupBy(F.col("unique_row_id").alias("__id")).agg(F.min(arrival).alias("__first"))
    first = first.join(stored.select(F.col("unique_row_id").alias("__id")).distinct(), "__id", "left_anti")
    inserted = fresh.join(first, (F.col("unique_row_id") == F.col("__id")) & (arrival == F.col("__first")), "left_semi")
    inserted.select(*stored.columns).write.insertInto(trips)
    return spark.table(trips)


def csv_warehouse_load(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """All delivered records in one table, each trip from the first file that
    brought it.  With a stable ``target_dir``, later runs add to its table."""
    prepare(spark)
    return load_deliveries(_files(spark, tables_dir), Workspace.for_job(spark, "csv_warehouse_load", target_dir).root)


def delivered_trips_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per pickup location from the latest version of every
    delivered trip.  Records that lack fields or hold values that do not fit are
    set aside in a quarantine table, with their lines."""
    prepare(spark)
    work = Workspace(spark, "delivered_trips_build")
    records = parse_records(_files(spark, tables_dir).select("delivered_at", "file_id", "file_name", "body"), "body")
    misfit = F.col("lacks_fields") | F.exists("faults", lambda f: f["fault"] != "field_count")
    needed = ["delivered_at", "file_id", "file_name", *TRIP_IDENTITY[1:], "total_amount", "line_no", "faults"]
    records = work.save(records.select(*needed, misfit.alias("misfit"), F.when(misfit, F.col("raw_line")).alias("raw_line")), "records")
    work.save(records.where("misfit").select("file_id", "file_name", "line_no", "raw_line", "faults"), "quarantine")

    trips = records.where("not misfit").withColumn("service", service_of("file_name")).select(
        *TRIP_IDENTITY, "delivered_at", "file_id", "total_amount"
    )
    latest = keep_first(trips, TRIP_IDENTITY, [F.desc("delivered_at"), F.desc("file_id"), F.desc_nulls_last("total_amount")])
    revenue = latest.groupBy(
        "service", month_start_date("pickup_datetime").alias("revenue_month"), F.col("PULocationID").alias("pickup_location_id")
    ).agg(F.count("*").alias("trips"), F.sum(money("total_amount")).cast("decimal(38,3)").alias("revenue"))
    zones = read_table(spark, tables_dir, "taxi_zones").select(F.col("LocationID").alias("__zone"), F.col("Zone").alias("pickup_zone"))
    named = revenue.join(bounded_broadcast(zones, MOST_ZONES), F.col("pickup_location_id") == F.col("__zone"), "left")
    return work.save(named.select("service", "revenue_month", "pickup_location_id", "pickup_zone", "trips", "revenue"), "revenue")
