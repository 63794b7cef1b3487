"""One dataset of all trips, whatever source they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.operators.conform import conform
from farebox.plans.api_data import rest_trips_of
from farebox.session import Workspace, prepare
from farebox.sinks.writers import write_files
from farebox.sources.delivered_csv import read_records
from farebox.sources.tables import read_table

TRIP = StructType()
for _name, _kind in {
    "operator": "string", "pickup_datetime": "timestamp_ntz", "dropoff_datetime": "timestamp_ntz", "pickup_location_id": "long",
    "dropoff_location_id": "long", "passenger_count": "double", "trip_distance": "double", "fare_amount": "double",
    "tip_amount": "double", "total_amount": "double",
}.items():
    TRIP.add(_name, _kind)

# Names that sources use for the shared columns.
SHARED_NAMES = {
    "VendorID": "operator", "vendor_name": "operator", "dispatching_base_num": "operator",
    "tpep_pickup_datetime": "pickup_datetime", "tpep_dropoff_datetime": "dropoff_datetime",
    "lpep_pickup_datetime": "pickup_datetime", "lpep_dropoff_datetime": "dropoff_datetime",
    "trip_pickup_date_time": "pickup_datetime", "trip_dropoff_date_time": "dropoff_datetime",
    "PULocationID": "pickup_location_id", "DOLocationID": "dropoff_location_id",
    "PUlocationID": "pickup_location_id", "DOlocationID": "dropoff_location_id",
    "fare_amt": "fare_amount", "tip_amt": "tip_amount", "total_amt": "total_amount",
}


def all_trips_lake(
    spark: SparkSession, tables_dir: str, target_dir: str | None = None, files_per_source: int = 4
) -> DataFrame:
    """The trips of all sources in one schema, every source in a folder of its own
    with ``files_per_source`` files of even size.

    All times are clock times.  Those of the API come with an offset, which is
    dropped: the clock on the spot counts.  Columns that a source lacks are NULL.
    """
    prepare(spark)
    root = Workspace.for_job(spark, "all_trips_lake", target_dir).path("trips")
    api = rest_trips_of(read_table(spark, tables_dir, "rest_pages"), written_times=True)
    written = {c: F.substring(c, 1, 19).try_cast("timestamp_ntz") for c in ("trip_pickup_date_time", "trip_dropoff_date_time")}
    sources = {
        "yellow": read_table(spark, tables_dir, "yellow_trips"),
        "green": read_table(spark, tables_dir, "green_trips"),
        "fhv": read_table(spark, tables_dir, "fhv_trips"),
        "hvfhv": read_table(spark, tables_dir, "hvfhv_trips"),
        "csv": read_records(read_table(spark, tables_dir, "trip_csv_files").select("body"), "body"),
        "api": api.withColumns(written),
    }
    for source, trips in sources.items():
        names = {c: SHARED_NAMES[c] for c in trips.columns if c in SHARED_NAMES}
        write_files(conform(trips.withColumnsRenamed(names), TRIP, keep_extra=False), f"{root}/source={source}", files_per_source)
    stored = spark.read.schema(StructType(TRIP.fields).add("source", "string")).parquet(root)
    return stored.select("source", *TRIP.fieldNames())
