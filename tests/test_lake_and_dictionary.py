"""The conformed lake of all trips, and the warehouse's tables that describe themselves."""

import datetime as dt

from farebox.plans.api_data import rest_trips_load
from farebox.plans.deliveries import csv_typed_read
from farebox.plans.dictionary import refill, warehouse_dictionary
from farebox.plans.lake import all_trips_lake
from farebox.plans.warehouse import monthly_zone_revenue, trip_facts, vendor_dimension, zone_dimension
from farebox.session import Workspace


def test_lake_holds_every_row_of_every_source(spark, small_dir):
    lake = all_trips_lake(spark, small_dir, files_per_source=3)
    rows = {r["source"]: r["count"] for r in lake.groupBy("source").count().collect()}
    tables = {s: spark.read.parquet(f"{small_dir}/{s}_trips.parquet") for s in ("yellow", "green", "fhv", "hvfhv")}
    tables |= {"csv": csv_typed_read(spark, small_dir), "api": rest_trips_load(spark, small_dir)}
    assert rows == {s: t.count() for s, t in tables.items()}
    assert len(lake.inputFiles()) == 3 * len(tables)
    yellow = tables["yellow"].selectExpr("cast(VendorID as string)", "tpep_pickup_datetime", "total_amount")
    assert lake.where("source = 'yellow'").select("operator", "pickup_datetime", "total_amount").exceptAll(yellow).count() == 0
    assert lake.where("source = 'api' and (operator is null or pickup_datetime is null or fare_amount is null)").count() == 0


def test_api_times_are_those_on_the_clock(spark):
    # Made-up page of one trip.
    from farebox.plans.api_data import rest_trips_of

    body = '[{"vendor_name": "A", "Trip_Pickup_DateTime": "2020-01-01T12:00:00-05:00"}]'
    page = spark.createDataFrame([(1, 1, 1, body)], "page_id long, run_id long, page_no int, body string")
    assert rest_trips_of(page, written_times=True).first()["trip_pickup_date_time"] == "2020-01-01T12:00:00-05:00"
    assert rest_trips_of(page).first()["trip_pickup_date_time"] == dt.datetime(2020, 1, 1, 17)


def test_dictionary(spark, small_dir):
    got = warehouse_dictionary(spark, small_dir).collect()
    described = {(r["table_name"], r["column_name"]): r["data_type"] for r in got}
    for job in (trip_facts, zone_dimension, vendor_dimension, monthly_zone_revenue):
        own = {c: kind for (table, c), kind in described.items() if table == job.__name__}
        assert own == dict(job(spark, small_dir).dtypes)
    assert len(described) == len(got)
    assert all(r["description"] for r in got if r["column_name"] not in ("airport_fee", "booking_channel"))


def test_refilling_keeps_descriptions(spark):
    folder = Workspace(spark, "refill").root
    rows = spark.createDataFrame([(1, "a")], "vendor_id int, vendor_name string")
    for n in (1, 0, 1):
        table = refill(rows.limit(n), "vendors", folder, {"vendor_id": "The vendor's number", "vendor_name": "Its \\ name"})
        assert spark.table(table).count() == n
        assert [r["comment"] for r in spark.sql(f"DESCRIBE TABLE {table}").collect()] == ["The vendor's number", "Its \\ name"]
