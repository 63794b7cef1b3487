"""Stream jobs over landing folders that the test fills itself, with a
restart from the checkpoint in the middle."""

import datetime as dt
import os
from farebox.schemas import YELLOW_RAW
from farebox.session import Workspace
from farebox.streaming.revenue import maintain_hourly_revenue
from farebox.streaming.sources import file_stream

T = dt.datetime


def _trip(month, day, tip, vendor=1):
    # Made-up meter records for the test.
    pickup = T(2020, month, day, 8, 0, 0)
    return (vendor, pickup, pickup + dt.timedelta(minutes=10), 1.0, 2.0, 1.0, "N", 10, 20, 1,
            9.0, 0.5, 0.5, tip, 0.0, 0.3, 10.3 + tip, 2.5, f"yellow_tripdata_2020-{month:02d}")


def _land(spark, landing, rows):
    df = spark.createDataFrame(rows, YELLOW_RAW)
    df.coalesce(1).write.mode("append").partitionBy("source_file").parquet(landing)


def test_hourly_stream_counts_late_rows(spark):
    ws = Workspace(spark, "stream_hourly")
    landing, checkpoint = ws.path("landing"), ws.path("checkpoint")
    _land(spark, landing, [_trip(3, 1, 1.0)])
    maintain_hourly_revenue(ws, file_stream(spark, landing, YELLOW_RAW), "tpep_pickup_datetime", "h", checkpoint,
                            state_partitions=2)
    # A row for the same hour arriving in a later file.
    late = list(_trip(3, 1, 2.0))
    late[-1] = "yellow_tripdata_2020-04"
    _land(spark, landing, [tuple(late)])
    maintain_hourly_revenue(ws, file_stream(spark, landing, YELLOW_RAW), "tpep_pickup_datetime", "h", checkpoint,
                            state_partitions=2)
    rows = spark.read.parquet(ws.path("h")).collect()
    assert len(rows) == 1 and rows[0].number_records == 2 and abs(rows[0].amount - 23.6) < 1e-9


def test_late_rows_add_up_in_their_own_table(spark):
    from farebox.streaming.lateness import maintain_bounded_hourly_revenue, revenue_with_late_rows

    ws = Workspace(spark, "stream_lateness")
    landing = ws.path("landing")

    def trip(pickup, file_month, amount):
        # Made-up meter records for the test.
        row = list(_trip(3, 1, 0.0))
        row[1], row[16], row[-1] = pickup, amount, f"yellow_tripdata_2020-{file_month:02d}"
        return tuple(row)

    def result():
        maintain_bounded_hourly_revenue(ws, file_stream(spark, landing, YELLOW_RAW), "tpep_pickup_datetime", "r", "late",
                                        ws.path("checkpoint"))
        return {(r.hour, r.late): (r.amount, r.number_records) for r in revenue_with_late_rows(ws, "r", "late").collect()}

    edge, stray = T(2020, 3, 29), T(2088, 1, 1, 5)
    _land(spark, landing, [trip(edge, 3, 1.5), trip(edge, 3, None), trip(stray, 3, None), trip(T(2019, 12, 31), 3, 9.0)])
    assert result() == {(edge, False): (1.5, 2), (stray, False): (None, 1)}
    before = edge - dt.timedelta(seconds=1)
    _land(spark, landing, [trip(edge, 4, 2.0), trip(before, 4, 4.0), trip(before, 4, 4.0)])
    want = {(edge, False): (3.5, 3), (stray, False): (None, 1), (T(2020, 3, 28, 23), True): (8.0, 2)}
    assert result() == want
    assert result() == want


def test_two_checkpoints_may_feed_one_table(spark):
    from farebox.plans.staging import staged_green, staged_yellow
    from farebox.plans.warehouse import union_services, zone_dimension_of
    from farebox.schemas import GREEN_RAW
    from farebox.streaming.lateness import maintain_bounded_hourly_revenue, revenue_with_late_rows
    from farebox.streaming.revenue import maintain_zone_revenue, zone_revenue_table

    ws = Workspace(spark, "stream_checkpoints")
    zones = zone_dimension_of(spark.createDataFrame([], "LocationID int, Borough string, Zone string, service_zone string"))
    spark.createDataFrame([], GREEN_RAW).write.parquet(ws.path("green"))
    for day in (1, 2):
        _land(spark, ws.path(f"yellow_{day}"), [_trip(3, day, 1.0)])
        yellow = file_stream(spark, ws.path(f"yellow_{day}"), YELLOW_RAW)
        maintain_bounded_hourly_revenue(ws, yellow, "tpep_pickup_datetime", "r", "late", ws.path(f"hours_{day}"))
        unioned = union_services(staged_green(file_stream(spark, ws.path("green"), GREEN_RAW)), staged_yellow(yellow))
        maintain_zone_revenue(ws, unioned, zones, ws.path(f"zones_{day}"))
    assert [r.number_records for r in revenue_with_late_rows(ws, "r", "late").collect()] == [1, 1]
    assert [r.total_monthly_trips for r in zone_revenue_table(ws).collect()] == [2]


def test_a_run_deletes_what_it_staged_for_committed_batches(spark):
    from farebox.streaming.lateness import maintain_bounded_hourly_revenue

    ws = Workspace(spark, "stream_staging")
    for day in (1, 2, 3):
        _land(spark, ws.path("landing"), [_trip(day, day, 1.0)])
    maintain_bounded_hourly_revenue(ws, file_stream(spark, ws.path("landing"), YELLOW_RAW), "tpep_pickup_datetime", "r", "late",
                                    ws.path("checkpoint"))
    left = [name for name in os.listdir(ws.root.replace("file:", "")) if "__" in name]
    assert len(left) == 3 and all(name.endswith("_2") for name in left)


def test_zone_revenue_keeps_earliest_dropoff_across_batches(spark):
    from farebox.plans.staging import staged_green, staged_yellow
    from farebox.plans.warehouse import union_services, zone_dimension_of
    from farebox.schemas import GREEN_RAW
    from farebox.streaming.revenue import maintain_zone_revenue, zone_revenue_table

    ws = Workspace(spark, "stream_zone")
    zones = spark.createDataFrame([(10, "B", "Zone Ten", "Boro Zone")],
                                  "LocationID int, Borough string, Zone string, service_zone string")
    # Made-up versions of one trip: the later file carries the earlier drop-off.
    first = list(_trip(1, 5, 1.0))
    first[2] = T(2020, 1, 5, 8, 30)
    second = list(_trip(1, 5, 5.0))
    second[2], second[-1] = T(2020, 1, 5, 8, 20), "yellow_tripdata_2020-02"
    landing_y, landing_g = ws.path("y"), ws.path("g")
    spark.createDataFrame([], GREEN_RAW).write.mode("append").parquet(landing_g)
    for rows in ([tuple(first)], [tuple(second)]):
        _land(spark, landing_y, rows)
        unioned = union_services(
            staged_green(file_stream(spark, landing_g, GREEN_RAW)),
            staged_yellow(file_stream(spark, landing_y, YELLOW_RAW)),
        )
        maintain_zone_revenue(ws, unioned, zone_dimension_of(zones), ws.path("checkpoint"))
    rows = zone_revenue_table(ws).collect()
    assert len(rows) == 1
    assert rows[0].pickup_zone == "Zone Ten" and rows[0].total_monthly_trips == 1
    assert float(rows[0].revenue_monthly_total_amount) == 15.3


def test_refresh_empties_months_and_repeats_an_interrupted_swap(spark):
    from farebox.sinks.writers import refresh_partitions

    ws = Workspace(spark, "refresh_test")
    d = dt.date
    rows = spark.createDataFrame([(1, d(2020, 1, 1)), (2, d(2020, 2, 1)), (3, d(2020, 3, 1)), (4, None)], "x int, month date")
    ws.save(rows, "t", partition_by=["month"])

    def stored():
        return sorted(r.x for r in ws.load("t", rows.schema).collect())

    seen = []

    def rebuild(old):
        seen.extend(sorted(r.x for r in old.collect()))
        return old.where("x <> 2").selectExpr("x * 10 AS x", "month")

    touched = [d(2020, 1, 1), d(2020, 2, 1), None]
    refresh_partitions(spark, ws.path("t"), ws.path("staged"), rows.schema, "month", touched, rebuild)
    assert seen == [1, 2, 4] and stored() == [3, 10, 40]
    # As after a crash between deleting a month's old files and moving in the new ones.
    spark.createDataFrame([], "x int").write.mode("overwrite").parquet(ws.path("t") + "/month=2020-01-01")
    assert stored() == [3, 40]
    refresh_partitions(spark, ws.path("t"), ws.path("staged"), rows.schema, "month", touched, rebuild)
    assert seen == [1, 2, 4] and stored() == [3, 10, 40]
