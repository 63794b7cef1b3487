"""Expected fares, trips under way and restated revenue.  The trips are made up for these tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.plans import fares, warehouse
from farebox.plans.market_reports import busiest_moments
from farebox.plans.reconciliation import restated_revenue

T, D = dt.datetime, dt.date
TRIP = (
    "service_type string, rate_code_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "trip_distance decimal(18,3), fare_amount decimal(18,3)"
)


def trip(miles, minutes, fare, service="Green", rate_code=1):
    begin = T(2019, 5, 1)
    end = None if minutes is None else begin + dt.timedelta(minutes=minutes)
    money = [None if v is None else Decimal(str(v)) for v in (miles, fare)]
    return (service, rate_code, begin, end, *money)


def past_trips():
    """Fares of 2.5 + 2.5 a mile + 0.5 a minute; every fifth one is a refund, free or absurd."""
    rows = []
    for i in range(3000):
        miles, minutes = 0.5 + i % 17, 3 + i % 41
        right = 2.5 + 2.5 * miles + 0.5 * minutes
        wrong = [-right, 0, 99999][i % 3]
        rows.append(trip(miles, minutes, wrong if i % 5 == 0 else right))
        rows.append(trip(36000 + i, minutes, 3))
    return rows


def test_tariff_withstands_wrong_fares_and_missing_facts(spark):
    tariffs = fares.learn_tariffs(fares.typical_fares(spark.createDataFrame(past_trips(), TRIP)).collect())
    new = [trip(4, 20, 22.5), trip(4, 20, None, "Yellow", 99), trip(None, 20, 22.5), trip(50000, None, 1), trip(4, None, 1, "Yellow", None)]
    got = fares.expected_fares(spark.createDataFrame(new, TRIP), tariffs).collect()
    assert [r.predicted_fare for r in got[:2]] == pytest.approx([22.5, 22.5], abs=0.2)
    assert got[0].deviation == pytest.approx(0, abs=0.2) and got[1].deviation is None
    assert all(5 < r.predicted_fare < 60 for r in got)


def test_a_flat_fare_has_its_own_tariff(spark):
    flat = [trip(10 + i % 9, 20 + i % 30, 52, "Green", 2) for i in range(1500)]
    tariffs = fares.learn_tariffs(fares.typical_fares(spark.createDataFrame(past_trips() + flat, TRIP)).collect())
    got = fares.expected_fares(spark.createDataFrame([trip(12, 60, 52, rate_code=2)], TRIP), tariffs).first()
    assert got.predicted_fare == pytest.approx(52, abs=0.1)


def test_no_past_trips(spark):
    tariffs = fares.learn_tariffs([])
    assert fares.expected_fares(spark.createDataFrame([trip(4, 20, 7)], TRIP), tariffs).first().predicted_fare == 0


@pytest.mark.parametrize("tables", ["small_dir", "mid_dir", "odd_dir"])
def test_expected_fares_beat_the_median_fourfold(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    audited = fares.fare_audit(spark, tables_dir)
    facts = warehouse.trip_facts(spark, tables_dir)
    new = F.col("pickup_datetime") >= "2020-01-01"
    usual = facts.where(~new).agg(F.median("fare_amount")).first()[0]
    rows = audited.agg(
        F.count("*"), F.count_if(F.col("predicted_fare").isNull() | F.isnan("predicted_fare")),
        F.median(F.abs("deviation")), F.median(F.abs(F.col("fare_amount") - usual)),
    ).first()
    assert rows[0] == facts.where(new).count() and rows[1] == 0
    assert rows[2] <= rows[3] / 4


def test_trips_under_way(spark):
    rows = [
        ("Green", T(2020, 1, 1, 10), T(2020, 1, 1, 11)),
        ("Green", T(2020, 1, 1, 11), T(2020, 1, 2)),            # begins as the first ends; ends at midnight sharp
        ("Green", T(2020, 1, 1, 23), T(2020, 1, 4, 1)),         # goes on through two days without any other event
        ("Green", T(2020, 1, 4, 0, 30), T(2020, 1, 4, 2)),
        ("Green", T(2020, 1, 5), T(2020, 1, 5)),                # never under way
        ("Yellow", T(2088, 2, 1, 5), T(2088, 2, 1, 6)),
        ("Yellow", T(2020, 2, 1, 5), None),
    ]
    trips = spark.createDataFrame(rows, "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    assert sorted(map(tuple, busiest_moments(trips).collect())) == [
        ("Green", D(2020, 1, 1), 3, 2, T(2020, 1, 1, 23)),
        ("Green", D(2020, 1, 2), 1, 1, T(2020, 1, 2)),
        ("Green", D(2020, 1, 3), 1, 1, T(2020, 1, 3)),
        ("Green", D(2020, 1, 4), 2, 2, T(2020, 1, 4, 0, 30)),
        ("Yellow", D(2088, 2, 1), 1, 1, T(2088, 2, 1, 5)),
    ]


def test_later_files_restate_a_month(spark):
    def row(file, day, total, vendor=1):
        begin = T(2020, 1, day)
        return ("green", file, vendor, begin, begin, 1, 2, 5.0, 1.0, None if total is None else Decimal(total))

    rows = [
        row("a", 1, "10"), row("a", 1, "12"), row("a", 1, "12"), row("a", 2, None, None),
        row("b", 1, "9"), row("b", 3, "1"),
        row("c", 2, "4", None), row("c", 1, None),
    ]
    columns = (
        "service string, source_file string, vendor int, pickup timestamp_ntz, dropoff timestamp_ntz, pickup_location int, "
        "dropoff_location int, fare double, distance double, total decimal(18,3)"
    )
    got = restated_revenue(spark.createDataFrame(rows, columns)).orderBy("source_file").collect()
    assert [(r.source_file, r.trips, r.revenue, r.change) for r in got] == [("a", 2, 12, 12), ("b", 3, 10, -2), ("c", 3, 5, -5)]
