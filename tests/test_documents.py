"""JSON documents on bodies made up for these tests: page shapes, the first
empty page, absent versus null keys."""

import json


from farebox.plans.api_data import average_price_by_brand, products_of, rest_trips_of


def _record(i, tip="absent"):
    r = {"vendor_name": f"V{i}", "Trip_Pickup_DateTime": "2020-10-21T12:00:00-05:00",
         "Trip_Dropoff_DateTime": "2020-10-21T12:30:00+00:00", "Passenger_Count": 1, "Trip_Distance": 1.5,
         "Payment_Type": "Credit", "Fare_Amt": 10.0, "Total_Amt": 12.0}
    if tip != "absent":
        r["Tip_Amt"] = tip
    return r


def test_pages_stop_at_first_empty_page(spark):
    bodies = [
        (1, 1, 1, json.dumps([_record(1)])),
        (2, 1, 2, json.dumps({"data": [], "results": [_record(2, None)]})),
        (3, 1, 3, json.dumps([])),
        (4, 1, 4, json.dumps([_record(4, 2.0)])),
        (5, 2, 1, json.dumps({"items": [_record(5, 1.0)]})),
    ]
    pages = spark.createDataFrame(bodies, "page_id bigint, run_id bigint, page_no int, body string")
    rows = rest_trips_of(pages).orderBy("run_id", "page_no").collect()
    assert [(r.run_id, r.page_no, r.vendor_name, r.tip_amt) for r in rows] == [
        (1, 1, "V1", None), (1, 2, "V2", None), (2, 1, "V5", 1.0)]
    assert rows[0].trip_pickup_date_time.hour == 17


def test_product_brand_absent_and_null(spark):
    body = json.dumps({"products": [
        {"id": 1, "price": 10.0}, {"id": 2, "brand": None, "price": 2.005}, {"id": 3, "brand": " X ", "price": None},
        {"id": 4, "brand": "X", "price": 1.0}, {"id": 5, "brand": "X", "price": 2.0},
    ]})
    feeds = spark.createDataFrame([(1, body)], "feed_id bigint, body string")
    products = products_of(feeds)
    brands = sorted((r.brand for r in products.collect()), key=repr)
    assert brands == sorted(["N/A", None, " X ", "X", "X"], key=repr)
    avg = {r.brand: r.avg_price for r in average_price_by_brand(products).collect()}
    assert str(avg["X"]) == "1.50" and avg[" X "] is None and str(avg["N/A"]) == "10.00"
