"""Delivered CSV files against Python's csv module and a file-by-file load."""

import csv
import datetime as dt
import io
import re
from collections import Counter
from decimal import Decimal, InvalidOperation

import pytest

from farebox.plans.deliveries import (
    TRIP_IDENTITY, csv_inferred_types, csv_rejects, csv_typed_read, csv_warehouse_load, delivered_trips_build, load_deliveries,
)
from farebox.session import Workspace
from farebox.sinks.catalog import table_name
from farebox.sources.delivered_csv import TRIP_COLUMNS, read_records, read_records_strictly


def plain_value(text, kind):
    if kind == "string":
        return text
    try:
        if kind == "timestamp_ntz":
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        number = Decimal(text)
        return float(number) if kind == "double" else int(number) if number == int(number) else None
    except (ValueError, InvalidOperation):
        return None


def plain_records(body):
    lines = [r for r in csv.reader(io.StringIO(body, newline="")) if r and any(f.strip() for f in r)]
    names = [n.strip().lower().removeprefix("tpep_").removeprefix("lpep_") for n in lines[0]]
    for fields in lines[1:]:
        texts = {n: f for n, f in zip(names, fields) if f}
        values = {c: plain_value(texts[c.lower()], kind) if c.lower() in texts else None for c, kind in TRIP_COLUMNS.items()}
        fits = len(fields) == len(names) and all(values[c] is not None for c in TRIP_COLUMNS if c.lower() in texts)
        yield values, fits, texts


@pytest.fixture(scope="module")
def deliveries(spark, small_dir):
    files = spark.read.parquet(f"{small_dir}/trip_csv_files.parquet").collect()
    return sorted(files, key=lambda f: (f["delivered_at"], f["file_id"]))


def test_typed_read(spark, small_dir, deliveries):
    want = Counter((f["file_id"], *v.values(), fits) for f in deliveries for v, fits, _ in plain_records(f["body"]))
    got = csv_typed_read(spark, small_dir).drop("file_name")
    assert got.columns == ["file_id", *TRIP_COLUMNS, "strict_ok"]
    assert Counter(tuple(r) for r in got.collect()) == want


def test_warehouse_load(spark, small_dir, deliveries):
    known, want = set(), Counter()
    for f in deliveries:
        service = f["file_name"].split("_")[0]
        rows = [({"service": service, **v}, texts) for v, _, texts in plain_records(f["body"])]
        ids = [tuple(v[c] for c in TRIP_IDENTITY) for v, _ in rows]
        want.update(
            (f["file_name"], service, *[v[c] for c in TRIP_COLUMNS], texts.get("airport_fee"), texts.get("booking_channel"))
            for (v, texts), i in zip(rows, ids) if i not in known
        )
        known.update(ids)
    got = csv_warehouse_load(spark, small_dir)
    assert Counter(tuple(r) for r in got.drop("unique_row_id").collect()) == want
    assert got.select("unique_row_id").distinct().count() == len(known)


def test_misfits(spark):
    # Made-up files: swapped and odd headers, quotes, surplus and missing fields.
    bodies = {
        1: 'Fare_Amount, VendorID\r\n\r\n"1.50",2\r\n"",1.0\r\n',
        2: 'VendorID,fare_amount\n1.5,3\n1,"1,204.50"\n1,2,3\n4\n,',
        3: "VendorID,store_and_fwd_flag\n", 4: "",
    }
    files = spark.createDataFrame(list(bodies.items()), "file_id long, body string")
    got = sorted((r["file_id"], str(r["VendorID"]), str(r["fare_amount"]), r["strict_ok"]) for r in read_records(files, "body").collect())
    assert got == sorted([
        (1, "2", "1.5", True), (1, "1", "None", True), (2, "None", "3.0", False), (2, "1", "None", False),
        (2, "1", "2.0", False), (2, "4", "None", False), (2, "None", "None", True),
    ])
    assert read_records_strictly(files.where("file_id <> 2"), "body").count() == 2
    with pytest.raises(Exception, match="does not fit"):
        read_records_strictly(files, "body").collect()


def test_odd_numbers(spark):
    # Made-up values, one a record: blanks, signs, exponents, and what no bigint or double holds.
    values = [" 7 ", "+5", "1e2", "1.0000000001", "9" * 20, "9" * 40, "1e400", ".5", ".", "-0.0", "\t3", "NaN", " "]
    body = "VendorID,fare_amount,store_and_fwd_flag\n" + "\n".join(f"{v},{v},{v}" for v in values)
    files = spark.createDataFrame([(1, body), (2, None)], "file_id long, body string")
    got = {r["store_and_fwd_flag"]: (r["VendorID"], str(r["fare_amount"]), r["strict_ok"]) for r in read_records(files, "body").collect()}
    assert got == {
        " 7 ": (7, "7.0", True), "+5": (5, "5.0", True), "1e2": (100, "100.0", True), "1.0000000001": (1, "1.0000000001", True),
        "9" * 20: (None, "1e+20", False), "9" * 40: (None, "1e+40", False), "1e400": (None, "inf", False), ".5": (None, "0.5", False),
        ".": (None, "None", False), "-0.0": (0, "-0.0", True), "\t3": (None, "None", False), "NaN": (None, "None", False),
        " ": (None, "None", False),
    }


def test_generated_code_is_small_enough_to_be_compiled(spark, small_dir):
    plan = csv_typed_read(spark, small_dir)._jdf.queryExecution().executedPlan()
    stages = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$").codegenStringSeq(plan)
    # The JVM only interprets methods of over 8,000 bytes.
    assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8000


def plain_faults(body):
    """line_no, fault, value and raw line of every fault, line by line."""
    lines = body.replace("\r\n", "\n").split("\n")
    header = next(i for i, line in enumerate(lines) if line.strip())
    width = len(next(csv.reader([lines[header]])))
    for number, line in enumerate(lines[header + 1 :], header + 2):
        if line.strip():
            (values, _, texts), = plain_records(lines[header] + "\n" + line)
            if len(next(csv.reader([line]))) != width:
                yield number, "field_count", None, line
            for c in TRIP_COLUMNS:
                if c.lower() in texts and values[c] is None:
                    yield number, c, texts[c.lower()], line


def test_rejects(spark, small_dir, deliveries):
    want = Counter((f["file_id"], f["file_name"], *fault) for f in deliveries for fault in plain_faults(f["body"]))
    got = csv_rejects(spark, small_dir)
    assert got.columns == ["file_id", "file_name", "line_no", "fault", "value", "raw_line"]
    assert Counter(tuple(r) for r in got.collect()) == want and want
    assert got.select("file_id", "line_no").distinct().count() == csv_typed_read(spark, small_dir).where("not strict_ok").count()


def narrowest_type(values):
    if not values:
        return None
    if all(re.fullmatch("-?[0-9]+", v) and abs(int(v)) < 2**63 for v in values):
        return "bigint"
    if all(re.fullmatch("-?[0-9]+([.][0-9]+)?", v) for v in values):
        return "double"
    return "timestamp_ntz" if all(plain_value(v, "timestamp_ntz") for v in values) else "string"


def test_inferred_types(spark, small_dir, deliveries):
    declared = {c.lower(): kind for c, kind in TRIP_COLUMNS.items()}
    want = set()
    for f in deliveries:
        header = next(line for line in f["body"].splitlines() if line.strip())
        texts = [t for _, _, t in plain_records(f["body"])]
        for name in next(csv.reader([header])):
            name = name.strip().lower().removeprefix("tpep_").removeprefix("lpep_")
            values = [t[name] for t in texts if name in t]
            want.add((f["file_id"], f["file_name"], name, len(values), narrowest_type(values), declared.get(name)))
    got = csv_inferred_types(spark, small_dir).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_monthly_revenue_of_latest_versions(spark, small_dir, deliveries):
    latest = {}
    for f in deliveries:
        for values, _, texts in plain_records(f["body"]):
            fits = all(values[c] is not None for c in TRIP_COLUMNS if c.lower() in texts)
            if fits and "lacks" not in texts:
                key = (f["file_name"].split("_")[0], *[values[c] for c in TRIP_IDENTITY[1:]])
                total = values["total_amount"]
                rank = (f["delivered_at"], f["file_id"], total is not None, total or 0)
                latest[key] = max(latest.get(key, rank), rank)
    got = delivered_trips_build(spark, small_dir).collect()
    short = sum(1 for f in deliveries for n, fault, _, line in plain_faults(f["body"]) if fault == "field_count")
    assert len(latest) - short <= sum(r["trips"] for r in got) <= len(latest)
    assert len({(r["service"], r["revenue_month"], r["pickup_location_id"]) for r in got}) == len(got)


def test_a_later_load_adds_only_its_own_rows_and_column(spark):
    # Made-up files; the second brings a column, and the first one's trip again.
    first = "VendorID,fare_amount\n1,5\n1,5\n2,7\n"
    second = "fare_amount,VendorID,Airport_Fee\n5,1,9\n8,3,\n6,3,1.25\n"
    schema = "file_id long, file_name string, delivered_at timestamp_ntz, body string"
    files = spark.createDataFrame([
        (1, "yellow_a.csv", dt.datetime(2020, 1, 1), first), (2, "yellow_b.csv", dt.datetime(2020, 2, 1), second),
    ], schema)
    folder = Workspace(spark, "lasting_load").root

    old = [("yellow_a.csv", 1, 5.0), ("yellow_a.csv", 1, 5.0), ("yellow_a.csv", 2, 7.0)]
    loaded = load_deliveries(files.where("file_id = 1"), folder)
    assert sorted(tuple(r) for r in loaded.select("filename", "VendorID", "fare_amount").collect()) == old
    assert "airport_fee" not in loaded.columns
    grown = sorted([(*r, None) for r in old] + [("yellow_b.csv", 3, 6.0, "1.25"), ("yellow_b.csv", 3, 8.0, None)], key=str)
    assert sorted(rows_of(load_deliveries(files.where("file_id = 2"), folder)), key=str) == grown
    # A session whose catalog has forgotten the table takes its files over.
    table = table_name("delivered_trips", folder)
    spark.sql(f"DROP TABLE {table}")
    spark.sql(f"DROP TABLE {table_name('delivered_trips_staging', folder)}")
    assert sorted(rows_of(load_deliveries(files, folder)), key=str) == grown
    comments = {r["col_name"]: r["comment"] for r in spark.sql(f"DESCRIBE TABLE {table}").collect()}
    assert comments["VendorID"] and "airport_fee" in comments


def rows_of(table):
    return [(r["filename"], r["VendorID"], r["fare_amount"], r["airport_fee"]) for r in table.collect()]


def test_a_merge_does_not_shuffle_stored_trips(spark):
    folder = Workspace(spark, "bucketed_load").root
    files = spark.createDataFrame([(1, "yellow_a.csv", dt.datetime(2020, 1, 1), "VendorID\n1\n")],
                                  "file_id long, file_name string, delivered_at timestamp_ntz, body string")
    stored = load_deliveries(files, folder).select("unique_row_id").distinct()
    fresh = spark.table(table_name("delivered_trips_staging", folder))
    plan = fresh.join(stored, "unique_row_id", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "hashpartitioning" not in plan
