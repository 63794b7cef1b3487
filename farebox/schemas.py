"""Declared schemas of the raw trip tables, the lookups and the trip-fact contract."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType, TimestampType,
)

MONEY = DecimalType(18, 3)
MONEY_TOTAL = DecimalType(38, 3)
TS = TimestampNTZType()


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Raw street-hail (yellow) meter records as delivered, one row per record.
YELLOW_RAW = _struct(
    ("VendorID", LongType()),
    ("tpep_pickup_datetime", TS),
    ("tpep_dropoff_datetime", TS),
    ("passenger_count", DoubleType()),
    ("trip_distance", DoubleType()),
    ("RatecodeID", DoubleType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", LongType()),
    ("DOLocationID", LongType()),
    ("payment_type", LongType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("source_file", StringType()),
)

# Raw borough-hail (green) meter records; note the different column order.
GREEN_RAW = _struct(
    ("VendorID", LongType()),
    ("lpep_pickup_datetime", TS),
    ("lpep_dropoff_datetime", TS),
    ("store_and_fwd_flag", StringType()),
    ("RatecodeID", DoubleType()),
    ("PULocationID", LongType()),
    ("DOLocationID", LongType()),
    ("passenger_count", DoubleType()),
    ("trip_distance", DoubleType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("ehail_fee", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("payment_type", DoubleType()),
    ("trip_type", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("source_file", StringType()),
)

FHV_RAW = _struct(
    ("dispatching_base_num", StringType()),
    ("pickup_datetime", TS),
    ("dropOff_datetime", TS),
    ("PUlocationID", LongType()),
    ("DOlocationID", LongType()),
    ("SR_Flag", StringType()),
    ("Affiliated_base_number", StringType()),
    ("source_file", StringType()),
)

HVFHV_RAW = _struct(
    ("hvfhs_license_num", StringType()),
    ("dispatching_base_num", StringType()),
    ("pickup_datetime", TS),
    ("dropoff_datetime", TS),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("SR_Flag", StringType()),
    ("source_file", StringType()),
)

ZONES_RAW = _struct(
    ("LocationID", IntegerType()),
    ("Borough", StringType()),
    ("Zone", StringType()),
    ("service_zone", StringType()),
)

RAW_SCHEMAS = {
    "yellow_trips": YELLOW_RAW,
    "green_trips": GREEN_RAW,
    "fhv_trips": FHV_RAW,
    "hvfhv_trips": HVFHV_RAW,
    "taxi_zones": ZONES_RAW,
}

# Payment codes as the warehouse names them (code 0 and 5 are both Unknown).
WAREHOUSE_PAYMENT_NAMES = {
    0: "Unknown", 1: "Credit card", 2: "Cash", 3: "No charge",
    4: "Dispute", 5: "Unknown", 6: "Voided trip",
}

# Payment codes as the daily-report flow names them (code 0 is a flex fare).
REPORT_PAYMENT_NAMES = {
    0: "flex_fare", 1: "credit_card", 2: "cash", 3: "no_charge",
    4: "dispute", 5: "unknown", 6: "voided_trip",
}

# Company names of the meter vendors.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}

# The trip-fact contract: names and types, in order, that a fact write must match.
TRIP_FACTS_CONTRACT = _struct(
    ("trip_id", StringType()),
    ("vendor_id", IntegerType()),
    ("service_type", StringType()),
    ("rate_code_id", IntegerType()),
    ("pickup_location_id", IntegerType()),
    ("pickup_borough", StringType()),
    ("pickup_zone", StringType()),
    ("dropoff_location_id", IntegerType()),
    ("dropoff_borough", StringType()),
    ("dropoff_zone", StringType()),
    ("pickup_datetime", TS),
    ("dropoff_datetime", TS),
    ("store_and_fwd_flag", StringType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", MONEY),
    ("trip_type", IntegerType()),
    ("trip_duration_minutes", LongType()),
    ("fare_amount", MONEY),
    ("extra", MONEY),
    ("mta_tax", MONEY),
    ("tip_amount", MONEY),
    ("tolls_amount", MONEY),
    ("ehail_fee", MONEY),
    ("improvement_surcharge", MONEY),
    ("total_amount", MONEY),
    ("payment_type", IntegerType()),
    ("payment_type_description", StringType()),
)

CHECK_RESULT = _struct(
    ("model", StringType()),
    ("check_name", StringType()),
    ("column_name", StringType()),
    ("failing_rows", LongType()),
    ("passed", BooleanType()),
)

__all__ = [
    "MONEY", "MONEY_TOTAL", "TS", "YELLOW_RAW", "GREEN_RAW", "FHV_RAW", "HVFHV_RAW",
    "ZONES_RAW", "RAW_SCHEMAS", "WAREHOUSE_PAYMENT_NAMES", "REPORT_PAYMENT_NAMES",
    "VENDOR_NAMES", "TRIP_FACTS_CONTRACT", "CHECK_RESULT", "DateType", "TimestampType",
]
