"""The load jobs stated in plain SQL (DuckDB dialect) over the raw tables.

A fingerprint renders doubles as plain decimals with 9 places and timestamps
to the second, exactly as the Spark jobs do, so digests agree."""


def _text(c: str, kind: str) -> str:
    if kind == "double":
        return f"coalesce(CAST(CAST({c} AS DECIMAL(38,9)) AS VARCHAR), '')"
    if kind == "ts":
        return f"coalesce(strftime({c}, '%Y-%m-%d %H:%M:%S'), '')"
    return f"coalesce(CAST({c} AS VARCHAR), '')"


def _fingerprint(cols: list[tuple[str, str]]) -> str:
    return "md5(concat_ws('', " + ", ".join(_text(c, k) for c, k in cols) + "))"


def _meter_key(p: str, full: bool) -> list[tuple[str, str]]:
    key = [("VendorID", "int"), (f"{p}_pickup_datetime", "ts"), (f"{p}_dropoff_datetime", "ts"),
           ("PULocationID", "int"), ("DOLocationID", "int")]
    return key + ([("fare_amount", "double"), ("trip_distance", "double")] if full else [])


FHV_FINGERPRINT = _fingerprint([("dispatching_base_num", "str"), ("pickup_datetime", "ts"),
                                ("dropOff_datetime", "ts"), ("PUlocationID", "int"), ("DOlocationID", "int")])


def earliest_file_load_sql(table: str, prefix: str, file_filter: str, full_key: bool = True) -> str:
    """Rows of the earliest file holding each fingerprint: what loading the
    files one by one, in name order, into an empty table leaves."""
    fp = _fingerprint(_meter_key(prefix, full_key))
    return f"""
WITH s AS (
  SELECT {fp} AS unique_row_id, source_file AS filename, * EXCLUDE (source_file)
  FROM {table} WHERE {file_filter}
),
f AS (SELECT unique_row_id, min(filename) AS first_file FROM s GROUP BY unique_row_id)
SELECT s.* FROM s JOIN f ON s.unique_row_id = f.unique_row_id AND s.filename = f.first_file
"""


_MARCH_APRIL = "source_file IN ('yellow_tripdata_2019-03', 'yellow_tripdata_2019-04')"
_ALL_MONTHS = "substr(source_file, -7) BETWEEN '2019-01' AND '2020-12'"

MONTHLY_INSERT_MERGE_SQL = earliest_file_load_sql("yellow_trips", "tpep", _MARCH_APRIL)
WAREHOUSE_MONTHLY_MERGE_SQL = earliest_file_load_sql("yellow_trips", "tpep", _MARCH_APRIL, full_key=False)
MONTHLY_BACKFILL_SQL = earliest_file_load_sql("yellow_trips", "tpep", _ALL_MONTHS)
_GREEN_BACKFILL_SQL = earliest_file_load_sql("green_trips", "lpep", _ALL_MONTHS)

LOAD_AUDIT_SQL = f"""
SELECT 'yellow' AS service, filename, CAST(count(*) AS BIGINT) AS rows,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM ({MONTHLY_BACKFILL_SQL}) y GROUP BY filename
UNION ALL
SELECT 'green', filename, count(*), min(lpep_pickup_datetime), max(lpep_pickup_datetime)
FROM ({_GREEN_BACKFILL_SQL}) g GROUP BY filename
"""

ROWS_BY_FILE_PATTERN_SQL = f"""
WITH n AS (
  SELECT filename FROM ({MONTHLY_BACKFILL_SQL}) y UNION ALL SELECT filename FROM ({_GREEN_BACKFILL_SQL}) g
)
SELECT 'yellow_tripdata_2020%' AS pattern, CAST(count(*) FILTER (WHERE filename LIKE 'yellow_tripdata_2020%') AS BIGINT) AS rows FROM n
UNION ALL SELECT 'green_tripdata_2020%', count(*) FILTER (WHERE filename LIKE 'green_tripdata_2020%') FROM n
UNION ALL SELECT 'yellow_tripdata_2020-03%', count(*) FILTER (WHERE filename LIKE 'yellow_tripdata_2020-03%') FROM n
"""

FHV_YEARLY_MERGE_SQL = f"""
WITH s AS (
  SELECT {FHV_FINGERPRINT} AS unique_row_id, 'fhv_tripdata_' || substr(source_file, -7, 4) AS filename,
         * EXCLUDE (source_file)
  FROM fhv_trips WHERE substr(source_file, -7, 4) IN ('2019', '2020')
),
f AS (SELECT unique_row_id, min(filename) AS first_file FROM s GROUP BY unique_row_id)
SELECT s.* FROM s JOIN f ON s.unique_row_id = f.unique_row_id AND s.filename = f.first_file
"""

CSV_CHUNKED_DB_LOAD_SQL = """
SELECT * EXCLUDE (source_file) FROM yellow_trips WHERE source_file = 'yellow_tripdata_2019-01'
"""

CSV_TO_PARQUET_LANDING_SQL = """
SELECT 'yellow' AS service, substr(source_file, -7) AS month, VendorID,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
       CAST(payment_type AS DOUBLE) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       CAST(NULL AS DOUBLE) AS ehail_fee, improvement_surcharge, total_amount, CAST(NULL AS DOUBLE) AS trip_type,
       congestion_surcharge
FROM yellow_trips
UNION ALL
SELECT 'green', substr(source_file, -7), VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
       total_amount, trip_type, congestion_surcharge
FROM green_trips
"""

PER_SOURCE_DATASET_WRITE_SQL = "SELECT * FROM hvfhv_trips"

PARTITIONED_CLUSTERED_TRIPS_SQL = """
SELECT * EXCLUDE (source_file), CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date FROM yellow_trips
"""

_VENDORS = """SELECT CAST(count(DISTINCT VendorID) AS BIGINT) FROM yellow_trips
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-03-15'"""

VENDORS_BETWEEN_SQL = f"""
SELECT 'plain' AS layout, ({_VENDORS}) AS vendors
UNION ALL SELECT 'partitioned', ({_VENDORS})
"""

_LOCATIONS = "SELECT CAST(count(DISTINCT PULocationID) AS BIGINT) FROM yellow_trips"

DISTINCT_PICKUP_LOCATIONS_SQL = f"""
SELECT 'external' AS source, ({_LOCATIONS}) AS locations
UNION ALL SELECT 'stored', ({_LOCATIONS})
"""

ZONE_SEED_LOAD_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"
