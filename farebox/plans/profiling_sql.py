"""Profiles stated in plain SQL (DuckDB dialect); the sketch-based estimates
have no exact statement and are tested against exact counts instead."""


def _null_profile(table: str, columns: list[str]) -> str:
    rows = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS null_count FROM {table}"
        for c in columns
    )
    return rows


_COLUMNS = {
    "yellow_trips": ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
                     "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
                     "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                     "improvement_surcharge", "total_amount", "congestion_surcharge", "source_file"],
    "green_trips": ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
                    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
                    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
                    "congestion_surcharge", "source_file"],
    "fhv_trips": ["dispatching_base_num", "pickup_datetime", "dropOff_datetime", "PUlocationID",
                  "DOlocationID", "SR_Flag", "Affiliated_base_number", "source_file"],
    "hvfhv_trips": ["hvfhs_license_num", "dispatching_base_num", "pickup_datetime", "dropoff_datetime",
                    "PULocationID", "DOLocationID", "SR_Flag", "source_file"],
}

NULL_PROFILE_SQL = (
    "SELECT *, CASE WHEN row_count > 0 THEN CAST(null_count AS DOUBLE) / row_count END AS null_share FROM ("
    + " UNION ALL ".join(_null_profile(t, cols) for t, cols in _COLUMNS.items())
    + ")"
)

SOURCE_FRESHNESS_SQL = """
WITH n AS (
  SELECT 'yellow_trips' AS source, max(tpep_pickup_datetime) AS newest FROM yellow_trips
  UNION ALL SELECT 'green_trips', max(lpep_pickup_datetime) FROM green_trips
)
SELECT source, newest, date_diff('second', newest, TIMESTAMP '2021-01-02 00:00:00') / 3600.0 AS age_hours,
       CASE WHEN date_diff('second', newest, TIMESTAMP '2021-01-02 00:00:00') / 3600.0 <= 24 THEN 'pass'
            WHEN date_diff('second', newest, TIMESTAMP '2021-01-02 00:00:00') / 3600.0 <= 48 THEN 'warn'
            ELSE 'error' END AS status
FROM n
"""

EXACT_DISTINCT_BASES_SQL = """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
       CAST(count(DISTINCT dispatching_base_num) AS BIGINT) AS distinct_bases, CAST(count(*) AS BIGINT) AS trips
FROM fhv_trips GROUP BY 1
"""

EXACT_DISTINCT_TRIPS_SQL = """
SELECT 'yellow' AS service, source_file,
       CAST(count(DISTINCT (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
                            fare_amount, trip_distance)) AS BIGINT) AS distinct_trips,
       CAST(count(*) AS BIGINT) AS rows
FROM yellow_trips GROUP BY source_file
UNION ALL
SELECT 'green', source_file,
       count(DISTINCT (VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
                       fare_amount, trip_distance)),
       count(*)
FROM green_trips GROUP BY source_file
"""


def _arrivals(service: str, table: str, ts: str) -> str:
    fm = "CAST(substr(source_file, -7) || '-01' AS DATE)"
    pm = f"CAST(date_trunc('month', {ts}) AS DATE)"
    return f"""
SELECT '{service}' AS service, source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {pm} < {fm}) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE {pm} > {fm}) AS BIGINT) AS future_rows,
       CAST(max(CASE WHEN {pm} < {fm} THEN date_diff('month', {pm}, {fm}) END) AS INTEGER) AS max_months_late
FROM {table} GROUP BY source_file"""


LATE_ARRIVALS_BY_FILE_SQL = (
    _arrivals("yellow", "yellow_trips", "tpep_pickup_datetime")
    + "\nUNION ALL"
    + _arrivals("green", "green_trips", "lpep_pickup_datetime")
)
