"""The daily-report flow stated in plain SQL (DuckDB dialect) over the raw tables."""

from farebox.plans.warehouse_sql import STAGE_YELLOW_SQL

_FIELDS = (
    "PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, passenger_count, "
    "trip_distance, CAST(payment_type AS DOUBLE) AS payment_type, fare_amount, extra, mta_tax, "
    "tip_amount, tolls_amount, improvement_surcharge, total_amount"
)


def trips_latest_sql(file_filter: str = "TRUE") -> str:
    """Latest version of each trip over the files passing ``file_filter``."""
    return f"""
WITH ing AS (
  SELECT 'yellow' AS taxi_type, source_file, tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime, {_FIELDS}
  FROM yellow_trips WHERE {file_filter}
  UNION ALL
  SELECT 'green' AS taxi_type, source_file, lpep_pickup_datetime AS pickup_datetime,
         lpep_dropoff_datetime AS dropoff_datetime, {_FIELDS}
  FROM green_trips WHERE {file_filter}
),
v AS (SELECT * FROM ing WHERE pickup_datetime IS NOT NULL AND fare_amount >= 0 AND total_amount >= 0),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
    ORDER BY source_file DESC NULLS LAST, tip_amount DESC NULLS LAST, total_amount DESC NULLS LAST,
             taxi_type ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST,
             payment_type ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST,
             tolls_amount ASC NULLS LAST, improvement_surcharge ASC NULLS LAST) AS rn
  FROM v
)
SELECT pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, taxi_type,
       passenger_count, trip_distance,
       coalesce(CASE payment_type WHEN 0 THEN 'flex_fare' WHEN 1 THEN 'credit_card' WHEN 2 THEN 'cash'
                  WHEN 3 THEN 'no_charge' WHEN 4 THEN 'dispute' WHEN 5 THEN 'unknown'
                  WHEN 6 THEN 'voided_trip' END, 'unknown') AS payment_type_name,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, source_file
FROM r WHERE rn = 1
"""


TRIPS_LATEST_SQL = trips_latest_sql()


def _zsum(c: str) -> str:
    return f"CAST(sum(CAST(coalesce({c}, 0) AS DECIMAL(38,12))) AS DOUBLE)"


DAILY_PAYMENT_REPORT_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, payment_type_name,
       CAST(count(*) AS BIGINT) AS trip_count,
       {_zsum('passenger_count')} AS total_passengers,
       {_zsum('trip_distance')} AS total_distance,
       {_zsum('fare_amount')} AS total_fare,
       {_zsum('tip_amount')} AS total_tips,
       {_zsum('total_amount')} AS total_revenue,
       {_zsum('fare_amount')} / count(*) AS avg_fare,
       {_zsum('trip_distance')} / count(*) AS avg_trip_distance,
       {_zsum('passenger_count')} / count(*) AS avg_passengers
FROM ({TRIPS_LATEST_SQL}) t
WHERE pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2021-01-01 00:00:00'
GROUP BY 1, 2, 3
"""

INTERVAL_REFRESH_SQL = f"""
SELECT * FROM ({trips_latest_sql("substr(source_file, -7) <= '2019-05'")}) t
WHERE NOT (pickup_datetime >= TIMESTAMP '2019-05-01' AND pickup_datetime < TIMESTAMP '2019-06-01')
   OR pickup_datetime IS NULL
UNION ALL
SELECT * FROM ({TRIPS_LATEST_SQL}) s
WHERE pickup_datetime >= TIMESTAMP '2019-05-01' AND pickup_datetime < TIMESTAMP '2019-06-01'
"""


def _staged_yellow_file(f: str) -> str:
    return STAGE_YELLOW_SQL.replace(
        "FROM yellow_trips WHERE VendorID IS NOT NULL",
        f"FROM yellow_trips WHERE VendorID IS NOT NULL AND source_file = '{f}'",
    )


DELETE_INSERT_LOAD_SQL = f"""
WITH t AS ({_staged_yellow_file('yellow_tripdata_2019-03')}),
     b AS ({_staged_yellow_file('yellow_tripdata_2019-04')})
SELECT * FROM t WHERE NOT EXISTS (
  SELECT 1 FROM b WHERE b.pickup_datetime = t.pickup_datetime AND b.pickup_location_id = t.pickup_location_id)
UNION ALL
SELECT * FROM b
"""
