"""The batch revenue reports stated in plain SQL (DuckDB dialect)."""

_SHARED = (
    "VendorID, pickup_datetime, dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, "
    "DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, payment_type, congestion_surcharge, source_file"
)

SERVICES_UNION_SQL = f"""
SELECT {_SHARED}, 'green' AS service_type FROM (
  SELECT * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime) FROM green_trips)
UNION ALL
SELECT {_SHARED}, 'yellow' AS service_type FROM (
  SELECT * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime) FROM yellow_trips)
"""


def _exact_avg(c: str) -> str:
    return (
        f"CASE WHEN count({c}) > 0 THEN CAST(sum(CAST({c} AS DECIMAL(38,12))) AS DOUBLE) / count({c}) END"
    )


def _money_sum(c: str, n: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(18,3))) AS DECIMAL(38,3)) AS {n}"


MONTHLY_LOCATION_REVENUE_SQL = f"""
SELECT PULocationID AS revenue_zone,
       date_trunc('month', pickup_datetime) AS revenue_month,
       service_type,
       {_money_sum('fare_amount', 'revenue_monthly_fare')},
       {_money_sum('extra', 'revenue_monthly_extra')},
       {_money_sum('mta_tax', 'revenue_monthly_mta_tax')},
       {_money_sum('tip_amount', 'revenue_monthly_tip_amount')},
       {_money_sum('tolls_amount', 'revenue_monthly_tolls_amount')},
       {_money_sum('improvement_surcharge', 'revenue_monthly_improvement_surcharge')},
       {_money_sum('total_amount', 'revenue_monthly_total_amount')},
       {_money_sum('congestion_surcharge', 'revenue_monthly_congestion_surcharge')},
       {_exact_avg('passenger_count')} AS avg_monthly_passenger_count,
       {_exact_avg('trip_distance')} AS avg_monthly_trip_distance
FROM ({SERVICES_UNION_SQL}) u
GROUP BY 1, 2, 3
"""

TRIPS_PER_SERVICE_SQL = f"""
SELECT service_type, CAST(count(*) AS BIGINT) AS count FROM ({SERVICES_UNION_SQL}) u GROUP BY 1
"""


def _hourly(table: str, ts: str) -> str:
    return f"""
  SELECT date_trunc('hour', {ts}) AS hour, PULocationID AS zone,
         CAST(sum(CAST(total_amount AS DECIMAL(38,12))) AS DOUBLE) AS amount,
         CAST(count(*) AS BIGINT) AS number_records
  FROM {table} WHERE {ts} >= TIMESTAMP '2020-01-01 00:00:00'
  GROUP BY 1, 2"""


HOURLY_ZONE_REVENUE_SQL = f"""
SELECT 'green' AS service, * FROM ({_hourly('green_trips', 'lpep_pickup_datetime')}) g
UNION ALL
SELECT 'yellow' AS service, * FROM ({_hourly('yellow_trips', 'tpep_pickup_datetime')}) y
"""

HOURLY_SERVICE_COMPARISON_SQL = f"""
SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone,
       g.amount AS green_amount, g.number_records AS green_number_records,
       y.amount AS yellow_amount, y.number_records AS yellow_number_records
FROM ({_hourly('green_trips', 'lpep_pickup_datetime')}) g
FULL OUTER JOIN ({_hourly('yellow_trips', 'tpep_pickup_datetime')}) y ON g.hour = y.hour AND g.zone = y.zone
"""

HOURLY_REVENUE_WITH_ZONES_SQL = f"""
SELECT c.*, z.Borough, z.Zone AS zone_name, z.service_zone
FROM ({HOURLY_SERVICE_COMPARISON_SQL}) c JOIN taxi_zones z ON c.zone = z.LocationID
"""
