"""The reconciliation and the restated revenue in plain SQL (DuckDB dialect)."""

_ROWS = " UNION ALL ".join(f"""
SELECT '{service}' AS service_type, source_file, VendorID AS vendor, {p}_pickup_datetime AS pickup, PULocationID AS place,
       {p}_dropoff_datetime AS dropoff, CAST(total_amount AS DECIMAL(18,3)) AS total, CAST(tip_amount AS DECIMAL(18,3)) AS tip
FROM {table}""" for service, table, p in (("Green", "green_trips", "lpep"), ("Yellow", "yellow_trips", "tpep")))

TRIP_ROW_RECONCILIATION_SQL = f"""
WITH placed AS (
  SELECT *, vendor IS NOT NULL AND row_number() OVER (
    PARTITION BY vendor, pickup, place, service_type
    ORDER BY dropoff NULLS LAST, total NULLS LAST, tip NULLS LAST, source_file) = 1 AS stays
  FROM ({_ROWS})
)
SELECT service_type, source_file, count(*) AS delivered, count(*) FILTER (vendor IS NULL) AS without_vendor,
       count(*) FILTER (vendor IS NOT NULL AND NOT stays) AS superseded, count(*) FILTER (stays) AS kept,
       sum(total) AS delivered_amount, sum(total) FILTER (stays) AS kept_amount
FROM placed GROUP BY ALL
"""

_VERSIONS = " UNION ALL ".join(f"""
SELECT '{service}' AS service, source_file, CAST(date_trunc('month', {p}_pickup_datetime) AS DATE) AS revenue_month,
       (VendorID, {p}_pickup_datetime, {p}_dropoff_datetime, PULocationID, DOLocationID, fare_amount, trip_distance)::VARCHAR AS trip,
       CAST(total_amount AS DECIMAL(18,3)) AS total
FROM {service}_trips""" for service, p in (("green", "lpep"), ("yellow", "tpep")))

# After each file, values every trip known by then anew.
REVENUE_RESTATEMENT_SQL = f"""
WITH v AS (
  SELECT service, revenue_month, source_file, trip, coalesce(max(total), 0) AS total FROM ({_VERSIONS}) GROUP BY ALL
),
known AS (
  SELECT f.service, f.revenue_month, f.source_file, v.trip, arg_max(v.total, v.source_file) AS total
  FROM (SELECT DISTINCT service, revenue_month, source_file FROM v) f
  JOIN v ON v.service = f.service AND v.revenue_month = f.revenue_month AND v.source_file <= f.source_file
  GROUP BY ALL
),
r AS (
  SELECT service, revenue_month, source_file, count(*) AS trips, CAST(sum(total) AS DECIMAL(38,3)) AS revenue
  FROM known GROUP BY ALL
)
SELECT *, revenue - coalesce(lag(revenue) OVER (PARTITION BY service, revenue_month ORDER BY source_file), 0) AS change FROM r
"""
