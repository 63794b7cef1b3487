"""The reports across services and years stated in plain SQL (DuckDB dialect)."""

from farebox.plans.warehouse_sql import STAGE_FHV_SQL, TRIPS_CLEAN_SQL

QUARTERLY_REVENUE_GROWTH_SQL = f"""
WITH q AS (
  SELECT service_type, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(quarter(pickup_datetime) AS INTEGER) AS quarter,
         CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue, CAST(count(*) AS BIGINT) AS trips
  FROM ({TRIPS_CLEAN_SQL}) t GROUP BY 1, 2, 3
)
SELECT a.service_type, a.year, a.quarter, a.revenue, a.trips, b.revenue AS previous_revenue,
       100 * CAST(a.revenue - b.revenue AS DOUBLE) / nullif(CAST(b.revenue AS DOUBLE), 0) AS growth_pct
FROM q a LEFT JOIN q b ON a.service_type = b.service_type AND a.quarter = b.quarter AND a.year = b.year + 1
"""

ZONE_SERVICE_SHARE_SQL = """
WITH p AS (
  SELECT tpep_pickup_datetime AS t, CAST(PULocationID AS BIGINT) AS id, 1 AS y, 0 AS g, 0 AS f, 0 AS h FROM yellow_trips
  UNION ALL SELECT lpep_pickup_datetime, PULocationID, 0, 1, 0, 0 FROM green_trips
  UNION ALL SELECT pickup_datetime, PUlocationID, 0, 0, 1, 0 FROM fhv_trips
  UNION ALL SELECT pickup_datetime, PULocationID, 0, 0, 0, 1 FROM hvfhv_trips
),
c AS (
  SELECT CAST(date_trunc('month', t) AS DATE) AS month, id, CAST(sum(y) AS BIGINT) AS yellow, CAST(sum(g) AS BIGINT) AS green,
         CAST(sum(f) AS BIGINT) AS fhv, CAST(sum(h) AS BIGINT) AS hvfhv
  FROM p GROUP BY 1, 2
)
SELECT month, id AS location_id, Borough AS borough, Zone AS zone, yellow, green, fhv, hvfhv,
       (yellow + green) / CAST(yellow + green + fhv + hvfhv AS DOUBLE) AS taxi_share
FROM c LEFT JOIN taxi_zones ON id = LocationID
"""

# Cuts every trip into its days and counts, per cut begin, the cut trips that cover it.
PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH cut AS (
  SELECT service_type, CAST(d AS DATE) AS day, greatest(pickup_datetime, d) AS b, least(dropoff_datetime, d + INTERVAL 1 DAY) AS e
  FROM (
    SELECT *, unnest(generate_series(date_trunc('day', pickup_datetime), dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d
    FROM ({TRIPS_CLEAN_SQL}) t WHERE dropoff_datetime > pickup_datetime
  )
),
level AS (
  SELECT m.service_type, m.day, m.b, count(*) AS n
  FROM (SELECT DISTINCT service_type, day, b FROM cut) m
  JOIN cut c ON c.service_type = m.service_type AND c.day = m.day AND c.b <= m.b AND c.e > m.b
  GROUP BY ALL
)
SELECT service_type, day, (SELECT count(*) FROM cut c WHERE c.service_type = l.service_type AND c.day = l.day) AS trips,
       max(n) AS peak_trips, arg_max(b, (n, -epoch_us(b))) AS peak_at
FROM level l GROUP BY service_type, day
"""

FHV_ROUTE_MART_SQL = f"""
WITH r AS (
  SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, pickup_location_id, dropoff_location_id,
         CAST(count(*) AS BIGINT) AS trips,
         quantile_cont(CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS DOUBLE), [0.5, 0.9]) AS s
  FROM ({STAGE_FHV_SQL}) t GROUP BY 1, 2, 3
)
SELECT month, pickup_location_id, dropoff_location_id, p.Zone AS pickup_zone, d.Zone AS dropoff_zone, trips,
       s[1] AS median_seconds, s[2] AS p90_seconds
FROM r LEFT JOIN taxi_zones p ON pickup_location_id = p.LocationID LEFT JOIN taxi_zones d ON dropoff_location_id = d.LocationID
"""
