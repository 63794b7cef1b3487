"""The ad-hoc questions stated in plain SQL (DuckDB dialect) over the raw tables."""

SHORT_TRIP_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS trip_count FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-11-01' AND lpep_pickup_datetime < TIMESTAMP '2019-12-01'
  AND trip_distance <= 1
"""

LONGEST_TRIP_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, max(trip_distance) AS max_trip_distance
FROM green_trips WHERE trip_distance < 100
GROUP BY 1 ORDER BY max_trip_distance DESC, pickup_date ASC LIMIT 1
"""

TOP_PICKUP_ZONE_SQL = """
WITH t AS (
  SELECT PULocationID, sum(total_amount) AS total_amount FROM green_trips
  WHERE lpep_pickup_datetime >= TIMESTAMP '2019-11-18' AND lpep_pickup_datetime < TIMESTAMP '2019-11-19'
  GROUP BY PULocationID ORDER BY total_amount DESC NULLS LAST, PULocationID ASC LIMIT 1
)
SELECT t.PULocationID, z.Zone, z.Borough, t.total_amount FROM t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
"""

LARGEST_TIP_DROPOFF_SQL = """
WITH pid AS (
  SELECT min(LocationID) AS id FROM taxi_zones
  WHERE Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = 132)
),
best AS (
  SELECT DOLocationID, tip_amount FROM green_trips
  WHERE lpep_pickup_datetime >= TIMESTAMP '2019-11-01' AND lpep_pickup_datetime < TIMESTAMP '2019-12-01'
    AND tip_amount IS NOT NULL AND PULocationID = (SELECT id FROM pid)
  ORDER BY tip_amount DESC, DOLocationID ASC NULLS LAST LIMIT 1
)
SELECT b.DOLocationID, z.Zone AS dropoff_zone, b.tip_amount FROM best b LEFT JOIN taxi_zones z ON b.DOLocationID = z.LocationID
"""

ZERO_FARE_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS trip_count FROM yellow_trips WHERE fare_amount = 0
"""

TRIPS_ON_DAY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS trip_count FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-11-15' AND tpep_pickup_datetime < TIMESTAMP '2019-11-16'
"""

LEAST_FREQUENT_ZONES_SQL = """
SELECT z.Zone, CAST(count(*) AS BIGINT) AS pickup_count
FROM yellow_trips y JOIN taxi_zones z ON y.PULocationID = z.LocationID
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-11-01' AND tpep_pickup_datetime < TIMESTAMP '2019-12-01'
GROUP BY z.Zone
ORDER BY pickup_count ASC, z.Zone ASC NULLS LAST
LIMIT 5
"""

LONGEST_DURATIONS_SQL = """
SELECT trip_distance,
       max(CAST(trunc((epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 60) AS BIGINT) / 60.0)
         AS max_trip_duration_hours
FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-11-01' AND tpep_pickup_datetime < TIMESTAMP '2019-12-01'
GROUP BY trip_distance
ORDER BY max_trip_duration_hours DESC NULLS LAST, trip_distance ASC NULLS LAST
LIMIT 3
"""

HVFHV_LICENSE_TRIPS_SQL = """
SELECT pickup_datetime, dropoff_datetime, PULocationID, DOLocationID FROM hvfhv_trips
WHERE hvfhs_license_num = 'HV0003'
"""

BASE_ID_ENCODING_SQL = """
WITH n AS (
  SELECT dispatching_base_num, TRY_CAST(trim(substr(dispatching_base_num, 2)) AS BIGINT) AS n FROM fhv_trips
)
SELECT dispatching_base_num,
       CASE WHEN n IS NOT NULL THEN
         (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END)
         || (CASE WHEN length(lower(hex(n))) < 3 THEN lpad(lower(hex(n)), 3, '0') ELSE lower(hex(n)) END)
       END AS base_id
FROM n
"""
