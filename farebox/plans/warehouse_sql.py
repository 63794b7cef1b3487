"""The warehouse jobs stated in plain SQL (DuckDB dialect) over the raw tables,
used by the tests as an independent statement of what each job returns."""

_MONEY = "DECIMAL(18,3)"

_METER_COMMON = """
    CAST(VendorID AS INTEGER) AS vendor_id,
    {rate} AS rate_code_id,
    CAST(PULocationID AS INTEGER) AS pickup_location_id,
    CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
    CAST({p}_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
    CAST({p}_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
    store_and_fwd_flag,
    CAST(passenger_count AS INTEGER) AS passenger_count,
    CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
    CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount,
    CAST(extra AS DECIMAL(18,3)) AS extra,
    CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax,
    CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
    CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount,
    CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
    CAST(total_amount AS DECIMAL(18,3)) AS total_amount,
    {payment} AS payment_type"""


def _lenient(c: str) -> str:
    return f"CASE WHEN {c} = floor({c}) THEN TRY_CAST({c} AS INTEGER) END"


STAGE_YELLOW_SQL = (
    "SELECT"
    + _METER_COMMON.format(rate="CAST(RatecodeID AS INTEGER)", p="tpep", payment="CAST(payment_type AS INTEGER)")
    + "\nFROM yellow_trips WHERE VendorID IS NOT NULL"
)

STAGE_GREEN_SQL = (
    "SELECT"
    + _METER_COMMON.format(rate=_lenient("RatecodeID"), p="lpep", payment=_lenient("payment_type"))
    + f",\n    {_lenient('trip_type')} AS trip_type,\n    CAST(ehail_fee AS DECIMAL(18,3)) AS ehail_fee"
    + "\nFROM green_trips WHERE VendorID IS NOT NULL"
)

DEV_SAMPLE_STAGING_SQL = f"""
SELECT * FROM ({STAGE_GREEN_SQL}) s
WHERE pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2019-02-01 00:00:00'
"""

STAGE_FHV_SQL = """
SELECT dispatching_base_num,
       CAST(PUlocationID AS BIGINT) AS pickup_location_id,
       CAST(DOlocationID AS BIGINT) AS dropoff_location_id,
       Affiliated_base_number AS affiliated_base_number,
       pickup_datetime,
       dropOff_datetime AS dropoff_datetime,
       SR_Flag AS sr_flag
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

_UNION_COLS = (
    "vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, "
    "dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, fare_amount, extra, "
    "mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type"
)

TRIPS_UNIONED_SQL = f"""
SELECT {_UNION_COLS}, trip_type, ehail_fee, 'Green' AS service_type FROM ({STAGE_GREEN_SQL}) g
UNION ALL
SELECT {_UNION_COLS}, 1 AS trip_type, CAST(0 AS DECIMAL(18,3)) AS ehail_fee, 'Yellow' AS service_type
FROM ({STAGE_YELLOW_SQL}) y
"""

_PAYMENT_DESCRIPTION = """CASE payment_type WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
        WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
        ELSE 'Unknown' END"""

_KEY_TEXT = "coalesce(CAST({c} AS VARCHAR), '<null>')"

TRIPS_CLEAN_SQL = f"""
WITH u AS ({TRIPS_UNIONED_SQL}),
p AS (
  SELECT * REPLACE (coalesce(payment_type, 0) AS payment_type) FROM u
),
d AS (
  SELECT *, {_PAYMENT_DESCRIPTION} AS payment_type_description FROM p
),
r AS (
  SELECT *, row_number() OVER (
      PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
      ORDER BY dropoff_datetime ASC NULLS LAST, total_amount ASC NULLS LAST, tip_amount ASC NULLS LAST,
               fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST,
               tolls_amount ASC NULLS LAST, ehail_fee ASC NULLS LAST, improvement_surcharge ASC NULLS LAST,
               passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST,
               rate_code_id ASC NULLS LAST, dropoff_location_id ASC NULLS LAST,
               store_and_fwd_flag ASC NULLS LAST, payment_type ASC NULLS LAST,
               trip_type ASC NULLS LAST, payment_type_description ASC NULLS LAST) AS rn
  FROM d
)
SELECT md5(concat_ws('-', {_KEY_TEXT.format(c='vendor_id')}, {_KEY_TEXT.format(c='pickup_datetime')},
                          {_KEY_TEXT.format(c='pickup_location_id')}, {_KEY_TEXT.format(c='service_type')})) AS trip_id,
       {_UNION_COLS}, trip_type, ehail_fee, service_type, payment_type_description
FROM r WHERE rn = 1
"""

ZONE_DIMENSION_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones
"""

TRIP_FACTS_SQL = f"""
WITH c AS ({TRIPS_CLEAN_SQL}), z AS ({ZONE_DIMENSION_SQL})
SELECT c.trip_id, c.vendor_id, c.service_type, c.rate_code_id,
       c.pickup_location_id, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       c.dropoff_location_id, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
       c.pickup_datetime, c.dropoff_datetime, c.store_and_fwd_flag, c.passenger_count,
       c.trip_distance, c.trip_type,
       date_diff('minute', date_trunc('minute', c.pickup_datetime), date_trunc('minute', c.dropoff_datetime))
         AS trip_duration_minutes,
       c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.ehail_fee,
       c.improvement_surcharge, c.total_amount, c.payment_type, c.payment_type_description
FROM c
LEFT JOIN z pz ON c.pickup_location_id = pz.location_id
LEFT JOIN z dz ON c.dropoff_location_id = dz.location_id
"""

VENDOR_DIMENSION_SQL = f"""
SELECT DISTINCT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM ({TRIP_FACTS_SQL}) f WHERE vendor_id IS NOT NULL
"""


def _avg(c: str) -> str:
    return f"CASE WHEN count({c}) > 0 THEN CAST(sum({c}) AS DOUBLE) / count({c}) END"


MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type,
       CAST(sum(fare_amount) AS DECIMAL(38,3)) AS revenue_monthly_fare,
       CAST(sum(extra) AS DECIMAL(38,3)) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DECIMAL(38,3)) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DECIMAL(38,3)) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DECIMAL(38,3)) AS revenue_monthly_tolls_amount,
       CAST(sum(ehail_fee) AS DECIMAL(38,3)) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DECIMAL(38,3)) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue_monthly_total_amount,
       CAST(count(*) AS BIGINT) AS total_monthly_trips,
       {_avg('passenger_count')} AS avg_monthly_passenger_count,
       {_avg('trip_distance')} AS avg_monthly_trip_distance
FROM ({TRIP_FACTS_SQL}) f
GROUP BY 1, 2, 3
"""

BEST_ZONE_SQL = f"""
SELECT pickup_zone, max(revenue_monthly_total_amount) AS highest_total_revenue
FROM ({MONTHLY_ZONE_REVENUE_SQL}) m
WHERE service_type = 'Green' AND revenue_month >= DATE '2020-01-01' AND revenue_month < DATE '2021-01-01'
GROUP BY pickup_zone
ORDER BY highest_total_revenue DESC NULLS LAST, pickup_zone ASC
LIMIT 1
"""

MONTHLY_TRIP_TOTAL_SQL = f"""
SELECT CAST(sum(total_monthly_trips) AS BIGINT) AS total_monthly_trips
FROM ({MONTHLY_ZONE_REVENUE_SQL}) m
WHERE service_type = 'Green' AND revenue_month = DATE '2019-10-01'
"""

TABLE_ROW_COUNTS_SQL = f"""
SELECT 'yellow_trips' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM yellow_trips
UNION ALL SELECT 'fhv_trips', count(*) FROM fhv_trips
UNION ALL SELECT 'stg_fhv', count(*) FROM ({STAGE_FHV_SQL}) s
UNION ALL SELECT 'trip_facts', count(*) FROM ({TRIP_FACTS_SQL}) f
UNION ALL SELECT 'monthly_zone_revenue', count(*) FROM ({MONTHLY_ZONE_REVENUE_SQL}) m
"""

FACT_VIOLATIONS_SQL = f"""
WITH f AS ({TRIP_FACTS_SQL}), z AS (SELECT DISTINCT location_id FROM ({ZONE_DIMENSION_SQL}) zd)
SELECT vendor_id, pickup_datetime, pickup_location_id, service_type, dropoff_location_id, payment_type,
       'payment_type_accepted' AS violation
FROM f WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)
UNION ALL
SELECT vendor_id, pickup_datetime, pickup_location_id, service_type, dropoff_location_id, payment_type,
       'pickup_location_relationship'
FROM f WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT location_id FROM z)
UNION ALL
SELECT vendor_id, pickup_datetime, pickup_location_id, service_type, dropoff_location_id, payment_type,
       'dropoff_location_relationship'
FROM f WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT location_id FROM z)
"""


def _facts_of_2019_files() -> str:
    only_2019 = " AND substr(source_file, -7, 4) = '2019'"
    return TRIP_FACTS_SQL.replace(
        "FROM green_trips WHERE VendorID IS NOT NULL", "FROM green_trips WHERE VendorID IS NOT NULL" + only_2019
    ).replace(
        "FROM yellow_trips WHERE VendorID IS NOT NULL", "FROM yellow_trips WHERE VendorID IS NOT NULL" + only_2019
    )


TRIP_FACTS_INCREMENTAL_SQL = f"""
WITH run1 AS ({_facts_of_2019_files()}),
mark AS (SELECT max(pickup_datetime) AS m FROM run1),
cand AS (
  SELECT f.* FROM ({TRIP_FACTS_SQL}) f, mark
  WHERE mark.m IS NULL OR f.pickup_datetime > mark.m
)
SELECT * FROM run1 WHERE trip_id NOT IN (SELECT trip_id FROM cand)
UNION ALL
SELECT * FROM cand
"""
