"""The API-data jobs stated in plain SQL (DuckDB dialect)."""

REST_TRIPS_LOAD_SQL = """
WITH p AS (
  SELECT run_id, page_no,
         CASE WHEN json_type(body) = 'ARRAY' THEN CAST(body AS JSON)
              WHEN json_array_length(body, '$.data') > 0 THEN json_extract(body, '$.data')
              WHEN json_array_length(body, '$.results') > 0 THEN json_extract(body, '$.results')
              WHEN json_array_length(body, '$.items') > 0 THEN json_extract(body, '$.items')
         END AS recs
  FROM rest_pages
),
q AS (SELECT *, coalesce(json_array_length(recs), 0) AS n FROM p),
s AS (SELECT run_id, min(page_no) FILTER (WHERE n = 0) AS stop FROM q GROUP BY run_id),
k AS (SELECT q.* FROM q JOIN s USING (run_id) WHERE s.stop IS NULL OR q.page_no < s.stop),
r AS (SELECT run_id, page_no, unnest(CAST(recs AS JSON[])) AS rec FROM k WHERE n > 0)
SELECT run_id, page_no,
       rec->>'vendor_name' AS vendor_name,
       TRY_CAST(rec->>'Trip_Pickup_DateTime' AS TIMESTAMPTZ) AS trip_pickup_date_time,
       TRY_CAST(rec->>'Trip_Dropoff_DateTime' AS TIMESTAMPTZ) AS trip_dropoff_date_time,
       TRY_CAST(rec->>'Passenger_Count' AS BIGINT) AS passenger_count,
       TRY_CAST(rec->>'Trip_Distance' AS DOUBLE) AS trip_distance,
       rec->>'Payment_Type' AS payment_type,
       TRY_CAST(rec->>'Fare_Amt' AS DOUBLE) AS fare_amt,
       TRY_CAST(rec->>'Tip_Amt' AS DOUBLE) AS tip_amt,
       TRY_CAST(rec->>'Total_Amt' AS DOUBLE) AS total_amt
FROM r
"""

REST_DROPOFF_RANGE_SQL = f"""
SELECT min(trip_dropoff_date_time) AS first_dropoff, max(trip_dropoff_date_time) AS last_dropoff
FROM ({REST_TRIPS_LOAD_SQL}) t
"""

REST_CREDIT_CARD_SHARE_SQL = f"""
WITH c AS (
  SELECT CAST(count(*) AS BIGINT) AS total_trips,
         CAST(count(*) FILTER (WHERE payment_type = 'Credit') AS BIGINT) AS credit_card_trips
  FROM ({REST_TRIPS_LOAD_SQL}) t
)
SELECT total_trips, credit_card_trips,
       CASE WHEN total_trips > 0 THEN
         CAST(CAST((20000 * credit_card_trips + total_trips) // (2 * total_trips) AS DECIMAL(38,0)) / 100
              AS DECIMAL(10,2)) END AS credit_card_percentage
FROM c
"""

REST_TOTAL_TIPS_SQL = f"""
SELECT CAST(sum(CAST(tip_amt AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS total_tips FROM ({REST_TRIPS_LOAD_SQL}) t
"""

PRODUCT_PRICE_BY_BRAND_SQL = """
WITH p AS (
  SELECT unnest(CAST(json_extract(body, '$.products') AS JSON[])) AS rec FROM product_feeds
),
b AS (
  SELECT CASE WHEN json_exists(rec, '$.brand') THEN rec->>'brand' ELSE 'N/A' END AS brand,
         CAST(TRY_CAST(rec->>'price' AS DOUBLE) AS DECIMAL(20,6)) * 100 AS cents
  FROM p
),
g AS (SELECT brand, sum(cents) AS c, count(cents) AS n FROM b GROUP BY brand)
SELECT brand,
       CASE WHEN n > 0 THEN CAST(
         CAST(sign(c) * floor((abs(c) * 2 + n) / (2 * n)) AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) END
         AS avg_price
FROM g
ORDER BY avg_price DESC NULLS LAST
"""

_BOOK_ENTRIES = """
SELECT response_id, k AS book_key, json_extract(body, '$."' || k || '"') AS v
FROM (SELECT response_id, body, unnest(json_keys(body)) AS k FROM book_responses)
"""

BOOKS_LOAD_SQL = f"""
SELECT response_id, book_key, v->>'title' AS title, v->>'publish_date' AS publish_date,
       TRY_CAST(v->>'number_of_pages' AS BIGINT) AS number_of_pages
FROM ({_BOOK_ENTRIES}) e
"""

BOOK_AUTHORS_SQL = f"""
WITH a AS (
  SELECT response_id, book_key, CAST(json_extract(v, '$.authors') AS JSON[]) AS authors FROM ({_BOOK_ENTRIES}) e
),
x AS (
  SELECT response_id, book_key, unnest(range(CAST(len(authors) AS BIGINT))) AS i, authors FROM a
  WHERE authors IS NOT NULL AND len(authors) > 0
)
SELECT response_id, book_key, CAST(i AS INTEGER) AS position,
       authors[i + 1]->>'name' AS name, authors[i + 1]->>'url' AS url
FROM x
"""

TOP_AUTHORS_SQL = f"""
SELECT name, CAST(count(DISTINCT book_key) AS BIGINT) AS book_count FROM ({BOOK_AUTHORS_SQL}) a
GROUP BY name ORDER BY book_count DESC, name ASC NULLS LAST LIMIT 10
"""

PLAYERS_COPY_SQL = "SELECT * FROM players"

PLAYER_NAME_COUNTS_SQL = "SELECT name, CAST(count(*) AS BIGINT) AS player_count FROM players GROUP BY name"

PRODUCT_PRICE_HISTORY_SQL = """
WITH listed AS (
  SELECT feed_id, fetched_at, unnest(CAST(json_extract(body, '$.products[*]') AS JSON[])) AS p,
         generate_subscripts(CAST(json_extract(body, '$.products[*]') AS JSON[]), 1) AS place
  FROM product_feeds
), stated AS (
  SELECT TRY_CAST(p->>'id' AS BIGINT) AS product_id, CAST(fetched_at AS TIMESTAMP) AS valid_from, feed_id, place,
         CAST(round(TRY_CAST(p->>'price' AS DECIMAL(28,10)), 2) AS DECIMAL(18,2)) AS price
  FROM listed
), instants AS (
  SELECT * FROM stated WHERE product_id IS NOT NULL AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY feed_id DESC, place DESC) = 1
), changes AS (
  SELECT * FROM instants
  QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT product_id, price, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to FROM changes
"""
