"""The check reports stated in plain SQL (DuckDB dialect): one counted row per
declared check over the checked table."""

from farebox.plans.daily_report_sql import DAILY_PAYMENT_REPORT_SQL, TRIPS_LATEST_SQL
from farebox.plans.warehouse_sql import MONTHLY_ZONE_REVENUE_SQL, TRIP_FACTS_SQL, ZONE_DIMENSION_SQL


def _row(model: str, check: str, column: str, failing: str, table: str) -> str:
    return (f"SELECT '{model}' AS model, '{check}' AS check_name, '{column}' AS column_name, "
            f"CAST(({failing}) AS BIGINT) AS failing_rows FROM {table}")


def not_null(model, table, col):
    return _row(model, "not_null", col, f"count(*) FILTER (WHERE {col} IS NULL)", table)


def non_negative(model, table, col):
    return _row(model, "non_negative", col, f"count(*) FILTER (WHERE {col} < 0)", table)


def positive(model, table, col):
    return _row(model, "positive", col, f"count(*) FILTER (WHERE {col} <= 0)", table)


def accepted(model, table, col, values):
    return _row(model, "accepted_values", col,
                f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN ({values}))", table)


def unique(model, table, col):
    inner = (f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE {col} IS NOT NULL "
             f"GROUP BY {col} HAVING count(*) > 1)")
    return f"SELECT '{model}', 'unique', '{col}', CAST(({inner}) AS BIGINT)"


def unique_combination(model, table, cols):
    inner = (f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} "
             f"GROUP BY {', '.join(cols)} HAVING count(*) > 1)")
    return f"SELECT '{model}', 'unique_combination', '{','.join(cols)}', CAST(({inner}) AS BIGINT)"


def relationships(model, table, col, parent, key):
    inner = (f"SELECT count(*) FROM {table} WHERE {col} IS NOT NULL "
             f"AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)")
    return f"SELECT '{model}', 'relationships', '{col}', CAST(({inner}) AS BIGINT)"


def report(ctes: str, rows: list[str]) -> str:
    body = "\nUNION ALL\n".join(rows)
    return (f"WITH {ctes}\nSELECT model, check_name, column_name, failing_rows, failing_rows = 0 AS passed "
            f"FROM (\n{body}\n) AS r(model, check_name, column_name, failing_rows)")


WAREHOUSE_TEST_REPORT_SQL = report(
    f"zd AS ({ZONE_DIMENSION_SQL}), f AS ({TRIP_FACTS_SQL}), "
    "vd AS (SELECT DISTINCT vendor_id FROM f WHERE vendor_id IS NOT NULL)",
    [
        unique("zone_dimension", "zd", "location_id"),
        not_null("zone_dimension", "zd", "location_id"),
        unique("vendor_dimension", "vd", "vendor_id"),
        not_null("vendor_dimension", "vd", "vendor_id"),
        unique("trip_facts", "f", "trip_id"),
        *[not_null("trip_facts", "f", c) for c in
          ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")],
        accepted("trip_facts", "f", "service_type", "'Green', 'Yellow'"),
        accepted("trip_facts", "f", "payment_type", "1, 2, 3, 4, 5, 6"),
        relationships("trip_facts", "f", "pickup_location_id", "zd", "location_id"),
        relationships("trip_facts", "f", "dropoff_location_id", "zd", "location_id"),
    ],
)

MART_CHECKS_SQL = report(
    f"m AS ({MONTHLY_ZONE_REVENUE_SQL})",
    [
        unique_combination("monthly_zone_revenue", "m", ["pickup_zone", "revenue_month", "service_type"]),
        *[not_null("monthly_zone_revenue", "m", c) for c in
          ("pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount", "total_monthly_trips")],
        accepted("monthly_zone_revenue", "m", "service_type", "'Green', 'Yellow'"),
    ],
)

STAGING_CHECKS_SQL = report(
    f"t AS ({TRIPS_LATEST_SQL})",
    [
        *[non_negative("trips", "t", c) for c in ("fare_amount", "trip_distance", "total_amount")],
        not_null("trips", "t", "taxi_type"),
        accepted("trips", "t", "taxi_type", "'yellow', 'green'"),
        _row("trips", "row_count_positive", "*", "CASE WHEN count(*) = 0 THEN 1 ELSE 0 END", "t"),
    ],
)

REPORT_CHECKS_SQL = report(
    f"r AS ({DAILY_PAYMENT_REPORT_SQL})",
    [
        unique_combination("trips_report", "r", ["trip_date", "taxi_type", "payment_type_name"]),
        *[not_null("trips_report", "r", c) for c in ("trip_date", "taxi_type", "payment_type_name")],
        positive("trips_report", "r", "trip_count"),
        *[non_negative("trips_report", "r", c) for c in
          ("total_passengers", "total_distance", "total_fare", "total_tips", "total_revenue")],
    ],
)
