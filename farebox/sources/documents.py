"""JSON documents stored whole as text: paged API responses, product feeds and
responses keyed by record id.

Bodies are parsed JVM-side with ``from_json``.  Records are read as
``map<string,string>`` so that a key that is absent and a key whose value is
null stay distinguishable; typed columns are cast from the texts afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from farebox.operators.conform import snake_case
from farebox.operators.lookups import bounded_broadcast
from farebox.session import Workspace

RECORD = MapType(StringType(), StringType())
RECORDS = ArrayType(RECORD)
ENVELOPE_KEYS = ("data", "results", "items")


def page_records(body: Column, envelope_keys: Sequence[str] = ENVELOPE_KEYS) -> Column:
    """A page's records: the body itself if it is a list, else the first of the
    envelope keys holding a non-empty list; else an empty list."""
    is_list = F.regexp_like(body, F.lit(r"^\s*\["))
    as_list = F.from_json(body, RECORDS)
    envelope = F.from_json(
        body, StructType([StructField(k, RECORDS) for k in envelope_keys])
    )
    chosen = F.lit(None).cast(RECORDS)
    for k in reversed(envelope_keys):
        lst = envelope.getField(k)
        chosen = F.when(F.coalesce(F.size(lst), F.lit(0)) > 0, lst).otherwise(chosen)
    return F.coalesce(F.when(is_list, as_list).otherwise(chosen), F.array().cast(RECORDS))


def records_until_first_empty(
    ws: Workspace, pages: DataFrame, run_col: str, page_col: str, body_col: str, max_runs_broadcast: int = 1_000_000
) -> DataFrame:
    """One row per record of the kept pages: per run, pages numbered below the
    lowest page without records (all pages if none is empty).

    Pages are parsed once and stored in ``ws``.  The stop page per run then comes
    from the number of records alone, as a partially aggregated group-by; it is
    joined back by run (broadcast when the run count is proven small).
    """
    parsed = pages.select(run_col, page_col, page_records(F.col(body_col)).alias("__records"))
    with_records = ws.save(parsed.withColumn("__n_records", F.size("__records")), "parsed_pages")
    stops = with_records.groupBy(run_col).agg(
        F.min(F.when(F.col("__n_records") == 0, F.col(page_col))).alias("__stop")
    )
    kept = with_records.join(bounded_broadcast(stops, max_runs_broadcast), run_col).where(
        F.col("__stop").isNull() | (F.col(page_col) < F.col("__stop"))
    )
    return kept.select(run_col, page_col, F.explode("__records").alias("record"))


def record_field(record: Column, key: str, default: str | None = None) -> Column:
    """A record's value for ``key``; an absent key gives ``default`` (NULL by
    default), while a key present with a null value stays NULL."""
    value = F.try_element_at(record, F.lit(key))
    if default is None:
        return value
    return F.when(F.map_contains_key(record, key), value).otherwise(F.lit(default))


def flatten_records(records: DataFrame, fields: Sequence[tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Typed, snake_case columns from a ``record`` map column.

    ``fields`` lists (source key, Spark type); numbers and timestamps are cast
    from their text with ``try_cast`` so a malformed value becomes NULL.
    """
    cols = [F.col(c) for c in keep]
    for key, dtype in fields:
        value = record_field(F.col("record"), key)
        cols.append((value if dtype == "string" else value.try_cast(dtype)).alias(snake_case(key)))
    return records.select(*cols)


def keyed_documents(df: DataFrame, body_col: str, value_schema: StructType, key_name: str) -> DataFrame:
    """One row per entry of a JSON object keyed by record id (e.g. ``ISBN:...``)."""
    parsed = F.from_json(F.col(body_col), MapType(StringType(), value_schema))
    others = [c for c in df.columns if c != body_col]
    return df.select(*others, F.explode(parsed).alias(key_name, "value"))
