"""Schema conforming: renames, casts, typed NULLs, column folding and unions."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name and turn blanks into underscores."""
    return df.toDF(*[re.sub(r"\s+", "_", c.strip()).lower() for c in df.columns])


def snake_case(name: str) -> str:
    """``Trip_Pickup_DateTime`` -> ``trip_pickup_date_time``; ``vendorName`` -> ``vendor_name``."""
    s = re.sub(r"[^0-9a-zA-Z]+", "_", name)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    return s.strip("_").lower()


def conform(df: DataFrame, schema: StructType, keep_extra: bool = True) -> DataFrame:
    """Cast present columns to ``schema``, add absent ones as typed NULLs.

    Columns of ``df`` not named in the schema are kept after the schema's
    columns when ``keep_extra`` is set.  One projection, no shuffle.
    """
    present = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        expr = F.col(src).cast(field.dataType) if src else F.lit(None).cast(field.dataType)
        cols.append(expr.alias(field.name))
    if keep_extra:
        declared = {f.name.lower() for f in schema.fields}
        cols += [F.col(c) for c in df.columns if c.lower() not in declared]
    return df.select(*cols)


def coalesce_present(df: DataFrame, candidates: Sequence[str]) -> Column:
    """COALESCE over those candidate columns that exist in ``df`` (NULL if none)."""
    lower = {c.lower(): c for c in df.columns}
    found = [F.col(lower[c.lower()]) for c in candidates if c.lower() in lower]
    if not found:
        return F.lit(None)
    return found[0] if len(found) == 1 else F.coalesce(*found)


def union_common(tagged: Sequence[tuple[DataFrame, Mapping[str, object]]]) -> DataFrame:
    """Union inputs on the columns they all share, in the first input's order.

    Each input comes with constants to tag its rows (e.g. the service).  Rows
    are concatenated, duplicates kept.
    """
    first = tagged[0][0]
    shared = [c for c in first.columns if all(c in df.columns for df, _ in tagged[1:])]
    parts = []
    for df, tags in tagged:
        parts.append(df.select(*shared, *[F.lit(v).alias(k) for k, v in tags.items()]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_superset(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union by name; a column some inputs lack reads NULL in their rows."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
