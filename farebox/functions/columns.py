"""Scalar column expressions: fingerprints, casts, durations, codes and time buckets.

All of these are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.schemas import MONEY


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_of(c: str | Column) -> Column:
    """A value as text for hashing; timestamps print as ``yyyy-MM-dd HH:mm:ss``."""
    return _col(c).cast("string")


def canonical_text(c: str, data_type) -> Column:
    """A value's text, different for different values: floating point as a plain
    decimal with 9 places and timestamps to the second where that is the whole
    value, everything else as its string cast.  Negative zero reads as zero."""
    name, value = data_type.typeName(), F.col(c)
    if name in ("double", "float"):
        plain = value.try_cast("decimal(38,9)")
        return F.when(plain.cast(name) == value, plain.cast("string")).otherwise(value.cast("string"))
    if name in ("timestamp", "timestamp_ntz"):
        whole = F.date_trunc("second", value) == value
        return F.when(whole, F.date_format(value, "yyyy-MM-dd HH:mm:ss")).otherwise(value.cast("string"))
    return value.cast("string")


def fingerprint_of(df, cols, sep: str = "") -> Column:
    """``row_fingerprint`` over columns of ``df`` rendered by ``canonical_text``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return row_fingerprint([canonical_text(c, types[c]) for c in cols], sep)


def row_fingerprint(cols: Iterable[str | Column], sep: str = "") -> Column:
    """Lowercase hex MD5 of the columns' texts joined by ``sep``, NULL as empty text.

    With the default empty separator, neighbouring values can run together
    (locations 1,23 and 12,3 hash alike); pass a separator to keep them apart.
    """
    parts = [F.coalesce(text_of(c), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def surrogate_key(cols: Iterable[str | Column]) -> Column:
    """A string key hashed from several columns; NULL is kept distinct from any text."""
    parts = [F.coalesce(text_of(c), F.lit("<null>")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def money(c: str | Column) -> Column:
    """Strict cast to ``decimal(18,3)``, rounding half up; overflow and NaN fail the job."""
    not_a_number = F.isnan(_col(c).cast("double"))
    failure = F.raise_error(F.lit("NaN cannot be cast to an amount of money")).cast(MONEY)
    return F.when(not_a_number, failure).otherwise(_col(c).cast(MONEY))


def lenient_int(c: str | Column) -> Column:
    """Int if the value is a whole number in int range, else NULL (never fails)."""
    d = _col(c).try_cast("decimal(38,9)")
    return F.when(d == F.floor(d), d.try_cast("int"))


def decode(c: str | Column, mapping: Mapping[object, str], default: str | None = None) -> Column:
    """CASE over a small literal mapping; unmapped values give ``default``."""
    c = _col(c)
    out = None
    for key, label in mapping.items():
        out = F.when(c == F.lit(key), F.lit(label)) if out is None else out.when(c == F.lit(key), F.lit(label))
    return out.otherwise(F.lit(default)) if default is not None else out


def ntz(value: str | dt.date | dt.datetime) -> Column:
    """A wall-clock timestamp literal (``timestamp_ntz``) that prunes Parquet scans."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def window_filter(ts: str | Column, start, end=None) -> Column:
    """Half-open range ``start <= ts < end`` (or a lower bound alone); NULL never passes."""
    ts = _col(ts)
    cond = ts >= ntz(start)
    if end is not None:
        cond = cond & (ts < ntz(end))
    return cond


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """``'2019-11'`` -> (2019-11-01, 2019-12-01)."""
    year, mon = (int(p) for p in month.split("-")[:2])
    start = dt.date(year, mon, 1)
    end = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def month_labels(first: str | dt.date, last: str | dt.date) -> list[str]:
    """Month labels ``yyyy-MM`` from first's month to last's month, both included.

    A reversed window gives an empty list.  These are run parameters (a few
    dozen values), not data.
    """
    def _first_of(v):
        if isinstance(v, str):
            parts = [int(p) for p in v.split("-")]
            return dt.date(parts[0], parts[1], 1)
        return dt.date(v.year, v.month, 1)

    cur, stop = _first_of(first), _first_of(last)
    out = []
    while cur <= stop:
        out.append(cur.strftime("%Y-%m"))
        cur = dt.date(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    return out


def month_start_date(ts: str | Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


def time_bucket(ts: str | Column, unit: str) -> Column:
    """Truncate a wall-clock timestamp to ``unit`` and keep it ``timestamp_ntz``."""
    return F.date_trunc(unit, _col(ts)).cast("timestamp_ntz")


def strip_timezone(ts: str | Column, zone: str) -> Column:
    """An instant's wall-clock time in ``zone``, as ``yyyy-MM-dd HH:mm:ss`` text
    (the zone itself is dropped)."""
    return F.date_format(F.from_utc_timestamp(_col(ts), zone), "yyyy-MM-dd HH:mm:ss")


def minute_boundaries(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from start to end (00:00:59 -> 00:01:01 is 1)."""
    return F.timestamp_diff(
        "MINUTE", F.date_trunc("minute", _col(start)), F.date_trunc("minute", _col(end))
    )


def elapsed_hours(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed minutes (seconds dropped, toward zero) divided by 60."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end)) / F.lit(60.0)


def base_id(c: str | Column) -> Column:
    """Encode a base licence such as ``B02884`` as a short prefixed hex id (``s/b44``).

    The digits after the first character, blanks ignored, are read as n.  The
    prefix is ``s/`` when 7 divides n, else ``a/`` when 3 does, else ``e/``;
    n follows in lower-case hex, zero-padded to at least three digits.  NULL
    or non-numeric input gives NULL.
    """
    n = F.trim(F.substr(_col(c), F.lit(2))).try_cast("bigint")
    prefix = (
        F.when(n % 7 == 0, F.lit("s/"))
        .when(n % 3 == 0, F.lit("a/"))
        .otherwise(F.lit("e/"))
    )
    return F.when(n.isNotNull(), F.concat(prefix, F.format_string("%03x", n)))
