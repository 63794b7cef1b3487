"""Dimension lookups: size-checked broadcast joins, role joins and semi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension we replicate to every executor.  Lookups beyond it fall back
# to an ordinary shuffle join chosen by Spark.
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether the dimension has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the dimension turns out to be large.
    """
    return dim.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after proving the dimension's size bound; otherwise
    leave the join to Spark, which then shuffles both sides."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def lookup_roles(
    fact: DataFrame,
    dim: DataFrame,
    dim_key: str,
    roles: dict[str, tuple[str, dict[str, str]]],
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join one dimension once per role (e.g. pickup and drop-off zone).

    ``roles`` maps a role name to (fact key column, {dim column: output name}).
    Unmatched fact rows keep NULL attributes.
    """
    small = fits_broadcast(dim, max_rows)
    out = fact
    for role, (fact_key, attrs) in roles.items():
        key = f"__{role}_key"
        side = dim.select(
            F.col(dim_key).alias(key), *[F.col(a).alias(n) for a, n in attrs.items()]
        )
        if small:
            side = F.broadcast(side)
        out = out.join(side, out[fact_key] == side[key], "left").drop(key)
    return out
