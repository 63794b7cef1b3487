"""Keep one row per key by an ordering (first or latest version of a record).

``row_number() = 1`` lets Spark insert a partial WindowGroupLimit before the
shuffle, so every map task already reduces each key to one row: a key that
holds a third of all rows still sends one row per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (NULLs equal): the first row by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__row_in_key"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def tie_breakers(df: DataFrame, used: Sequence[str]) -> list[Column]:
    """Ascending orders over the columns not yet used, so any remaining tie is
    broken the same way on every run."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in set(used)]
