"""Table maintenance as joins plus ordinary writes: insert-only merges, upserts,
delete-insert, window replacement and high-water-mark increments.

Plain Parquet tables have no MERGE or DELETE, so each operator computes the
rows the table should hold (or gain) and the caller writes them.  Matching is
always an equi-join on a key.  The side that is matched against is reduced to
distinct keys first, so a key with many stored copies costs one row there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def contested_keys(
    batch: DataFrame, target: DataFrame | None, key: Sequence[str], source: str | None = None
) -> DataFrame:
    """The batch's keys that the target holds (``__known``) or that several of its
    ``source`` values bring, with the first of these in text order (``__first``).

    Only keys and sources are shuffled, at most one row per key and map task.  New
    data shares few keys with old, so the result is usually small; a caller that
    stores it lets Spark broadcast it to the rows instead of shuffling them.
    """
    first = (F.col(source) if source else F.lit("")).alias("__first")
    claims = batch.select(*key, first, F.lit(False).alias("__known"))
    if target is not None:
        claims = claims.union(target.select(*key, F.lit(None).cast("string"), F.lit(True)))
    held = claims.groupBy(*key).agg(
        F.min("__first").alias("__first"), F.max("__first").alias("__last"), F.max("__known").alias("__known")
    )
    in_batch, shared = F.col("__first").isNotNull(), F.col("__first") < F.col("__last")
    return held.where(in_batch & (F.col("__known") | shared)).drop("__last")


def uncontested_rows(
    batch: DataFrame, contested: DataFrame, key: Sequence[str], source: str | None = None
) -> DataFrame:
    """The batch without rows of known keys and, given a ``source``, without those
    that an earlier source brings as well.  Keys match NULL to NULL."""
    taken = contested.select(*[F.col(k).alias(f"__taken_{i}") for i, k in enumerate(key)], "__first", "__known")
    left_out = F.col("__known")
    if source:
        batch = batch.where(F.col(source).isNotNull())
        left_out = left_out | (F.col(source) > F.col("__first"))
    for i, k in enumerate(key):
        left_out = left_out & F.col(k).eqNullSafe(F.col(f"__taken_{i}"))
    return batch.join(taken, left_out, "left_anti")


def insert_only(batch: DataFrame, target: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """Batch rows whose key the target lacks (MERGE ... WHEN NOT MATCHED INSERT).

    The batch is not deduplicated against itself: two new rows with one key
    both land, and loading the same batch again adds nothing.  Keys match
    NULL to NULL.
    """
    if target is None:
        return batch
    return uncontested_rows(batch, contested_keys(batch, target, key), key)


def earliest_source_rows(batch: DataFrame, key: str, source: str) -> DataFrame:
    """Rows coming from the earliest ``source`` (text order) that holds their key.

    This equals loading the sources one by one, in order, with ``insert_only``:
    the first source to bring a key keeps all its copies, later ones add none.
    """
    return uncontested_rows(batch, contested_keys(batch, None, [key], source), [key], source)


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """The table after replacing matched rows by the source's and inserting the rest."""
    kept = target.join(source.select(*key).distinct(), list(key), "left_anti").select(*target.columns)
    return kept.unionByName(source, allowMissingColumns=True)


def delete_insert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace every target row whose (non-unique) key occurs in the batch.

    Keys are compared with NULLs not matching.  Applying one batch twice gives
    the same table.
    """
    all_present = F.lit(True)
    for k in key:
        all_present = all_present & F.col(k).isNotNull()
    batch_keys = batch.select(*key).where(all_present).distinct()
    kept = target.join(batch_keys, list(key), "left_anti").select(*target.columns)
    return kept.unionByName(batch)


def replace_window(
    target: DataFrame, source: DataFrame, ts: str, start: Column, end: Column
) -> DataFrame:
    """Target rows outside ``[start, end)`` (or with NULL ``ts``) plus source rows inside."""
    inside_t = (F.col(ts) >= start) & (F.col(ts) < end)
    kept = target.where(~inside_t | F.col(ts).isNull())
    fresh = source.where((F.col(ts) >= start) & (F.col(ts) < end))
    return kept.unionByName(fresh)


def after_high_water(source: DataFrame, target: DataFrame | None, ts: str) -> DataFrame:
    """Source rows strictly newer than the target's largest ``ts``.

    Rows equal to or older than the mark are left out.  An empty (or absent)
    target lets every row through, as a first load.  The mark is read first and
    compared as a constant, so the filter reaches the scan of the source.
    """
    if target is None:
        return source
    mark = target.select(F.max(ts).cast("string")).first()[0]
    if mark is None:
        return source
    return source.where(F.col(ts) > F.lit(mark).cast(target.schema[ts].dataType))


def append_new_columns(target: DataFrame, source: DataFrame) -> DataFrame:
    """The target with the source's new columns appended; old rows read NULL."""
    extra = [f for f in source.schema.fields if f.name not in target.columns]
    return target.select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra]
    )
