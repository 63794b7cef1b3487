"""Running totals that no single task has to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import Workspace

ROWS_PER_CELL = 10_000


def hash_cell(hashed: Column, rows: int) -> Column:
    """Leading bits of a 64-bit hash: consecutive ranges of the (unsigned) hash
    order, holding about ``ROWS_PER_CELL`` rows each."""
    bits = max(0, (max(rows, 1) // ROWS_PER_CELL).bit_length())
    return F.shiftrightunsigned(hashed, 64 - bits) if bits else F.lit(0).cast("long")


def running_total(
    df: DataFrame, groups: list[str], cell: Column, order: list[Column], value: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over a group's rows up to this one.

    ``cell`` cuts the order into consecutive ranges.  Rows are summed inside
    their range, and each range starts from the total of the ranges before it,
    so one group holding a third of all rows still spreads over many tasks.
    NULL group keys form a group of their own.
    """
    placed = df.withColumn("__cell", cell).withColumn("__value", value)
    within = (
        Window.partitionBy(*groups, "__cell").orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    starts = (
        placed.groupBy(*[F.col(g).alias(f"__start_{g}") for g in groups], F.col("__cell").alias("__start_cell"))
        .agg(F.sum("__value").alias("__cell_total"))
    )
    before = (
        Window.partitionBy(*[f"__start_{g}" for g in groups]).orderBy("__start_cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = starts.withColumn("__start", F.coalesce(F.sum("__cell_total").over(before), F.lit(0))).drop("__cell_total")
    match = F.col("__cell") == F.col("__start_cell")
    for g in groups:
        match = match & F.col(g).eqNullSafe(F.col(f"__start_{g}"))
    summed = placed.withColumn("__within", F.sum("__value").over(within))
    return (
        summed.join(starts, match)
        .withColumn(name, F.col("__start") + F.col("__within"))
        .drop("__cell", "__value", "__within", "__start", "__start_cell", *[f"__start_{g}" for g in groups])
    )


def global_rank(df: DataFrame, order: list[Column], name: str, work: Workspace) -> DataFrame:
    """Add ``name``: each row's place (from 1) in ``order`` among all rows.

    The rows are sorted by ranges over all tasks and stored with their place in
    the task; only the tasks' row counts, one row each, are added up in one.
    Rows that ``order`` cannot tell apart take neighbouring places.
    """
    ordered = df.orderBy(*order).withColumn("__number", F.monotonically_increasing_id())
    ordered = work.save(ordered, f"by-{name}")
    task, place = F.shiftright("__number", 33), F.col("__number").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = ordered.groupBy(task.alias("__task")).agg(F.count("*").alias("__rows"))
    before = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__task", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    return ordered.join(starts, task == F.col("__task")).withColumn(
        name, F.col("__start") + place + 1
    ).drop("__number", "__task", "__start")
