"""Writers for datasets, partitioned and clustered tables and JDBC targets."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_dataset(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Write ``df`` as one dataset; by default refuse to replace an existing one."""
    df.write.format(fmt).mode(mode).save(path)


def write_files(df: DataFrame, path: str, files: int, mode: str = "overwrite") -> None:
    """Rebalance into exactly ``files`` files (a full shuffle, evenly sized)."""
    df.repartition(files).write.mode(mode).parquet(path)


def write_single_file(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """A small report as one file.  ``repartition(1)`` keeps the upstream
    aggregation parallel; only the final rows meet in one task."""
    df.repartition(1).write.mode(mode).parquet(path)


def write_folders(
    df: DataFrame, path: str, folder_cols: Sequence[str], files_per_folder: int, mode: str = "overwrite"
) -> None:
    """One folder per value combination of ``folder_cols``, each split into at
    most ``files_per_folder`` files.  Rows are spread over the files by a hash
    of the whole row, so a large folder is written by several tasks.  With
    dynamic partition overwrite, rewriting replaces only the folders present
    in ``df``."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_folder))
    (
        df.withColumn("__file", bucket)
        .repartition(*[F.col(c) for c in folder_cols], F.col("__file"))
        .drop("__file")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*folder_cols)
        .parquet(path)
    )


def write_date_partitioned(
    df: DataFrame, path: str, ts: str | Column, date_col: str, cluster_by: Sequence[str] = (),
    mode: str = "overwrite", ranges: int | None = None,
) -> None:
    """Partition by the calendar date of ``ts``; within a partition, rows are
    sorted by ``cluster_by`` so Parquet row-group statistics skip by them.

    Range partitioning on (date, cluster columns, ts) splits a busy day, and
    even a single busy (day, vendor), across several tasks and files, while
    each file stays sorted by the cluster columns.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    dated = df.withColumn(date_col, F.to_date(ts))
    keys = [F.col(date_col), *[F.col(c) for c in cluster_by], ts]
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        dated.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


def write_per_source(df: DataFrame, root: str, source_col: str = "source_file", mode: str = "overwrite") -> None:
    """Write each source file's rows as its own dataset under ``root``
    (folder ``<source_col>=<name>``); reading ``root`` back restores the column.
    Rows of a source meet first, so it gets few files; large ones are still split."""
    df.hint("rebalance", source_col).write.mode(mode).partitionBy(source_col).parquet(root)


def write_jdbc(
    df: DataFrame, url: str, table: str, batch_size: int = 100_000, properties: dict | None = None
) -> None:
    """Replace a database table by ``df``: create it empty (dropping what it
    held), then append the rows in batches of ``batch_size`` per statement."""
    props = dict(properties or {})
    df.limit(0).write.jdbc(url, table, mode="overwrite", properties=props)
    df.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=props)


def read_jdbc_ranges(
    spark: SparkSession, url: str, table: str, column: str, start: object, end: object, tasks: int, properties: dict | None = None
) -> DataFrame:
    """A database table read by ``tasks`` tasks, each taking an equal range of
    ``column`` between ``start`` and ``end``.  The first and last range are open,
    and the first has the NULLs, so no row is left out."""
    return spark.read.format("jdbc").options(
        **dict(properties or {}), url=url, dbtable=table, partitionColumn=column, lowerBound=str(start), upperBound=str(end),
        numPartitions=str(tasks),
    ).load()


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


# Files that a task may have open at once where its rows come grouped by partition.
MOST_OPEN_FILES = 16


@contextmanager
def grouped_rows(spark: SparkSession) -> Iterator[None]:
    """For partitioned writes of rows that come grouped by partition.

    A task meets few partitions then, and keeps a file open for each.  Spark would
    otherwise sort all rows of the task by partition first, in memory or on disk.
    From ``MOST_OPEN_FILES`` on, a task sorts the rows that are left.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(MOST_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def refresh_partitions(
    spark: SparkSession, path: str, staging_path: str, schema: StructType, partition_col: str,
    touched: Sequence[object], rebuild: Callable[[DataFrame], DataFrame], files_per_partition: int | None = 1,
) -> DataFrame:
    """Replace the ``touched`` partitions of a table by ``rebuild`` of their rows.

    Only those partitions are read.  Their new content is written to
    ``staging_path`` first and then swapped in; a touched partition that ends up
    without rows is emptied.  A crash during the swap leaves the staged copy
    complete, so calling again with the same ``staging_path`` repeats the swap
    from it and never rebuilds from a half-swapped table.  Returns the staged
    content.  ``touched`` holds one value per month or day, not per row.
    """
    if not path_exists(spark, f"{staging_path}/_SUCCESS"):
        values = [v for v in touched if v is not None]
        chosen = F.col(partition_col).isin(values) if values else F.lit(False)
        if len(values) < len(touched):
            chosen = chosen | F.col(partition_col).isNull()
        if path_exists(spark, path):
            old = spark.read.schema(schema).parquet(path).select(*schema.fieldNames()).where(chosen)
        else:
            old = spark.createDataFrame([], schema)
        content = rebuild(old).select(*schema.fieldNames())
        if files_per_partition is not None:
            bucket = F.pmod(F.xxhash64(*[F.col(c) for c in content.columns]), F.lit(files_per_partition))
            content = content.repartition(F.col(partition_col), bucket)
        content.write.mode("overwrite").option("compression", "zstd").partitionBy(partition_col).parquet(staging_path)
    staged = spark.read.schema(schema).parquet(staging_path).select(*schema.fieldNames())
    filled = {r[0] for r in staged.select(partition_col).distinct().collect()}
    (
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
        .partitionBy(partition_col).parquet(path)
    )
    nothing = spark.createDataFrame([], StructType([f for f in schema.fields if f.name != partition_col]))
    for value in set(touched) - filled:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        nothing.write.mode("overwrite").parquet(f"{path}/{partition_col}={name}")
    return staged


def rewrite_partitions(
    content: DataFrame, path: str, staging_path: str, partition_col: str, files_per_partition: int | None = 1
) -> None:
    """Replace the partitions of a table that ``content`` holds rows for.

    ``content`` usually reads the very partitions it replaces, so it is first
    written to ``staging_path`` and then swapped in with dynamic partition
    overwrite; partitions absent from ``content`` are not touched.  Each
    partition is written as at most ``files_per_partition`` files, spread over
    as many tasks; ``None`` writes as the upstream tasks hold the rows (no
    shuffle, and a large partition is never funnelled into one task).
    """
    if files_per_partition is not None:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in content.columns]), F.lit(files_per_partition))
        content = content.repartition(F.col(partition_col), bucket)
    (
        content
        .write.mode("overwrite")
        .partitionBy(partition_col)
        .parquet(staging_path)
    )
    staged = content.sparkSession.read.schema(content.schema).parquet(staging_path)
    (
        staged.select(*content.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def truncate_insert(df: DataFrame, table: str) -> None:
    """Replace a catalog table's rows, keeping its definition; columns are
    matched by position in the table's order, so ``df`` is aligned by name first."""
    columns = df.sparkSession.table(table).columns
    df.select(*columns).write.insertInto(table, overwrite=True)
