"""Readers for delivered files: CSV (typed, raw text, inferred, lenient) and
Parquet globs.

Typed reads apply a declared schema by position and fail on a malformed or
surplus field.  The lenient read keeps every field as text (surplus fields
dropped) and then applies strict casts, so a bad value still fails the job
but the file's shape may vary.  Empty and quoted-empty fields read as NULL;
texts such as ``NA`` stay text.  Gzipped files are read transparently (one
task per file, since gzip cannot be split).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_CSV = {"header": True, "nullValue": "", "emptyValue": None, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}


def scan_csv_typed(spark: SparkSession, paths: Sequence[str] | str, schema: StructType) -> DataFrame:
    """Declared types; a header that names other columns, or names them in another
    order, fails the read, and so does any field that does not fit."""
    return spark.read.options(**_CSV).option("mode", "FAILFAST").option("enforceSchema", False).schema(schema).csv(paths)


def scan_csv_raw(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Column names from the header; every column is text."""
    return spark.read.options(**_CSV).csv(paths)


def scan_csv_inferred(spark: SparkSession, paths: Sequence[str] | str, sampling_ratio: float = 1.0) -> DataFrame:
    """Types inferred from the data (or a sampled fraction of it)."""
    return (
        spark.read.options(**_CSV)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .csv(paths)
    )


def scan_csv_lenient(spark: SparkSession, paths: Sequence[str] | str, schema: StructType) -> DataFrame:
    """Header skipped, surplus fields ignored; fields then cast strictly to the
    declared types (a value that cannot convert fails the job)."""
    text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = spark.read.options(**_CSV).option("mode", "PERMISSIVE").schema(text).csv(paths)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_parquet(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Many Parquet files or globs, local or in an object store."""
    return spark.read.parquet(*([paths] if isinstance(paths, str) else paths))
