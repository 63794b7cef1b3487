"""Catalog tables that last: created once from a definition that describes every
column, refilled or grown without losing it."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from farebox.sinks.writers import path_exists


def described(columns: dict[str, str], descriptions: dict[str, str]) -> StructType:
    """A table definition from column types and descriptions."""
    return StructType([
        StructField(name, StructType.fromDDL(f"c {kind}")["c"].dataType, True, {"comment": descriptions[name]})
        for name, kind in columns.items()
    ])


def table_name(name: str, path: str) -> str:
    """A catalog name for the table at ``path``, the same in every session."""
    return f"{name}_{sha256(path.encode()).hexdigest()[:12]}"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns(schema: StructType) -> str:
    return ", ".join(
        f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}"
        + (f" COMMENT {_text(f.metadata['comment'])}" if f.metadata.get("comment") else "")
        for f in schema.fields
    )


def ensure_table(
    spark: SparkSession, name: str, path: str, schema: StructType, bucket_by: str | None = None, buckets: int = 8
) -> DataFrame:
    """The table ``name`` at ``path``, created with its definition if absent.

    An existing table keeps its rows and columns.  Files that a catalog without
    lasting storage has forgotten are taken over with the columns they have.
    ``bucket_by`` stores rows by a hash of that column, so that joins on it need
    not shuffle the table.
    """
    if not spark.catalog.tableExists(name):
        if path_exists(spark, f"{path}/_SUCCESS"):
            stored = spark.read.option("mergeSchema", True).parquet(path).schema
            schema = StructType(schema.fields + [f for f in stored.fields if f.name not in schema.fieldNames()])
        clustered = f"CLUSTERED BY (`{bucket_by}`) INTO {buckets} BUCKETS" if bucket_by else ""
        spark.sql(f"CREATE TABLE {name} ({_columns(schema)}) USING parquet {clustered} LOCATION {_text(path)}")
    return spark.table(name)


def add_columns(spark: SparkSession, name: str, columns: StructType) -> None:
    """Append the columns that the table lacks; its rows read NULL there."""
    known = {c.lower() for c in spark.table(name).columns}
    new = StructType([f for f in columns.fields if f.name.lower() not in known])
    if new.fields:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_columns(new)})")
