"""Access to the landed tables of a folder: one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet``; a declared schema is applied on read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def external_table(
    spark: SparkSession, name: str, path: str, source: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Name files as a catalog table without copying them."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if schema is None:
        return spark.catalog.createTable(name, path=path, source=source)
    return spark.catalog.createTable(name, path=path, source=source, schema=schema)
