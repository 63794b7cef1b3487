"""The warehouse as catalog tables that describe their own columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.descriptions import MONTHLY_ZONE_REVENUE, TRIP_FACTS, VENDOR_DIMENSION, ZONE_DIMENSION
from farebox.plans.deliveries import load_deliveries
from farebox.plans.warehouse import trip_facts, vendor_dimension_of, zone_dimension, zone_revenue_by_month
from farebox.session import Workspace, prepare
from farebox.sinks.catalog import described, ensure_table, table_name
from farebox.sinks.writers import truncate_insert
from farebox.sources.tables import read_table


def refill(df: DataFrame, name: str, folder: str, descriptions: dict[str, str]) -> str:
    """Replace the rows of the table ``name`` below ``folder``; returns its name in
    the catalog.  The table is created with its descriptions if absent, and keeps
    them however often it is refilled."""
    spark, path = df.sparkSession, f"{folder}/{name}"
    table = table_name(name, path)
    columns = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    ensure_table(spark, table, path, described(columns, descriptions))
    truncate_insert(df, table)
    return table


def publish_warehouse(spark: SparkSession, tables_dir: str, folder: str) -> dict[str, str]:
    """Fill the star schema, the revenue mart and the table of delivered trips
    below ``folder``; returns each table's name in the catalog.  The dimension of
    vendors and the mart are built from the stored facts."""
    tables = {"trip_facts": refill(trip_facts(spark, tables_dir), "trip_facts", folder, TRIP_FACTS)}
    facts = spark.table(tables["trip_facts"])
    tables["zone_dimension"] = refill(zone_dimension(spark, tables_dir), "zone_dimension", folder, ZONE_DIMENSION)
    tables["vendor_dimension"] = refill(vendor_dimension_of(facts), "vendor_dimension", folder, VENDOR_DIMENSION)
    tables["monthly_zone_revenue"] = refill(zone_revenue_by_month(facts), "monthly_zone_revenue", folder, MONTHLY_ZONE_REVENUE)
    deliveries = f"{folder}/deliveries"
    load_deliveries(read_table(spark, tables_dir, "trip_csv_files"), deliveries)
    tables["csv_warehouse_load"] = table_name("delivered_trips", deliveries)
    return tables


def warehouse_dictionary(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Every column of the warehouse's tables with its type and description, as
    the tables themselves tell after they were filled."""
    prepare(spark)
    folder = Workspace.for_job(spark, "warehouse_dictionary", target_dir).root
    columns = [
        spark.sql(f"DESCRIBE TABLE {table}").select(
            F.lit(name).alias("table_name"), F.col("col_name").alias("column_name"), "data_type", F.col("comment").alias("description")
        )
        for name, table in publish_warehouse(spark, tables_dir, folder).items()
    ]
    return reduce(DataFrame.unionByName, columns)
