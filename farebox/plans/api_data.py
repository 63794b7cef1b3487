"""Data fetched from web APIs and landed whole as JSON text: paged trip
records, product catalogues, book lookups and player profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from farebox.operators.quality import CheckSuite
from farebox.session import Workspace, prepare
from farebox.sources.documents import (
    RECORDS, flatten_records, keyed_documents, record_field, records_until_first_empty,
)
from farebox.sources.tables import read_table

REST_FIELDS = [
    ("vendor_name", "string"),
    ("Trip_Pickup_DateTime", "timestamp"),
    ("Trip_Dropoff_DateTime", "timestamp"),
    ("Passenger_Count", "bigint"),
    ("Trip_Distance", "double"),
    ("Payment_Type", "string"),
    ("Fare_Amt", "double"),
    ("Tip_Amt", "double"),
    ("Total_Amt", "double"),
]

BOOK = StructType([
    StructField("title", StringType()),
    StructField("publish_date", StringType()),
    StructField("number_of_pages", LongType()),
    StructField("authors", ArrayType(StructType([
        StructField("name", StringType()), StructField("url", StringType()),
    ]))),
])


def round_half_up_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half up (away from zero) to ``places``
    decimals, computed exactly in integer arithmetic; NULL when the
    denominator is 0.  The numerator is an integer count of 10**-places units
    times the denominator's unit, e.g. cents for money."""
    num, den = numerator.cast("decimal(38,0)"), denominator.cast("decimal(38,0)")
    scaled = F.abs(num) * 2 + den
    q = F.floor(scaled / (den * 2))
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(den != 0, signed.cast("decimal(38,0)") / F.lit(10 ** places))


# ---------------------------------------------------------------- REST trips
def rest_trips_of(pages: DataFrame, written_times: bool = False) -> DataFrame:
    """Typed trips of the pages; ``written_times`` leaves times as the text that
    the API wrote, with its offset."""
    ws = Workspace(pages.sparkSession, "rest_pages")
    records = records_until_first_empty(ws, pages, "run_id", "page_no", "body")
    fields = [(name, "string" if written_times and kind == "timestamp" else kind) for name, kind in REST_FIELDS]
    return flatten_records(records, fields, keep=["run_id", "page_no"])


def rest_trips_load(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Flat trips from the landed API pages; the table is replaced each run."""
    prepare(spark)
    trips = rest_trips_of(read_table(spark, tables_dir, "rest_pages"))
    return Workspace.for_job(spark, "rest_trips_load", target_dir).save(trips, "rides")


def rest_dropoff_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = rest_trips_load(spark, tables_dir)
    return trips.agg(
        F.min("trip_dropoff_date_time").alias("first_dropoff"),
        F.max("trip_dropoff_date_time").alias("last_dropoff"),
    )


def rest_credit_card_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = rest_trips_load(spark, tables_dir)
    counts = trips.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("payment_type") == "Credit").alias("credit_card_trips"),
    )
    return counts.select(
        "total_trips", "credit_card_trips",
        round_half_up_ratio(F.col("credit_card_trips") * 100 * 100, F.col("total_trips"), 2)
        .cast("decimal(10,2)").alias("credit_card_percentage"),
    )


def rest_total_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = rest_trips_load(spark, tables_dir)
    return trips.agg(F.sum(F.col("tip_amt").cast("decimal(18,2)")).cast("decimal(20,2)").alias("total_tips"))


# ---------------------------------------------------------------- products
def products_of(feeds: DataFrame) -> DataFrame:
    """One row per product element; an absent brand key reads 'N/A', a null
    brand stays NULL."""
    products = F.from_json(F.col("body"), StructType([StructField("products", RECORDS)])).getField("products")
    exploded = feeds.select("feed_id", F.explode(products).alias("record"))
    return exploded.select(
        "feed_id",
        record_field(F.col("record"), "id").try_cast("bigint").alias("id"),
        record_field(F.col("record"), "brand", default="N/A").alias("brand"),
        record_field(F.col("record"), "price").try_cast("double").alias("price"),
    )


def average_price_by_brand(products: DataFrame) -> DataFrame:
    """Mean non-NULL price per exact brand text; only the mean is rounded, half
    up to cents.  Prices are added exactly, in units of a ten-billionth."""
    units = F.col("price").cast("decimal(28,10)") * F.lit(10**10).cast("decimal(11,0)")
    per_brand = products.groupBy("brand").agg(
        F.sum(units.cast("decimal(28,0)")).alias("__units"), F.count("price").alias("__n")
    )
    return per_brand.select(
        "brand",
        round_half_up_ratio(F.col("__units"), F.col("__n") * 10**8, 2).cast("decimal(20,2)").alias("avg_price"),
    ).orderBy(F.col("avg_price").desc_nulls_last())


def product_price_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products extracted to a file of JSON records, then averaged per brand."""
    prepare(spark)
    ws = Workspace(spark, "product_price_by_brand")
    products = products_of(read_table(spark, tables_dir, "product_feeds"))
    products.write.mode("overwrite").json(ws.path("products"))
    extracted = spark.read.schema(products.schema).json(ws.path("products"))
    return average_price_by_brand(extracted)


def price_periods(feeds: DataFrame) -> DataFrame:
    """Which price held for each product from when to when, from successive
    catalogue fetches.

    Of several prices for a product and instant, that of the highest feed counts,
    and in a feed the last one listed.  Equal prices in a row are one period,
    also across fetches that leave the product out.
    """
    products = F.from_json(F.col("body"), StructType([StructField("products", RECORDS)])).getField("products")
    stated = feeds.select("feed_id", "fetched_at", F.posexplode(products).alias("at", "record")).select(
        record_field(F.col("record"), "id").try_cast("bigint").alias("product_id"),
        F.col("fetched_at").cast("timestamp_ntz").alias("valid_from"), F.struct("feed_id", "at").alias("listed"),
        F.round(record_field(F.col("record"), "price").try_cast("decimal(38,10)"), 2).try_cast("decimal(18,2)").alias("price"),
    ).where("product_id is not null and price is not null")
    instants = stated.groupBy("product_id", "valid_from").agg(F.max_by("price", "listed").alias("price"))
    by_time = Window.partitionBy("product_id").orderBy("valid_from")
    changes = instants.withColumn("__before", F.lag("price").over(by_time)).where("__before is null or price <> __before")
    return changes.select("product_id", "price", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return price_periods(read_table(spark, tables_dir, "product_feeds"))


# ---------------------------------------------------------------- books
def books_of(responses: DataFrame) -> DataFrame:
    return keyed_documents(responses.select("response_id", "body"), "body", BOOK, "book_key")


def _book_tables(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the books table and its authors child table; both replaced each run."""
    ws = Workspace.for_job(spark, "books_load", target_dir)
    entries = books_of(read_table(spark, tables_dir, "book_responses"))
    books = entries.select(
        "response_id", "book_key", "value.title", "value.publish_date", "value.number_of_pages"
    )
    authors = entries.select(
        "response_id", "book_key", F.posexplode("value.authors").alias("position", "author")
    ).select("response_id", "book_key", "position", "author.name", "author.url")
    return ws.save(books, "books"), ws.save(authors, "books__authors")


def books_load(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    prepare(spark)
    return _book_tables(spark, tables_dir, target_dir)[0]


def book_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return _book_tables(spark, tables_dir)[1]


def top_authors_of(authors: DataFrame, k: int = 10) -> DataFrame:
    """Authors by number of distinct books listing them; the ``k`` largest."""
    counts = authors.groupBy("name").agg(F.count_distinct("book_key").alias("book_count"))
    return counts.orderBy(F.col("book_count").desc(), F.col("name").asc_nulls_last()).limit(k)


def top_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_authors_of(book_authors(spark, tables_dir))


# ---------------------------------------------------------------- players
def players_copy(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Copy the player profiles into the warehouse unchanged; rerunning into
    the same ``target_dir`` replaces the table."""
    prepare(spark)
    return Workspace.for_job(spark, "players_copy", target_dir).save(read_table(spark, tables_dir, "players"), "players")


def player_name_checks(counts: DataFrame) -> DataFrame:
    return (
        CheckSuite("player_stats", counts)
        .not_null("name")
        .unique("name")
        .not_null("player_count")
        .positive("player_count")
        .custom("more_than_one_row", "*", F.when(F.count(F.lit(1)) > 1, 0).otherwise(1))
        .report()
    )


def player_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players per exact name, written as a table; its five checks are written
    beside it (reported, not enforced)."""
    prepare(spark)
    ws = Workspace(spark, "player_name_counts")
    counts = read_table(spark, tables_dir, "players").groupBy("name").agg(
        F.count(F.lit(1)).alias("player_count")
    )
    stored = ws.save(counts, "player_stats")
    ws.save(player_name_checks(stored), "player_stats_checks")
    return stored
