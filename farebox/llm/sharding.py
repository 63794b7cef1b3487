"""Weighted rendezvous sharding: stable record keys choose their shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.totals import hash_cell, running_total

SHARDS = 16


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard whose draw for this key is best.

    Every shard draws a number from a hash of (key, shard), stretched by its
    weight; the largest wins.  Draws of different shards are independent, so a
    shard added at the end takes only the keys it wins and moves no others,
    and a weight of two attracts twice the keys.  NULL is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    draws = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
        draws.append(F.struct((F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(-shard).alias("shard")))
    best = F.greatest(*draws) if len(draws) > 1 else draws[0]
    return (-best["shard"]).cast("int")


def shard_records(df: DataFrame, key: str, weights: list[float], tie_order: list[str] | None = None) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless position in its shard, in place
    of columns of these names.

    Slots follow the hash order of the keys, then ``tie_order``; repeated keys
    share a shard and take neighbouring slots.  An empty table stays empty.
    """
    sharded = df.withColumn("shard", rendezvous_shard(F.col(key), weights)).withColumn("__hash", F.xxhash64(key))
    order = [F.col("__hash"), F.col(key), *[F.col(c) for c in tie_order or []]]
    numbered = running_total(
        sharded, ["shard"], hash_cell(F.col("__hash"), df.count()), order, F.lit(1), "slot"
    )
    return numbered.withColumn("slot", (F.col("slot") - 1).cast("long")).drop("__hash")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 16 equal ones, its slot there, and the shard
    it would have among 17.  NULL text counts as no bytes."""
    body = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
    )
    sharded = shard_records(documents, "doc_id", [1.0] * SHARDS, ["size", "text_crc32"])
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
