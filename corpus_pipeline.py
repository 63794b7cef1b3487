"""From raw documents to training shards: keep good texts, one of each group of
near-duplicates, nothing that a benchmark holds; mix the sources to their target
weights and deal the result out to shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm.mixing import repeat_to_targets
from farebox.llm.phrase_index import drop_contaminated
from farebox.llm.resampling import good_documents, keep_resampled
from farebox.llm.sharding import SHARDS, shard_records
from farebox.llm.simhash import drop_near_duplicates
from farebox.session import Workspace


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that importance resampling takes for good text."""
    return keep_resampled(docs, "doc_id", "text", good_documents(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group linked by near SimHash fingerprints."""
    return drop_near_duplicates(docs, "doc_id", "text")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten consecutive words of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return drop_contaminated(docs, "doc_id", "text", benchmark, "item_id", "text")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of all sources: a document taken several times is there as often."""
    return repeat_to_targets(docs, "doc_id", "text", "source")


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its shard and its position there."""
    return shard_records(docs, "doc_id", [1.0] * SHARDS)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the one before wrote."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
