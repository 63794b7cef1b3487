"""Drawing documents that resemble a target, by hashed runs of words.

A regular expression splits texts into words with their offsets.  Windows over
these offsets are the features, counted in buckets for the target and for the
whole corpus.  Buckets that the target fills more than the corpus does speak for
a document; noise drawn from its key lets others in too.
"""

from __future__ import annotations

import math
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from farebox.llm.totals import global_rank
from farebox.session import Workspace

# Digits, letters and everything outside ASCII, in texts without capitals.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
LONGEST_RUN = 1
SEED = 2024
LEAST_WORDS = 20
DRAWN_PERCENT = 10


def word_buckets(text: str | None, splitter: Split, longest_run: int, buckets: int) -> tuple[int, np.ndarray]:
    """A text's number of words, and the bucket of each run of up to
    ``longest_run`` words joined by one space: a window from the offset where
    one word starts to that where the same or a later one ends."""
    lowered = text.encode("utf-8", "replace").lower().decode() if text else ""
    words = [word.encode() for word, _ in splitter.pre_tokenize_str(lowered)] if lowered else []
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]]
    found = [crc32(joined[a : b - 1]) for more in range(longest_run) for a, b in zip(starts, ends[more:])]
    return len(words), np.array(found, np.int64) % buckets


def feature_buckets(text: Column, longest_run: int, buckets: int) -> Column:
    @arrow_udf("struct<n_words: long, buckets: array<int>>")
    def split(texts: pa.Array) -> pa.Array:
        splitter = Split(Regex(WORD), "removed", invert=True)
        rows = [word_buckets(value.as_py(), splitter, longest_run, buckets) for value in texts]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in rows], pa.int64()), pa.array([b.astype(np.int32) for _, b in rows], pa.list_(pa.int32()))],
            names=["n_words", "buckets"],
        )

    return split(text)


def histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds; tasks add up their own first, and
    one row per bucket reaches the driver."""
    counts = np.zeros(buckets, np.int64)
    found = features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().toArrow()
    counts[found["bucket"].to_numpy()] = found["count"].to_numpy()
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target
    than in the corpus, one feature added to every bucket of both."""
    all_target, all_corpus = int(target.sum()) + len(target), int(corpus.sum()) + len(corpus)
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
        for t, s in zip(target.tolist(), corpus.tolist())
    ], np.int64)


def summed_gains(found: Column, gains: np.ndarray, spark: SparkSession) -> Column:
    shared = spark.sparkContext.broadcast(gains)

    @arrow_udf("long")
    def summed(texts: pa.Array) -> pa.Array:
        ends = np.cumsum(pc.list_value_length(texts).to_numpy())
        total = np.concatenate([[0], np.cumsum(shared.value[texts.flatten().to_numpy()])])
        return pa.array(np.diff(total[ends], prepend=0), pa.int64())

    return summed(found)


def resembling(
    df: DataFrame,
    key: str,
    text: str,
    target: DataFrame,
    target_text: str,
    longest_run: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    least_words: int = LEAST_WORDS,
    drawn_percent: int = DRAWN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Per row of ``df``: its ``key``, ``n_words``, ``n_features``, ``weight`` (its
    buckets' gains), ``score`` (weight and noise from the key) and ``rank``.

    Of the texts with at least ``least_words`` words, the given percentage with
    the highest scores is drawn and ranked from 1; the others have no rank.  Ties
    go to the smaller key.  NULL and empty texts have no features and weight 0;
    repeated rows count and are drawn each for itself, NULL keys share one draw.
    """
    spark = df.sparkSession
    work = Workspace(spark, "word-features")
    features = work.save(
        df.select(F.col(key).alias("key"), feature_buckets(F.col(text), longest_run, buckets).alias("f")).select("key", "f.*"),
        "features",
    )
    wanted = target.select(feature_buckets(F.col(target_text), longest_run, buckets).alias("f")).select("f.buckets")
    gains = bucket_gains(histogram(wanted, buckets), histogram(features, buckets))

    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(hashed, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(2**32))
    noise = F.floor(F.lit(-1000) * F.log(-F.log(uniform)))
    scored = features.select(
        "key", "n_words", F.size("buckets").cast("long").alias("n_features"),
        summed_gains(F.col("buckets"), gains, spark).alias("weight"),
    ).withColumn("score", F.col("weight") + noise).withColumn("short", F.col("n_words") < least_words)
    placed = global_rank(scored, [F.col("short"), F.desc("score"), F.col("key"), F.col("n_words")], "place", work)
    drawn = features.filter(F.col("n_words") >= least_words).count() * drawn_percent // 100
    return placed.select(
        F.col("key").alias(key), "n_words", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    )


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's resemblance to the benchmark, and its rank if drawn."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return resembling(documents, "doc_id", "text", benchmark, "text").select("doc_id", "n_features", "weight", "score", "rank")
