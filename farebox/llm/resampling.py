"""Quality filtering by importance resampling.

Two hashed n-gram models, one of known good texts and one of the whole corpus,
give every document the weight of being good rather than ordinary; a Gumbel
top-k draw then samples documents by weight, without replacement.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from farebox.session import Workspace

BUCKETS = 1 << 20
CHUNK = 1 << 12
# Labelled good texts the target model is fitted on, at most.
TARGET_SAMPLE = 100_000
# N-grams expected fewer times than this among the good texts carry no weight.
LEAST_EXPECTED = 5.0
# Differences of the models up to this log ratio count as noise.
NOISE = 1.5
# Lowest weight of a document that looks like the target.
LEAST_WEIGHT = -0.35
# Scale of the weights against the Gumbel noise of the draw.
TEMPERATURE = 0.02

# Words in their own case, and runs of punctuation.
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\x00-\x200-9A-Za-z\x80-\xff]+")


def ngram_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of a text's n-grams: its tokens, and in bucket 0 every pair
    of a token with itself, so that stuttering text stands out.  Other pairs
    are left out: they are too rare to tell good text from bad."""
    tokens = TOKEN.findall(text.encode("utf-8", "replace")) if text else []
    words = np.fromiter(map(crc32, tokens), np.int64, len(tokens)) % (BUCKETS - 1) + 1
    return np.concatenate([words, np.zeros(np.count_nonzero(words[:-1] == words[1:]), np.int64)])


def count_ngrams(df: DataFrame, text: str, is_target: str) -> np.ndarray:
    """Bucket counts of all texts and of the target texts, as a (2, BUCKETS) array.

    Every task counts into two arrays and hands them on in chunks, which are
    added up in two steps, so what meets in one task stays small.  The result
    has a fixed size, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, target in zip(batch.column(0), batch.column(1).to_pylist()):
                buckets = ngram_buckets(text.as_py())
                np.add.at(counts, (0, buckets), 1)
                if target:
                    np.add.at(counts, (1, buckets), 1)
        rows = counts.reshape(-1, CHUNK)
        filled = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(filled.astype(np.int32)), pa.array([TaskContext.get().partitionId() % 64] * len(filled), pa.int32()),
             pa.array(list(rows[filled]), pa.list_(pa.int64()))],
            names=["chunk", "part", "counts"],
        )

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.asarray(c.values, np.int64).reshape(-1, CHUNK).sum(axis=0) for c in group["counts"].chunks)
        return pa.table({
            "chunk": group["chunk"][:1].cast(pa.int32()), "part": group["part"][:1].cast(pa.int32()),
            "counts": pa.array([total], pa.list_(pa.int64())),
        })

    schema = "chunk int, part int, counts array<long>"
    partial = df.select(text, is_target).mapInArrow(count, schema)
    partial = partial.groupBy("chunk", "part").applyInArrow(add, schema)
    counts = np.zeros((2 * BUCKETS // CHUNK, CHUNK), np.int64)
    for row in partial.groupBy("chunk").applyInArrow(add, schema).toArrow().to_batches():
        for chunk, values in zip(row.column("chunk").to_pylist(), row.column("counts")):
            counts[chunk] = np.asarray(values.values)
    return counts.reshape(2, BUCKETS)


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Per bucket, how much likelier an n-gram is in target text than in the
    corpus.  The typical n-gram of the target gets 0, so weights do not grow
    with length; rare n-grams and small differences do not count."""
    corpus, target = counts.astype(np.float64)
    ratios = np.zeros(BUCKETS)
    if not target.sum():
        return ratios.astype(np.float32)
    expected = corpus / corpus.sum() * target.sum()
    known = expected >= LEAST_EXPECTED
    if known.any():
        logs = np.log((target[known] + 1) / (expected[known] + 1))
        order = np.argsort(logs)
        mass = np.cumsum(target[known][order])
        logs -= logs[order][np.searchsorted(mass, mass[-1] / 2)]
        ratios[known] = np.sign(logs) * np.maximum(np.abs(logs) - NOISE, 0)
    return ratios.astype(np.float32)


def importance_weight(text: Column, ratios: np.ndarray, spark: SparkSession) -> Column:
    """Sum of a text's log ratios over the root of its number of n-grams, which
    is what the noise of such a sum grows with; 0 for an empty text."""
    shared = spark.sparkContext.broadcast(ratios)

    @arrow_udf("double")
    def weight(texts: pa.Array) -> pa.Array:
        found = (ngram_buckets(t.as_py()) for t in texts)
        return pa.array((float(shared.value[b].sum(dtype=np.float64)) / max(len(b), 1) ** 0.5 for b in found), pa.float64())

    return weight(text)


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The exact k-th largest value, by counting rows per range and looking
    closer at the range that holds it; never sorts or collects the rows."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    bins = 1024
    while low < high:
        width = (high - low) / bins
        if width == 0 or low + width == low:
            break
        inside = df.filter(F.col(column).between(low, high))
        number = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        ranges = inside.groupBy(number.alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")
        ).orderBy(F.desc("bin")).collect()
        for r in ranges:
            if r["n"] >= k:
                low, high = r["low"], r["high"]
                break
            k -= r["n"]
    return high


def fit_ratios(df: DataFrame, key: str, text: str, good: DataFrame) -> np.ndarray:
    """Log ratios of the two models: ``good`` holds keys of known good documents,
    of which at most ``TARGET_SAMPLE`` (lowest hashes first) fit the target
    model; the corpus model counts every document."""
    sample = good.select(F.col(key).alias("__good")).distinct().orderBy(F.xxhash64("__good")).limit(TARGET_SAMPLE)
    marked = df.join(F.broadcast(sample), F.col(key) == F.col("__good"), "left").withColumn(
        "__is_target", F.col("__good").isNotNull()
    )
    return log_ratios(count_ngrams(marked, text, "__is_target"))


def gumbel_draw(weight: Column, key: str) -> Column:
    """Weight over temperature plus Gumbel noise from a hash of the key."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(11)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return weight / TEMPERATURE - F.log(-F.log(uniform))


def lowest_draw(weighed: DataFrame, least_weight: float) -> float:
    """The draw down to which the sample reaches; infinite if it is empty."""
    size = weighed.filter(F.col("weight") >= least_weight).count()
    return kth_largest(weighed, "draw", size) if size else math.inf


def resample(
    df: DataFrame, key: str, text: str, good: DataFrame, columns: list[str], least_weight: float = LEAST_WEIGHT
) -> DataFrame:
    """Sample documents by importance: their ``columns``, ``weight`` and ``draw``
    (in place of columns of these names).

    The sample has as many documents as weigh at least ``least_weight``, and
    takes the highest draws, so reruns agree and documents near the limit are
    chosen by chance.  Without ``good`` documents all weights are 0 and
    everything stays.  Rows tied at the limit all stay.  The ``columns`` are
    stored with the weights, so name narrow ones only; ``keep_resampled``
    returns whole rows.
    """
    weight = importance_weight(F.col(text), fit_ratios(df, key, text, good), df.sparkSession)
    # The draw reads the key, which need not be among the columns.
    others = [c for c in columns if c not in ("weight", "draw")]
    weighed = df.select(*others, F.col(key).alias("__key"), weight.alias("weight"))
    weighed = Workspace(df.sparkSession, "resample").save(
        weighed.withColumn("draw", gumbel_draw(F.col("weight"), "__key")).drop("__key"), "weighed"
    )
    return weighed.filter(F.col("draw") >= lowest_draw(weighed, least_weight))


def keep_resampled(
    df: DataFrame, key: str, text: str, good: DataFrame, least_weight: float = LEAST_WEIGHT
) -> DataFrame:
    """The rows of ``df`` that ``resample`` takes, unchanged.

    Only weights and draws are stored to find the limit; the texts are weighed
    once more against it as they are read, which costs less than storing or
    shuffling them.
    """
    weight = importance_weight(F.col(text), fit_ratios(df, key, text, good), df.sparkSession)
    weighed = df.select(F.col(key).alias("__key"), weight.alias("weight"))
    weighed = Workspace(df.sparkSession, "resample").save(
        weighed.select("weight", gumbel_draw(F.col("weight"), "__key").alias("draw")), "weighed"
    )
    return df.filter(gumbel_draw(weight, key) >= lowest_draw(weighed, least_weight))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the documents labelled good and not toxic."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet").filter("quality = 1 and toxic = 0").select("doc_id")


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that importance resampling keeps, with weight and draw."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return resample(documents, "doc_id", "text", good_documents(spark, tables_dir), ["doc_id"])
