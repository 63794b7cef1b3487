"""Nearest neighbours by cosine over randomly rotated one-bit codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import Workspace

ROTATION_SEED = 5
# Queries one broadcast holds, and those estimated in one matrix product.
QUERIES_AT_ONCE = 10_000
QUERIES_PER_PRODUCT = 256
# Standard errors an estimate may be off before a neighbour is missed.
ERROR_WIDTH = 2.5
FIRST_LOOK = 32


def usable(vector: Column) -> Column:
    """Neither NULL nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def rotation(dimensions: int) -> np.ndarray:
    """The same random orthogonal matrix everywhere."""
    gauss = np.random.default_rng(ROTATION_SEED).standard_normal((dimensions, dimensions))
    q, r = np.linalg.qr(gauss)
    return q * np.sign(np.diag(r))


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, dimensions)


def encode(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Add to (id, vector) the packed signs of the rotated unit vector, and
    ``agreement``, its inner product with the unit vector of those signs."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(dimensions)
        for batch in batches:
            values = matrix(batch.column("vector"), dimensions)
            turned = values / np.linalg.norm(values, axis=1, keepdims=True) @ turn
            packed = np.packbits(turned > 0, axis=1)
            agreement = np.abs(turned).sum(axis=1) / dimensions**0.5
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in packed], pa.binary()), pa.array(agreement)],
                names=["id", "vector", "code", "agreement"],
            )

    kinds = dict(vectors.dtypes)
    return vectors.mapInArrow(codes, f"id {kinds['id']}, vector {kinds['vector']}, code binary, agreement double")


class Nearest:
    """The ``k`` best candidates so far of each query of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms = np.linalg.norm(vectors, axis=1)
        self.turned = (vectors / self.norms[:, None] @ rotation(vectors.shape[1])).astype(np.float32)
        self.best = [(np.zeros(0), np.zeros(0, ids.dtype)) for _ in ids]

    def rerank(self, query: int, ids: np.ndarray, values: np.ndarray, norms: np.ndarray) -> None:
        """Take exact cosines of some candidates; ties go to the smaller id."""
        scores = (values * self.vectors[query]).sum(axis=1) / (norms * self.norms[query])
        scores = np.concatenate([self.best[query][0], scores])
        ids = np.concatenate([self.best[query][1], ids])
        order = np.lexsort((ids, -scores))[: self.k]
        self.best[query] = scores[order], ids[order]

    def scan(self, ids: np.ndarray, values: np.ndarray, codes: np.ndarray, agreement: np.ndarray) -> None:
        """Estimate every cosine from the codes.  A first look at the best
        estimates sets the bar; whatever may pass it within its error bound is
        compared exactly."""
        dimensions = values.shape[1]
        signs = np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32) * 2 - 1
        signs /= (agreement * dimensions**0.5).astype(np.float32)[:, None]
        error = ERROR_WIDTH * np.sqrt(np.maximum(1 / agreement**2 - 1, 0) / max(dimensions - 1, 1))
        norms = np.linalg.norm(values, axis=1)
        for at in range(0, len(self.ids), QUERIES_PER_PRODUCT):
            estimates = self.turned[at : at + QUERIES_PER_PRODUCT] @ signs.T
            for query, estimate in enumerate(estimates, at):
                open_ = ids != self.ids[query]
                first = np.argpartition(-estimate, FIRST_LOOK)[:FIRST_LOOK] if len(ids) > FIRST_LOOK else np.arange(len(ids))
                first = first[open_[first]]
                self.rerank(query, ids[first], values[first], norms[first])
                open_[first] = False
                bar = self.best[query][0][-1] if len(self.best[query][0]) == self.k else -np.inf
                rest = np.flatnonzero(open_ & (estimate + error >= bar))
                if rest.size:
                    self.rerank(query, ids[rest], values[rest], norms[rest])


def search(index: DataFrame, queries: list, dimensions: int, k: int) -> DataFrame:
    """Each task's ``k`` nearest candidates of every query."""
    shared = index.sparkSession.sparkContext.broadcast(
        (np.array([q["id"] for q in queries]), np.array([q["vector"] for q in queries], np.float64))
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Nearest(*shared.value, k)
        for batch in batches:
            if len(batch):
                nearest.scan(
                    np.asarray(batch.column("id")), matrix(batch.column("vector"), dimensions),
                    np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(batch), -1),
                    np.asarray(batch.column("agreement")),
                )
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(nearest.ids, [len(s) for s, _ in nearest.best])),
            pa.array(np.concatenate([i for _, i in nearest.best])),
            pa.array(np.concatenate([s for s, _ in nearest.best])),
        ], names=["query_id", "id", "score"])

    kind = dict(index.dtypes)["id"]
    return index.mapInArrow(scan, f"query_id {kind}, id {kind}, score double")


def nearest_neighbours(df: DataFrame, key: str, vector: str, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, key, score): the ``k`` rows nearest to each query row by
    cosine, ties to the smaller key; a row is no neighbour of its own.

    Every row is encoded in 64 times less room than its doubles.  Queries go in
    blocks past all codes; only rows whose error bound reaches a query's k-th
    best exact cosine are compared exactly, where they lie.  Rows with a NULL
    key, vectors that are NULL, zero or hold a NULL or non-finite component,
    and vectors of an uncommon length take no part.
    """
    work = Workspace(df.sparkSession, "vectors")
    rows = df.filter(F.col(key).isNotNull() & usable(F.col(vector)))
    common = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimensions = common["n"] if common else 1
    rows = rows.filter(F.size(vector) == dimensions)
    index = work.save(encode(rows.select(F.col(key).alias("id"), F.col(vector).alias("vector")), dimensions), "index")
    queries = rows.filter(is_query).select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    blocks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    found = None
    for number in range(blocks):
        block = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).collect()
        if block:
            part = work.save(search(index, block, dimensions, k), f"found-{number}")
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = index.select(F.col("id").alias("query_id"), "id", F.lit(0.0).alias("score")).limit(0)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score"
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(embeddings, "vec_id", "embedding", F.col("vec_id") % 50 == 0)
