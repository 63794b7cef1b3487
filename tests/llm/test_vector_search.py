import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import vector_search
from farebox.llm.vector_search import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


@pytest.mark.parametrize("queries_at_once", [10_000, 20])
def test_recall_and_scores(spark, monkeypatch, queries_at_once):
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", queries_at_once)
    vectors = np.random.default_rng(3).standard_normal((1500, 48)).astype(np.float32)
    vectors[7] = vectors[1200] = vectors[30]
    df = spark.createDataFrame([(i, v.tolist(), "r") for i, v in enumerate(vectors)], SCHEMA).repartition(4)
    got = {}
    for r in nearest_neighbours(df, "vec_id", "embedding", F.col("vec_id") % 30 == 0).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    cosines = unit @ unit.T
    np.fill_diagonal(cosines, -2)
    right = 0
    for query in range(0, 1500, 30):
        assert sorted(got[query]) == [1, 2, 3, 4, 5]
        nearest = np.lexsort((np.arange(1500), -cosines[query].round(12)))[:5]
        right += len(set(nearest) & {v for v, _ in got[query].values()})
        for vec_id, score in got[query].values():
            assert score == pytest.approx(cosines[query, vec_id], abs=1e-12)
    assert right / 250 >= 0.98
    assert [got[30][rank][0] for rank in (1, 2)] == [7, 1200]


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.1]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]),
            (6, [None, 1.0]), (7, []), (8, [1.0, 2.0, 3.0]), (9, [-1.0, 0.0]), (None, [1.0, 0.0])]
    df = spark.createDataFrame([(i, v, "r") for i, v in rows], SCHEMA)
    got = nearest_neighbours(df, "vec_id", "embedding", F.lit(True)).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in got} == {(0, 1, 1), (0, 2, 9), (1, 1, 0), (1, 2, 9), (9, 1, 1), (9, 2, 0)}
    assert nearest_neighbours(df.limit(0), "vec_id", "embedding", F.lit(True)).collect() == []
