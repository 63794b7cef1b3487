import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import hidden_markov
from farebox.llm.hidden_markov import Model, document_scores, expected_counts, log10_lifts, score_texts, tokens_of


def plain_recursions(model, codes, starts):
    """Forward and backward recursion text by text, without scaling."""
    said, moved, logs = np.zeros_like(model.lift), np.zeros((len(model.start) + 1, len(model.start))), []
    for text in np.split(codes, starts[1:]):
        lift = model.lift[text]
        forward, backward = [model.start * lift[0]], [np.ones(len(model.start))]
        for at in range(1, len(text)):
            forward.append(forward[-1] @ model.moves * lift[at])
            backward.append(model.moves @ (lift[-at] * backward[-1]))
        backward.reverse()
        total = forward[-1].sum()
        logs.append(math.log10(total))
        seen = np.array(forward) * backward / total
        np.add.at(said, text, seen)
        moved[-1] += seen[0]
        for at in range(1, len(text)):
            moved[:-1] += np.outer(forward[at - 1], lift[at] * backward[at]) * model.moves / total
    return said, moved, logs


@pytest.mark.parametrize("lengths", [[1], [7], [8, 8], [1, 30, 2, 2, 1, 17, 40], [3] * 20])
def test_chunked_recursions_equal_the_plain_ones(monkeypatch, lengths):
    monkeypatch.setattr(hidden_markov, "CHUNK", 8)
    rng = np.random.default_rng(len(lengths))
    moves = rng.random((3, 3)) + 0.1
    model = Model(np.array([0.5, 0.3, 0.2]), moves / moves.sum(axis=1, keepdims=True), rng.random((6, 3)) * 2 + 0.01)
    codes, starts = rng.integers(0, 6, sum(lengths)), np.cumsum([0, *lengths[:-1]])
    said, moved, logs = plain_recursions(model, codes, starts)
    assert np.allclose(log10_lifts(model, codes, starts), logs)
    got_said, got_moved = expected_counts(model, codes, starts)
    assert np.allclose(got_said, said) and np.allclose(got_moved, moved)


def made_up_languages():
    """Made-up texts for the test, in two languages without common words."""
    rng = np.random.default_rng(4)
    return [
        (i, " ".join(f"{'ab'[i % 2]}{w}" for w in rng.zipf(1.5, 60) % 50)) for i in range(400)
    ]


def test_held_out_texts_are_likelier_than_by_single_words(spark):
    df = spark.createDataFrame(made_up_languages(), "doc_id long, text string").repartition(3)
    got = score_texts(df, "doc_id", "text", F.col("doc_id") % 5 == 0).collect()
    held = [r for r in got if r["held_out"]]
    assert len(got) == 400 and len(held) == 80
    # Knowing the language halves the words to choose from at every place.
    assert all(r["score"] - r["base_score"] > 0.8 * 60 * math.log10(2) - 1 for r in held)
    assert abs(sum(r["score"] for r in got) - sum(
        r["score"] for r in score_texts(df.coalesce(1), "doc_id", "text", F.col("doc_id") % 5 == 0).collect()
    )) < 1e-6


def test_odd_rows(spark):
    rows = [(1, "one two"), (1, "one two"), (None, "three"), (4, None), (5, ""), (6, "word " * 300_000)]
    df = spark.createDataFrame([(k, t, 1.0) for k, t in rows], "doc_id long, text string, score double")
    got = {r["doc_id"]: r for r in score_texts(df, "doc_id", "text", F.col("doc_id") == 5).collect()}
    assert {k: r["n_tokens"] for k, r in got.items()} == {1: 3, None: 2, 4: 1, 5: 1, 6: 300_001}
    assert got[5]["held_out"] and got[5]["n_known"] == 1 and got[5]["train_tokens"] == 3 + 3 + 2 + 1 + 300_001
    nothing = score_texts(df, "doc_id", "text", F.lit(True)).collect()
    assert all((r["n_known"], r["train_tokens"], r["base_score"]) == (0, 0, 0.0) and abs(r["score"]) < 1e-9 for r in nothing)
    assert score_texts(df.limit(0), "doc_id", "text", F.lit(None).cast("boolean")).count() == 0


def test_documents_by_single_words(spark, small_dir):
    texts = {r["doc_id"]: tokens_of(r["text"]) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    held = {i for i in texts if crc32(str(i).encode()) % 7 == 2}
    counts = Counter(t for i, tokens in texts.items() if i not in held for t in tokens)
    tokens, words = sum(counts.values()), len(counts)
    got = document_scores(spark, small_dir).collect()
    assert {r["doc_id"] for r in got} == set(texts) and {r["doc_id"] for r in got if r["held_out"]} == held
    for r in got:
        own = texts[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), tokens)
        assert math.isclose(r["base_score"], sum(math.log10((counts[t] + 1) / (tokens + words + 1)) for t in own), rel_tol=1e-9)
