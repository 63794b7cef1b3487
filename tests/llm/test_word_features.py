import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from farebox.llm.word_features import WORD, benchmark_like_documents, resembling, word_buckets


def runs_of(text, longest_run):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [
        crc32(" ".join(words[at : at + n]).encode()) for n in range(1, longest_run + 1) for at in range(len(words) - n + 1)
    ]


def expected(rows, target, longest_run, buckets, least_words, percent):
    """key, n_features, weight, score and rank of each row, word by word."""
    found = [(key, *runs_of(text, longest_run)) for key, text in rows]
    s = Counter(f % buckets for _, _, features in found for f in features)
    t = Counter(f % buckets for text in target for f in runs_of(text, longest_run)[1])
    both = (sum(t.values()) + buckets, sum(s.values()) + buckets)
    gains = [math.floor(1000 * math.log((t[b] + 1) * both[1] / ((s[b] + 1) * both[0]))) for b in range(buckets)]
    scored = []
    for key, n_words, features in found:
        weight = sum(gains[f % buckets] for f in features)
        h = int(sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored.append((n_words < least_words, -(weight + noise), key or 0, len(features), weight))
    scored.sort()
    drawn = sum(not short for short, *_ in scored) * percent // 100
    return sorted(
        (key, n, weight, -score, place if place <= drawn else 0)
        for place, (_, score, key, n, weight) in enumerate(scored, 1)
    )


def test_word_runs():
    splitter = Split(Regex(WORD), "removed", invert=True)
    for text in (None, "", " ,", "One TWO_three É日!x", "a" * 100_000 + " b" * 50_000):
        n, buckets = word_buckets(text, splitter, 3, 997)
        words, features = runs_of(text, 3)
        assert (n, buckets.tolist()) == (words, [f % 997 for f in features])


@pytest.mark.parametrize("longest_run", [1, 2])
def test_against_the_plain_version(spark, longest_run):
    rows = [(i, " ".join(f"w{i * j % 13}" for j in range(i % 9))) for i in range(60)]
    rows += [(7, rows[7][1]), (None, "w1 w2 w3 w4"), (90, None), (91, "")]
    df = spark.createDataFrame([(k, t, "mine") for k, t in rows], "doc_id long, text string, weight string").repartition(5)
    target = ["w1 w2 w3", None, "w5 W5"]
    got = resembling(df, "doc_id", "text", spark.createDataFrame([(t,) for t in target], "text string"), "text", longest_run, 50, 3, 40)
    assert sorted(
        (r["doc_id"] or 0, r["n_features"], r["weight"], r["score"], r["rank"] or 0) for r in got.collect()
    ) == expected(rows, target, longest_run, 50, 3, 40)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b c")], none.schema)
    assert resembling(none, "doc_id", "text", one, "text").count() == 0
    assert [r["rank"] for r in resembling(one, "doc_id", "text", none, "text").collect()] == [None]


def test_documents(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    got = benchmark_like_documents(spark, small_dir)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((*r[:4], r["rank"] or 0) for r in got.collect()) == expected(rows, target, 1, 10_000, 20, 10)
