import random

from pyspark.sql import functions as F

from farebox.llm.resampling import keep_resampled, kth_largest, resample


def test_kth_largest_is_exact(spark):
    rng = random.Random(1)
    values = [rng.gauss(0, 1) for _ in range(3000)] + [0.25] * 500 + [1e9, -1e9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ordered = sorted(values, reverse=True)
    for k in (1, 2, 700, 1500, len(values)):
        assert kth_largest(df, "x", k) == ordered[k - 1]


def made_up_corpus():
    """Made-up texts for the test: plain ones, shouted ones, stuttering ones and
    plain ones with two insults each."""
    rng = random.Random(2)
    words = [f"word{i}" for i in range(60)]
    rows = []
    for i in range(900):
        text = [rng.choice(words) for _ in range(80)]
        kind = ("plain", "plain", "plain", "plain", "plain", "plain", "loud", "stutter", "insult")[i % 9]
        if kind == "loud":
            text = [w.upper() + "!!" for w in text]
        elif kind == "stutter":
            text = text[:1] * 80
        elif kind == "insult":
            text[10], text[50] = "nitwit", "nitwit"
        rows.append((i, " ".join(text), kind))
    return rows


def test_keeps_good_texts_and_rejects_the_others(spark):
    rows = made_up_corpus()
    df = spark.createDataFrame([*rows, (5000, None, "none"), (5001, "", "none")], "doc_id long, text string, weight_class string")
    good = spark.createDataFrame([(i,) for i, _, kind in rows if kind == "plain" and i % 2], "doc_id long")
    kept = {r["doc_id"]: r["weight_class"] for r in resample(df, "doc_id", "text", good, df.columns).collect()}
    plain = [i for i, _, kind in rows if kind == "plain"]
    assert sum(i in kept for i in plain) >= 0.99 * len(plain)
    assert sum(kind not in ("plain", "none") for kind in kept.values()) <= 3
    again = resample(df.repartition(4), "doc_id", "text", good, ["doc_id"])
    assert sorted(r["doc_id"] for r in again.collect()) == sorted(kept)
    whole = keep_resampled(df.withColumn("weight", F.lit("mine")), "doc_id", "text", good)
    assert {r["doc_id"]: r["weight"] for r in whole.collect()} == dict.fromkeys(kept, "mine")


def test_without_labels_or_rows(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "d")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long")
    assert resample(df, "doc_id", "text", none, ["doc_id"]).count() == 3
    assert resample(df.limit(0), "doc_id", "text", none, ["doc_id"]).count() == 0
    assert keep_resampled(df, "doc_id", "text", none).count() == 3
    assert keep_resampled(df.limit(0), "doc_id", "text", none).count() == 0
