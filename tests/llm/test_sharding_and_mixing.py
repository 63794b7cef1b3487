from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from farebox.llm import totals
from farebox.llm.mixing import mix_sources, repeat_to_targets, source_targets
from farebox.llm.sharding import rendezvous_shard, shard_records


def test_a_new_shard_takes_records_only_into_itself(spark):
    keys = spark.range(5000).select(
        "id", rendezvous_shard(F.col("id"), [1.0] * 16).alias("before"), rendezvous_shard(F.col("id"), [1.0] * 17).alias("after")
    ).collect()
    moved = [r for r in keys if r["before"] != r["after"]]
    assert {r["after"] for r in moved} == {16}
    assert 200 < len(moved) < 400
    assert all(230 < n < 400 for n in Counter(r["before"] for r in keys).values())


def test_weights_attract_keys(spark):
    shards = spark.range(6000).select(rendezvous_shard(F.col("id"), [1.0, 2.0]).alias("s"))
    assert 0.62 < shards.filter("s = 1").count() / 6000 < 0.71
    with pytest.raises(ValueError):
        rendezvous_shard(F.lit(1), [1.0, 0.0])


@pytest.mark.parametrize("rows_per_cell", [10_000, 16])
def test_slots_are_gapless(spark, monkeypatch, rows_per_cell):
    monkeypatch.setattr(totals, "ROWS_PER_CELL", rows_per_cell)
    rows = [(i, i % 7) for i in range(900)] + [(None, 1), (None, 1), (5, 5), (5, 5)]
    got = shard_records(spark.createDataFrame(rows, "k long, x long"), "k", [1.0] * 4, ["x"])
    assert got.columns == ["k", "x", "shard", "slot"]
    slots = defaultdict(list)
    for r in got.collect():
        slots[r["shard"]].append(r["slot"])
    assert sum(map(len, slots.values())) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_records(spark.createDataFrame([], "k long"), "k", [1.0]).collect() == []


def plain_targets(sizes, weights=(5, 2, 1), cap=3):
    """Pour the total out by weight, cap, and pour what runs over again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full, left = {}, set(), float(sum(sizes.values()))
    while True:
        level = left / sum(weight[s] for s in names if s not in full)
        over = [s for s in names if s not in full and weight[s] * level > cap * sizes[s]]
        if not over:
            return target | {s: weight[s] * level for s in names if s not in full}
        for s in over:
            target[s] = cap * sizes[s]
            left -= target[s]
            full.add(s)


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 10, "c": 1000, "é": 20, None: 7}, {"a": 3}, {"B": 50, "a": 1, "c": 1, "d": 900},
])
def test_targets(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(df, "source").collect()}
    assert got == pytest.approx(plain_targets(sizes))


@pytest.mark.parametrize("rows_per_cell", [10_000, 16])
def test_mix_meets_its_targets(spark, monkeypatch, rows_per_cell):
    monkeypatch.setattr(totals, "ROWS_PER_CELL", rows_per_cell)
    rows = [(i, "hot" if i % 3 else f"s{i % 5}", 1 + i % 9) for i in range(2000)] + [(3000 + i, None, 5) for i in range(40)]
    rows += [(4000, "s1", 0), (4000, "s1", 0), (4001, None, 3), (4001, None, 3)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mix_sources(df, "doc_id", "source", "size")
    got = mixed.collect()
    assert len(got) == len(rows)
    assert all(0 <= r["copies"] <= 3 for r in got)
    assert {r["copies"] for r in got if r["size"] == 0} == {1}
    taken, target = Counter(), {}
    for r in got:
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert sum(taken.values()) <= sum(s for _, _, s in rows)
    assert all(abs(taken[s] - t) <= 20 for s, t in target.items())
    again = mix_sources(df.repartition(5), "doc_id", "source", "size").collect()
    assert sorted((r["doc_id"], r["copies"]) for r in got) == sorted((r["doc_id"], r["copies"]) for r in again)


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mix_sources(empty, "doc_id", "source", "size").collect() == []
    no_words = spark.createDataFrame([(1, "a", 0)], "doc_id long, source string, size long")
    assert [r["copies"] for r in mix_sources(no_words, "doc_id", "source", "size").collect()] == [1]


@pytest.mark.parametrize("rows_per_cell", [10_000, 16])
def test_documents_are_repeated_as_the_mix_says(spark, monkeypatch, rows_per_cell):
    monkeypatch.setattr(totals, "ROWS_PER_CELL", rows_per_cell)
    rows = [(i, "w " * (1 + i % 9), "hot" if i % 3 else f"s{i % 5}", "x") for i in range(1500)]
    rows += [(None, "a b", None, "x"), (None, "c d e", None, "x"), (9000, " ", "blank", "x"), (9001, None, "s1", "x"), (9001, None, "s1", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    repeated = repeat_to_targets(df, "doc_id", "text", "source")
    assert repeated.columns == df.columns
    got = Counter((r["doc_id"], r["text"]) for r in repeated.collect())

    sized = df.select(F.xxhash64("doc_id", "text").alias("document"), "doc_id", "text", "source", F.size(F.expr(
        "filter(split(coalesce(text, ''), ' '), w -> w <> '')")).cast("long").alias("size"))
    want = Counter()
    for r in mix_sources(sized, "document", "source", "size").collect():
        want[r["doc_id"], r["text"]] += r["copies"]
    assert got == +want
    assert len(set(got.values())) > 1


def test_exact_repeats_are_taken_together(spark):
    df = spark.createDataFrame([(1, "a b", "s")] * 3 + [(2, "c", "t")], "doc_id long, text string, source string")
    got = Counter(r["doc_id"] for r in repeat_to_targets(df, "doc_id", "text", "source").collect())
    assert got[1] % 3 == 0
