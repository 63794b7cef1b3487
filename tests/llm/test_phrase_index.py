import random

import pytest

from farebox.llm import phrase_index
from farebox.llm.phrase_index import contamination, drop_contaminated
from farebox.llm.words import word_list


def plain_contamination(documents, items, length):
    """Slide every window of every item over every document."""
    found = {}
    for key, text in documents:
        words, hit, names = word_list(text), set(), set()
        for item, test in items:
            terms = word_list(test)
            size = min(length, len(terms))
            for i in range(len(terms) - size + 1 if terms else 0):
                for j in range(len(words) - size + 1):
                    if words[j : j + size] == terms[i : i + size]:
                        hit.update(range(j, j + size))
                        names.add(str(item))
        found[key] = (len(words), len(hit), sorted(names))
    return found


@pytest.mark.parametrize("items_at_once", [100, 3])
def test_matches_brute_force(spark, monkeypatch, items_at_once):
    monkeypatch.setattr(phrase_index, "ITEMS_AT_ONCE", items_at_once)
    rng = random.Random(9)

    def text(n):
        return " ".join(rng.choice(["the", "of", "Ça", "b2", "x", "rare" + str(rng.randrange(30))]) for _ in range(n))

    items = [(i, text(rng.randint(1, 25))) for i in range(9)] + [(20, None), (21, " - "), (22, "Short, one!"), (3, "x the x")]
    documents = [(i, text(60)) for i in range(30)] + [(90, None), (91, ""), (92, "short ONE"), (93, "short one the " * 40)]
    documents += [(100 + i, text(5) + ". " + (t or "").upper() + "\n" + text(5)) for i, t in items]
    df = spark.createDataFrame([(k, t, "s") for k, t in documents], "doc_id long, text string, shard string").repartition(3)
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(df, "doc_id", "text", tests, "item_id", "text", 5).collect()
    want = plain_contamination(documents, items, 5)
    assert len(got) == len(documents)
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["items"])) for r in got} == want

    clean = drop_contaminated(df, "doc_id", "text", tests, "item_id", "text", 5)
    assert clean.columns == df.columns
    assert sorted(r["doc_id"] for r in clean.collect()) == sorted(k for k, v in want.items() if not v[1])


def test_near_match_is_reported_but_is_no_hit(spark):
    terms = "alpha beta gamma delta epsilon zeta"
    df = spark.createDataFrame([(1, "zeta epsilon the gamma of delta beta alpha"), (2, "alpha " + "the " * 90 + terms[6:])], "k long, t string")
    got = contamination(df, "k", "t", spark.createDataFrame([("a", terms)], "i string, t string"), "i", "t", 6)
    assert {r["k"]: (r["n_hit"], r["near_items"]) for r in got.collect()} == {1: (0, ["a"]), 2: (0, [])}


@pytest.mark.parametrize("partitions", [1, 12])
def test_near_matches_do_not_depend_on_partitions(spark, partitions):
    terms = "alpha beta gamma delta the of"
    texts = ["delta gamma some beta alpha", "the of the of", "of the of the", "alpha beta", "gamma delta", "the of alpha", "beta"]
    df = spark.createDataFrame(list(enumerate(texts)), "k long, t string").coalesce(1)
    df = df if partitions == 1 else df.repartition(partitions, "k")
    got = contamination(df, "k", "t", spark.createDataFrame([("a", terms)], "i string, t string"), "i", "t", 6)
    assert {r["k"] for r in got.collect() if r["near_items"]} == {0}


def test_documents_without_a_key_of_their_own(spark):
    texts = [(None, "x one two three"), (None, "clean"), (1, "one two three y"), (1, "clean too")]
    df = spark.createDataFrame(texts, "k long, t string")
    got = drop_contaminated(df, "k", "t", spark.createDataFrame([("a", "one two three")], "i string, t string"), "i", "t", 3)
    assert {tuple(r) for r in got.collect()} == {(None, "clean"), (1, "clean too")}


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "k long, t string")
    items = spark.createDataFrame([], "i long, t string")
    assert contamination(documents, "k", "t", items, "i", "t").first()["n_hit"] == 0
    assert contamination(documents.limit(0), "k", "t", items, "i", "t").collect() == []
