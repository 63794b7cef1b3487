import random
from collections import Counter

import pytest

from farebox.llm.line_templates import drop_recurring_lines

SCHEMA = "doc_id long, text string, line string"


def cleaned(spark, texts, **limits):
    df = spark.createDataFrame([(i, t, "mine") for i, t in texts], SCHEMA)
    got = drop_recurring_lines(df, "doc_id", "text", **limits)
    assert got.columns == [*df.columns, "n_lines", "n_recurring", "n_dropped"]
    return got.collect()


def test_lines_with_variable_fields_share_a_template(spark):
    names = ["Ann", "Bo", "Cy", "Di"]
    texts = [(i, f"{name} alone {name.upper()} wrote {name * 2}\nPosted on 2020-01-0{i} at the city desk by {name} for all our many readers today")
             for i, name in enumerate(names)]
    got = cleaned(spark, texts, template_documents=2)
    assert sum(r["n_dropped"] for r in got) == 3 and all(r["n_recurring"] == 1 for r in got)
    for r in got:
        assert r["text"] == dict(texts)[r["doc_id"]].split("\n")[0] or r["n_dropped"] == 0


@pytest.mark.parametrize("n_names, n_cities", [(1, 2), (2, 2), (3, 1), (12, 12)])
def test_fields_are_recognised_in_few_and_in_many_documents(spark, n_names, n_cities):
    fields = [(f"N{chr(97 + i)}", f"C{chr(97 + j)}") for i in range(n_names) for j in range(n_cities)]
    got = cleaned(spark, [
        (i, f"This story was written by {name} and first appeared in our {city} edition for all readers")
        for i, (name, city) in enumerate(fields)
    ], template_documents=2)
    assert sum(r["n_dropped"] for r in got) == len(fields) - 1 and all(r["n_recurring"] == 1 for r in got)


def test_a_frequent_value_is_a_field_too(spark):
    names = ["Ann"] * 9 + ["Ben"]
    got = cleaned(spark, [(i, f"This story was written by {name} in town{chr(97 + i)} for all readers") for i, name in enumerate(names)])
    assert sum(r["n_dropped"] for r in got) == 9


def test_a_long_passage_survives_once(spark):
    passage = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    got = cleaned(spark, [(i, f"alpha{chr(97 + i)} beta gamma delta epsilon\n{passage}\n{passage}") for i in range(6)])
    assert sorted(r["text"].count(passage) for r in got) == [0, 0, 0, 0, 0, 2]


def test_what_does_not_recur_stays(spark):
    texts = [(1, "Yes.\none two three four\none two three four"), (2, "Yes.\none two three five six"), (3, None), (4, ""),
             (5, "one two three " + "long " * 50_000), (6, "a repeated row is one document"), (6, "a repeated row is one document")]
    got = cleaned(spark, texts)
    assert sorted((r["doc_id"], r["text"], r["n_dropped"]) for r in got if r["text"] is not None) == sorted(
        (i, t, 0) for i, t in texts if t is not None
    )
    assert [r["n_lines"] for r in got if r["text"] is None] == [0]
    assert cleaned(spark, []) == []


def test_shared_lines_recur_whatever_their_numbers_and_short_ones_in_many_documents(spark):
    texts = [(i, f"own{chr(97 + i)} words of this text\n\nCopyright 2024 Example Inc\nRead more" + "\nYes." * (i < 6)) for i in range(8)]
    got = cleaned(spark, texts)
    assert sorted(r["n_dropped"] for r in got) == [0] + [2] * 7
    assert all(r["text"].split("\n")[:2] == t.split("\n")[:2] for r in got for i, t in texts if i == r["doc_id"])
    assert sum("Yes." in r["text"] for r in got) == 6


def test_prose_that_differs_in_a_word_stays(spark):
    texts = [(i, f"The river rose by two metres on {day} night") for i, day in enumerate(("Monday", "Friday"))]
    assert sorted((r["doc_id"], r["text"]) for r in cleaned(spark, texts)) == texts


@pytest.mark.parametrize("line", ["{} wrote this story for the readers of our paper", "By {} Smith for all of the readers of our paper"])
def test_fields_at_the_start_of_a_line(spark, line):
    texts = [(i, line.format(f"N{chr(97 + i)}")) for i in range(20)]
    assert sum(r["n_dropped"] for r in cleaned(spark, texts)) == 19
    assert sum(r["n_dropped"] for r in cleaned(spark, texts[:7])) == 0


def test_lines_against_a_count_of_documents(spark):
    """Word-for-word repeats, against counting every line's documents."""
    rng = random.Random(3)
    pool = [" ".join(rng.choice("abcdefghijk") * 3 for _ in range(rng.randrange(1, 9))) for _ in range(40)]
    texts = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(6)))) for i in range(60)]
    held = Counter(line for _, text in texts for line in set(text.split("\n")) if line)
    recurs = {line for line, n in held.items() if n >= (2 if line.count(" ") >= 3 else 5)}
    got = cleaned(spark, texts, template_documents=10**9, short_line_documents=5)
    kept = Counter(line for r in got for line in set(r["text"].split("\n")) if line)
    assert all(kept[line] == (1 if line in recurs else n) for line, n in held.items())
    assert {r["doc_id"]: r["n_recurring"] for r in got} == {i: len(recurs & set(text.split("\n"))) for i, text in texts}
