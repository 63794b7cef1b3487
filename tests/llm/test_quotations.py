import random

from farebox.llm.quotations import reply_conversations

SCHEMA = "message_id string, thread_id long, sent_at long, role string, text string"


def linked(spark, rows):
    return {r["message_id"]: r for r in reply_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_nested_quotes_link_to_their_authors(spark):
    # Made-up messages for the test.
    got = linked(spark, [
        ("a", 1, 1, "user", "Shall we meet?\nAt noon."),
        ("b", 1, 2, "user", "> shall  WE meet\nYes, where?"),
        ("c", 1, 3, "user", ">> Shall we meet?\n> Yes, where?\nAt the bridge."),
        ("d", 1, 4, "user", "> At noon.\nToo early."),
        ("e", 1, 5, "user", "> > Yes, where?\n> At the bridge.\nFine.\n\n>late quote"),
        ("f", 2, 6, "user", "> At noon.\nAnother thread."),
    ])
    assert {k: r["parent_id"] for k, r in got.items()} == {"a": None, "b": "a", "c": "b", "d": "a", "e": "c", "f": None}
    assert {k: (r["conversation_id"], r["depth"]) for k, r in got.items()} == {
        "a": ("a", 0), "b": ("a", 1), "c": ("a", 2), "d": ("a", 1), "e": ("a", 3), "f": ("f", 0),
    }
    assert got["c"]["text"] == "At the bridge." and got["e"]["text"] == "Fine."


def test_long_chain_and_hot_greeting(spark):
    rows = [(f"m{i}", 1, i, "user", ("> answer %d\n" % (i - 1) if i else "") + f"answer {i}\nHello!") for i in range(70)]
    got = linked(spark, rows)
    assert {(k, r["depth"], r["conversation_id"]) for k, r in got.items()} == {(f"m{i}", i, "m0") for i in range(70)}


def test_odd_rows(spark):
    got = linked(spark, [
        ("a", None, 1, None, None), ("a", None, 1, None, None), (None, 1, 1, "user", "lost"),
        ("b", 1, 2, "user", ""), ("c", 1, None, "user", "> b\n> itself\nitself"), ("d", 1, 3, "user", ">"),
    ])
    assert sorted(got) == ["a", "b", "c", "d"]
    assert all(r["depth"] == 0 and r["conversation_id"] == k for k, r in got.items())
    assert linked(spark, []) == {}


def test_replies_answer_the_latest_author_and_keep_own_lines(spark):
    # Made-up messages for the test.
    got = linked(spark, [
        ("a", 1, 1, "user", "Thanks!\n>>> print(1)\n1"), ("b", 1, 2, "user", "Thanks!"), ("c", 1, 3, "user", "> Thanks!\nFor what?"),
        ("d", None, 4, "user", "Thanks!"), ("e", None, 5, "user", "> Thanks!\nHm."),
        ("f", 1, 6, "user", ">> For what?\n>>>> 2\nThat."),
    ])
    assert {k: r["parent_id"] for k, r in got.items()} == {"a": None, "b": None, "c": "b", "d": None, "e": None, "f": "c"}
    assert got["f"]["text"] == ">>>> 2\nThat." and (got["a"]["text"], got["c"]["text"], got["e"]["text"]) == ("Thanks!\n>>> print(1)\n1", "For what?", "> Thanks!\nHm.")


def test_links_against_a_search_through_all_earlier_messages(spark, monkeypatch):
    monkeypatch.setattr("farebox.llm.quotations.ROWS_PER_CELL", 7)
    rng = random.Random(8)
    rows, parents = [], {}
    for i in range(120):
        quoted = [(rng.randrange(1, 3), f"line {rng.randrange(6)}") for _ in range(rng.randrange(3))]
        own = [f"line {rng.randrange(6)}" for _ in range(2)]
        thread = i % 3
        found = [
            (-level, j) for level, line in quoted for j in range(i) if rows[j][1] == thread and line in rows[j][3].split("\n")
        ]
        parents[f"m{i:03}"] = f"m{max(found)[1]:03}" if found else None
        text = "\n".join([*("> " * level + line for level, line in quoted), *own])
        rows.append((f"m{i:03}", thread, i, text))
    # The message itself does not count as its own source, nor does a quote as an original.
    got = linked(spark, [(m, thread, at, "user", text) for m, thread, at, text in rows])
    assert {m: r["parent_id"] for m, r in got.items()} == parents


def test_very_long_message(spark):
    long = "\n".join(f"line {i}" for i in range(100_000))
    got = linked(spark, [("a", 1, 1, "user", long), ("b", 1, 2, "user", "> line 99999\nYes.")])
    assert got["b"]["parent_id"] == "a" and len(got["a"]["text"]) == len(long)
