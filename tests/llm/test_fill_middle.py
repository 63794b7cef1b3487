import re
from hashlib import sha256

import pytest
from hypothesis import given, strategies as st
from pyspark.sql import functions as F

from farebox.llm.fill_middle import arrange, digest, document_arrangements, fill_in_middle, original_pieces, restored, whole

TOKEN = re.compile("[A-Za-z]+|[^A-Za-z]")
SENTINELS = ("<P>", "<S>", "<M>")


def plain_version(text, draws):
    """The same arrangement on copied strings."""
    tokens = TOKEN.findall(text)
    if not tokens or draws[2] % 100 >= 90 or any(s in text for s in SENTINELS):
        return len(tokens), "plain", text
    low, high = sorted(d % (len(tokens) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:low], tokens[low:high], tokens[high:]))
    if draws[3] % 100 < 20:
        return len(tokens), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = st.text(st.sampled_from("abZ@[`{ é日😀\n<PSM>"), max_size=40)


@given(TEXTS, st.tuples(*[st.integers(0, 2**32 - 1)] * 4))
def test_equals_the_version_on_strings_and_comes_back(text, draws):
    n, form, parts, pieces = arrange(whole(text.encode()), draws)
    output = b"".join(p.view() for p in pieces)
    assert (n, form, output.decode()) == plain_version(text, draws)
    assert digest(pieces) == sha256(output).hexdigest()
    assert b"".join(p.view() for p in original_pieces(whole(output), form)).decode() == text


def test_very_long_text(monkeypatch):
    monkeypatch.setattr("farebox.llm.fill_middle.LOOK_AT_ONCE", 1000)
    text = "wörd, " * 300_000
    for draws in [(5, 10**9 + 7, 0, 50), (0, 0, 0, 0), (1_800_000, 3, 0, 99)]:
        n, form, _, pieces = arrange(whole(text.encode()), draws)
        assert (n, form, b"".join(p.view() for p in pieces).decode()) == plain_version(text, draws)


@pytest.fixture
def odd_rows(spark):
    return spark.createDataFrame(
        [(1, "a b", "x"), (1, "a b", "x"), (None, "some words here", None), (4, None, "y"), (5, "", "z"), (6, "has <S> in it", "")],
        "doc_id long, text string, form string",
    )


def test_odd_rows(odd_rows):
    got = fill_in_middle(odd_rows, "doc_id", "text")
    rows = got.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert sorted((r["doc_id"] or 0, r["back"]) for r in rows) == [
        (0, "some words here"), (1, "a b"), (1, "a b"), (4, ""), (5, ""), (6, "has <S> in it"),
    ]
    assert all(r["prefix_chars"] is None and r["output"] == r["back"] for r in rows if r["doc_id"] in (4, 5, 6))
    assert fill_in_middle(odd_rows.limit(0), "doc_id", "text").count() == 0


def test_documents(spark, small_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in document_arrangements(spark, small_dir).collect():
        text = texts[r["doc_id"]]
        hashed = sha256(f"1:{r['doc_id']}".encode()).hexdigest()
        n, form, output = plain_version(text, [int(hashed[i : i + 8], 16) for i in range(0, 32, 8)])
        assert (r["n"], r["form"], r["output_sha256"]) == (n, form, sha256(output.encode()).hexdigest())
        assert r["restored_sha256"] == sha256(text.encode()).hexdigest()
