import random

from farebox.llm.license_scan import NOTICES, PHRASES, scan_licenses


def plain_places(text):
    """Start of every phrase, by looking at each word."""
    words = "".join(c if c.isascii() and c.isalnum() or not c.isascii() else " " for c in (text or "").lower()).split()
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(i for i, _ in found), sorted({label for _, label in found})


def test_phrases_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["mit", "MIT", "license", "License.", "apache", "general", "public", "the", "é", "x-y", "\n"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 400))) for _ in range(120)]
    texts += [None, "", "MIT\nLicense", "mit license mit license", "word " * 500 + "Apache License", texts[0], texts[0]]
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    got = scan_licenses(df, "text").collect()
    assert len(got) == len(texts)
    for r in got:
        n, places, labels = plain_places(texts[r["doc_id"]])
        assert (r["n_words"], r["places"], r["phrase_labels"], r["label"]) == (n, len(places), labels, "mine")
        assert (r["first_word"], r["last_word"]) == ((places[0], places[-1]) if places else (None, None))


def test_notices_are_found_despite_small_changes(spark):
    filler = "some other words " * 70
    rows = [(label, f"{filler}\n# {notice.replace('any', 'every')}\n{filler}") for notice, label in NOTICES.items()]
    df = spark.createDataFrame([*rows, ("", filler)], "want string, text string")
    for r in scan_licenses(df, "text").collect():
        assert r["want"] in r["all_labels"] if r["want"] else r["all_labels"] == []
        assert r["containment"] >= 0.8 if r["want"] else r["containment"] == 0


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string"), "text").collect() == []
