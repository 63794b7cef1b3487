import random

import pytest
import xxhash

from farebox.llm.simhash import close_fingerprints, drop_near_duplicates, fingerprint, near_duplicate_groups


def plain_fingerprint(text, shingle=3):
    """The definition, bit by bit."""
    words = [w for w in (text or "").encode().lower().split() if w]
    runs = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64(r, seed=42).intdigest() for r in runs]
    value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("text", [None, "", "  \n\t ", "One", "one two", "a b c", "a b c d e f A B C", "é É ß x y\x0bz", "w " * 70_000])
def test_fingerprint_follows_its_definition(text):
    assert fingerprint(text, 3) == plain_fingerprint(text)


def bits_apart(a, b):
    return ((a ^ b) & (2**64 - 1)).bit_count()


@pytest.mark.parametrize("max_bits", [1, 3, 5])
def test_pigeonring_finds_every_close_pair_and_no_other(spark, max_bits):
    rng = random.Random(max_bits)
    values = {0, -1, 1, 2**63 - 1, -(2**63)}
    for _ in range(60):
        value = rng.getrandbits(64) - 2**63
        values.add(value)
        for _ in range(4):
            for bit in rng.sample(range(64), rng.randint(1, max_bits + 2)):
                value ^= (1 << bit) if bit < 63 else -(1 << 63)
            values.add(value)
    values = sorted(values)
    want = {(a, b) for a in values for b in values if a < b and bits_apart(a, b) <= max_bits}
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    assert {tuple(r) for r in close_fingerprints(prints, max_bits).collect()} == want


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    rows = [(1, None), (2, ""), (3, " "), (4, "lone text"), (4, "lone text")]
    for group in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(150)]
        for copy in range(6):
            words[rng.randrange(150)] = f"x{rng.randrange(500)}"
            rows.append((100 + group * 10 + copy, " ".join(words)))
    prints = {key: plain_fingerprint(text) for key, text in rows}
    root = {key: key for key in prints}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for a in prints:
        for b in prints:
            if bits_apart(prints[a], prints[b]) <= 3:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    df = spark.createDataFrame([(k, t, "z") for k, t in rows], "doc_id long, text string, fp string")
    got = near_duplicate_groups(df, "doc_id", "text").collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in got} == {k: find(k) for k in prints}
    assert len(set(map(find, prints))) < len(prints)

    kept = drop_near_duplicates(df, "doc_id", "text")
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(map(find, prints)))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty, "doc_id", "text").collect() == []
    assert drop_near_duplicates(empty, "doc_id", "text").collect() == []


def test_a_unique_text_stays_when_its_key_also_stands_on_a_duplicate(spark):
    copied, unique = "the same words stand in both of these texts", "nothing else here resembles what this other row says"
    df = spark.createDataFrame([(1, copied), (2, copied), (2, unique)], "k long, t string")
    assert {tuple(r) for r in drop_near_duplicates(df, "k", "t").collect()} == {(1, copied), (2, unique)}
