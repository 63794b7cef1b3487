"""Benchmark decontamination with a positional inverted index.

The corpus is indexed in shards, one per batch of documents: for each shard and
term the sorted positions at which the term stands.  Test phrases are then
looked up in every shard, starting from their rarest terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from farebox.llm.words import word_list
from farebox.session import Workspace

PHRASE_WORDS = 10
# Test items looked up at a time: what one broadcast holds.
ITEMS_AT_ONCE = 20_000
# A near match: this many of a phrase's rarest terms, each at most this many
# words from the rarest one.
NEAR_TERMS = 4
NEAR_WORDS = 20

# The "term" that lists where each document of a shard starts.
DOCUMENT_STARTS = ""


def index_documents(df: DataFrame, key: str, text: str, terms: set[bytes] | None) -> DataFrame:
    """Documents (shard, ordinal, key, n_words) and postings (shard, term,
    positions) in one table, the columns of the other kind being NULL.

    Positions count through a shard, with one free place after each document so
    that no phrase spans two.  Only ``terms`` are indexed, or all if None.
    """
    source = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ids = None if terms is None else {t: i for i, t in enumerate(sorted(terms))}
    shared = df.sparkSession.sparkContext.broadcast(ids)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            known = {} if shared.value is None else shared.value
            found, lengths = [], []
            for text in batch.column("text"):
                words = word_list(text.as_py())
                lengths.append(len(words))
                if shared.value is None:
                    found.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int32, len(words)))
                else:
                    found.append(np.fromiter((known.get(w, -1) for w in words), np.int32, len(words)))
                found.append(np.full(1, -1, np.int32))
            ends = np.cumsum(np.asarray(lengths, np.int64) + 1)
            all_ids = np.concatenate(found)
            places = np.flatnonzero(all_ids >= 0).astype(np.int32)
            order = np.argsort(all_ids[places], kind="stable")
            sorted_ids, places = all_ids[places][order], places[order]
            present, first = np.unique(sorted_ids, return_index=True)
            names = list(known)
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int32)
            n, m = len(batch), len(present) + 1
            positions = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], len(starts) + first, [len(starts) + len(places)]]).astype(np.int32)),
                pa.array(np.concatenate([starts, places])),
            )
            yield pa.RecordBatch.from_arrays([
                pa.array([f"{task}-{number}"] * (n + m)),
                pa.concat_arrays([pa.array(range(n), pa.int32()), pa.nulls(m, pa.int32())]),
                pa.concat_arrays([batch.column("key"), pa.nulls(m, batch.column("key").type)]),
                pa.concat_arrays([pa.array(lengths, pa.int64()), pa.nulls(m, pa.int64())]),
                pa.concat_arrays([
                    pa.nulls(n, pa.string()),
                    pa.array([DOCUMENT_STARTS, *(names[i].decode("utf-8", "replace") for i in present)]),
                ]),
                pa.concat_arrays([pa.nulls(n, positions.type), positions]),
            ], names=["shard", "ordinal", "key", "n_words", "term", "positions"])

    schema = StructType.fromDDL("shard string, ordinal int, n_words long, term string, positions array<int>")
    fields = [*schema.fields[:2], StructField("key", source.schema["key"].dataType), *schema.fields[2:]]
    return source.mapInArrow(index, StructType(fields))


def phrase_starts(lists: list[np.ndarray], rarest: list[int]) -> np.ndarray:
    """Where terms stand one after the other: start from the rarest term's
    positions and keep those that each next list confirms at its offset."""
    starts = lists[rarest[0]] - rarest[0]
    for offset in rarest[1:]:
        if not starts.size:
            break
        places = lists[offset]
        at = np.minimum(np.searchsorted(places, starts + offset), places.size - 1)
        starts = starts[places[at] == starts + offset]
    return starts


def rarest_terms(terms: list[str], words: int, counts: dict[str, int]) -> list[tuple[str, ...]]:
    """The ``NEAR_TERMS`` rarest terms of each phrase, rarest first, by their
    ``counts`` in the whole corpus; phrases with a term that is nowhere have none."""
    length = min(words, len(terms))
    if length <= NEAR_TERMS:
        return []
    phrases = (terms[i : i + length] for i in range(len(terms) - length + 1))
    rarest = dict.fromkeys(tuple(sorted(p, key=lambda t: (counts.get(t, 0), t))[:NEAR_TERMS]) for p in phrases)
    return [r for r in rarest if r[0] in counts]


def near_places(lists: list[np.ndarray], starts: np.ndarray) -> np.ndarray:
    """Positions of the first term that have each other one close by in the same
    document; ``starts`` is where the documents start."""
    places = lists[0]
    for other in lists[1:]:
        if not places.size:
            break
        after = np.searchsorted(other, places)
        document = np.searchsorted(starts, places, "right")
        close = np.zeros(places.size, bool)
        for nearest in (other[np.minimum(after, other.size - 1)], other[np.maximum(after - 1, 0)]):
            close |= (np.abs(nearest - places) <= NEAR_WORDS) & (np.searchsorted(starts, nearest, "right") == document)
        places = places[close]
    return places


def search_shard(postings: dict[str, np.ndarray], items: list[tuple[str, list[str], list[tuple[str, ...]]]], words: int):
    """(ordinal, hit word positions, items with a phrase, items nearly matched)
    of each document of a shard in which something was found."""
    starts = postings[DOCUMENT_STARTS]
    spans, exact, near = [], set(), set()
    for item, terms, rare in items:
        lists = [postings.get(t) for t in terms]
        length = min(words, len(terms))
        for i in range(len(terms) - length + 1):
            window = lists[i : i + length]
            if any(p is None for p in window):
                continue
            found = phrase_starts(window, sorted(range(length), key=lambda j: window[j].size))
            if found.size:
                spans.append((found, length))
                exact.update((int(d), item) for d in np.unique(np.searchsorted(starts, found, "right") - 1))
        for together in rare:
            if all(t in postings for t in together):
                close = near_places([postings[t] for t in together], starts)
                near.update((int(d), item) for d in np.unique(np.searchsorted(starts, close, "right") - 1))
    covered = [np.unique((found[:, None] + np.arange(length)).ravel()) for found, length in spans]
    hits = np.unique(np.concatenate(covered)) if covered else np.zeros(0, np.int64)
    owners = np.searchsorted(starts, hits, "right") - 1
    by_document: dict[int, tuple[list, list]] = {}
    for document, item in exact:
        by_document.setdefault(document, ([], []))[0].append(item)
    for document, item in near - exact:
        by_document.setdefault(document, ([], []))[1].append(item)
    for document, (with_phrase, nearly) in by_document.items():
        lo, hi = np.searchsorted(owners, [document, document + 1])
        yield document, hits[lo:hi] - starts[document], with_phrase, nearly


def find_phrases(postings: DataFrame, items: list[tuple[str, list[str]]], words: int) -> DataFrame:
    """(shard, ordinal, hits, items, near_items) of the documents that match."""
    spark = postings.sparkSession
    terms = spark.createDataFrame([(t,) for t in {t for _, item in items for t in item}], "term string")
    totals = postings.groupBy("term").agg(F.sum(F.size("positions")).alias("n")).join(terms, "term", "left_semi")
    counts = {r["term"]: r["n"] for r in totals.collect()}
    shared = spark.sparkContext.broadcast([(item, terms, rarest_terms(terms, words, counts)) for item, terms in items])
    schema = pa.schema([
        ("shard", pa.string()), ("ordinal", pa.int32()), ("hits", pa.list_(pa.int32())),
        ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string())),
    ])

    def search(shard: pa.Table) -> pa.Table:
        lists = {
            term: positions.values.to_numpy()
            for term, positions in zip(shard["term"].to_pylist(), (p for c in shard["positions"].chunks for p in c))
        }
        name = shard["shard"][0].as_py()
        found = [(name, *row) for row in search_shard(lists, shared.value, words)]
        columns = list(zip(*found)) if found else [()] * 5
        return pa.table([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)

    return postings.groupBy("shard").applyInArrow(
        search, "shard string, ordinal int, hits array<int>, items array<string>, near_items array<string>"
    )


def contamination(
    df: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, words: int = PHRASE_WORDS
) -> DataFrame:
    """One row per document: key, ``n_words``, ``n_hit`` (words inside an
    occurrence of ``words`` consecutive item words), ``items`` that occur and
    ``near_items`` whose rarest terms only stand close together.

    An item with fewer words is one phrase; one without any (or NULL) matches
    nothing, and so does an empty document.  Items are looked up in blocks, so
    the test set may outgrow memory; hits of several blocks are united.
    """
    work = Workspace(df.sparkSession, "phrases")
    tests = items.select(F.col(item_key).cast("string").alias("item"), F.col(item_text).alias("text")).filter(
        "item is not null and text is not null"
    )
    blocks = max(1, -(-tests.count() // ITEMS_AT_ONCE))

    def block(number: int) -> list[tuple[str, list[str]]]:
        rows = tests.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).collect()
        split = [(r["item"], [w.decode("utf-8", "replace") for w in word_list(r["text"])]) for r in rows]
        return [(item, terms) for item, terms in split if terms]

    first = block(0)
    terms = {t.encode() for _, item in first for t in item} if blocks == 1 else None
    index = work.save(index_documents(df, key, text, terms), "index")
    postings = index.filter("term is not null").select("shard", "term", "positions")
    found = find_phrases(postings, first, words)
    for number in range(1, blocks):
        found = found.unionByName(find_phrases(postings, block(number), words))
    found = found.groupBy("shard", "ordinal").agg(*[
        F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "items", "near_items")
    ])
    none = F.array().cast("array<string>")
    return index.filter("term is null").join(found, ["shard", "ordinal"], "left").select(
        F.col("key").alias(key), "n_words",
        F.coalesce(F.size("hits"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
    )


def drop_contaminated(
    df: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, words: int = PHRASE_WORDS
) -> DataFrame:
    """The documents in which no phrase of the test items occurs.

    A document is known by its key and text, so keys may be NULL or repeat."""
    document = F.xxhash64(key, text)
    documents = df.select(document.alias("__document"), F.col(text).alias("text"))
    hit = contamination(documents, "__document", "text", items, item_key, item_text, words).filter("n_hit > 0")
    return df.withColumn("__document", document).join(hit.select("__document"), "__document", "left_anti").select(*df.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return contamination(documents, "doc_id", "text", benchmark, "item_id", "text").select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
