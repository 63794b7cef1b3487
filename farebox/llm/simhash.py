"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from farebox.llm.components import component_labels
from farebox.session import Workspace

BITS = 64
HASH_SEED = 42
VOTES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text as a signed 64-bit number.

    Lower-cases A-Z, splits at ASCII white space and hashes every run of
    ``shingle`` words, repeats included; a bit is set if over half of the
    hashes set it.  A shorter text is one shingle; one without words gives 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    last = min(shingle, len(words)) - 1
    votes, n = np.zeros(BITS, np.int64), len(words) - last
    for at in range(0, n, VOTES_AT_ONCE):
        upto = min(n, at + VOTES_AT_ONCE)
        hashes = np.array(
            [xxhash.xxh64_intdigest(joined[a : b - 1], HASH_SEED)
             for a, b in zip(starts[at:upto], ends[at + last : upto + last])],
            dtype=">u8",
        )
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle: int) -> Column:
    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle) for t in texts), pa.int64())

    return fingerprints(text)


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints ``fp`` at most ``max_bits`` apart.

    The bits form a ring of ``max_bits + 1`` segments.  If two fingerprints
    differ in at most ``max_bits`` bits, some segment starts a chain along
    which the differences so far never exceed their share of the budget:
    none in the first segment, one after the second, and so on.  So the join
    key is a first segment together with the second, which one side lists as it
    is and the other also with each single bit flipped; the rest of the chain
    and the full distance are checked on the joined pair.
    """
    if not 1 <= max_bits < 16:
        raise ValueError("max_bits must lie between 1 and 15")
    n = max_bits + 1
    cuts = [round(i * BITS / n) for i in range(n + 1)]
    widths = [b - a for a, b in zip(cuts, cuts[1:])]

    def segment(value: Column, i: int) -> Column:
        return F.shiftrightunsigned(value, cuts[i]).bitwiseAND(F.lit((1 << widths[i]) - 1))

    fp = F.col("fp")
    stored = F.array(*[F.xxhash64(F.lit(i), segment(fp, i), segment(fp, (i + 1) % n)) for i in range(n)])
    probes = F.array(*[
        F.xxhash64(F.lit(i), segment(fp, i), segment(fp, (i + 1) % n).bitwiseXOR(F.lit(flip).cast("long")))
        for i in range(n) for flip in [0, *[1 << bit for bit in range(widths[(i + 1) % n])]]
    ])
    left = prints.select(fp.alias("a"), F.explode(probes).alias("key"))
    right = prints.select(fp.alias("b"), F.explode(stored).alias("key"))

    differing = F.col("a").bitwiseXOR(F.col("b"))
    steps = [F.bit_count(segment(differing, i)) for i in range(n)]
    chains = []
    for i in range(n):
        along = list(accumulate(steps[(i + j) % n] for j in range(n)))
        within = [d <= F.lit((j + 1) * max_bits // n) for j, d in enumerate(along[:-1])]
        chain = within[0]
        for test in within[1:]:
            chain = chain & test
        chains.append(chain)
    starts_a_chain = chains[0]
    for chain in chains[1:]:
        starts_a_chain = starts_a_chain | chain
    near = (F.col("a") < F.col("b")) & starts_a_chain & (F.bit_count(differing) <= max_bits)
    return left.join(right.hint("shuffle_hash"), (left["key"] == right["key"]) & near).select("a", "b")


def near_duplicate_groups(df: DataFrame, key: str, text: str, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: key, ``fp`` and ``component_id``, the smallest key
    reachable over links between near fingerprints (its own if it has none).

    Equal fingerprints are one node, so copies are never paired with each
    other.  NULL and empty texts have fingerprint 0 and link like any other;
    rows with a NULL key take part but never name a component.
    """
    work = Workspace(df.sparkSession, "simhash")
    prints = work.save(df.select(F.col(key), fingerprint_column(F.col(text), shingle).alias("fp")), "prints")
    nodes = work.save(prints.groupBy("fp").agg(F.min(key).alias("first")), "nodes")
    links = work.save(close_fingerprints(nodes.select("fp"), max_bits), "pairs")
    labels = component_labels(links, work)
    labelled = nodes.join(labels, nodes["fp"] == labels["node"], "left").select(
        "fp", "first", F.coalesce("label", "fp").alias("label")
    )
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    members = labelled.join(smallest, "label").select("fp", "component_id")
    return prints.join(members, "fp").select(key, "fp", "component_id")


def drop_near_duplicates(df: DataFrame, key: str, text: str, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep the row with the smallest key of every group of near-duplicates.

    A row is known by its key and text, so different texts may share a key.
    Exact repeats of a row count once; rows with a NULL key stay.
    """
    document = F.xxhash64(key, text)
    row = F.when(F.col(key).isNotNull(), F.struct(F.col(key).alias("key"), document.alias("document")))
    groups = near_duplicate_groups(df.select(row.alias("row"), F.col(text).alias("text")), "row", "text", shingle, max_bits)
    extra = groups.filter(F.col("row") != F.col("component_id")).select(F.col("row.document").alias("__document"))
    kept = df.withColumn("__document", document).join(extra, "__document", "left_anti")
    return kept.select(*df.columns).dropDuplicates([key, text])


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(documents, "doc_id", "text").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
