"""Connected components of a large graph, in a few joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import Workspace


def component_labels(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, label) for every node of ``links(a, b)``: its component's smallest node.

    Alternates two steps until the links stop changing: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours too.
    That shortens long chains by half each time.  Only minima are gathered per
    node, so a node with millions of neighbours is pre-aggregated and never
    collected.  Each step is written to the shared folder, so a lost executor
    costs one step at most.
    """
    edges = work.save(
        links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links-0"
    )
    state, step = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter("u <> v").distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(nearest, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct(F.col("u"), F.col("m").alias("v"))
        )).alias("e")).select("e.u", "e.v")
        step += 1
        edges = work.save(small.filter("u <> v").distinct(), f"links-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(roots)
