"""Mixing document sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.totals import hash_cell, running_total, ROWS_PER_CELL
from farebox.llm.words import ASCII_SPACE, count_words
from farebox.operators.lookups import bounded_broadcast
from farebox.session import Workspace

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SHUFFLE_SEED = 7
# Sources whose turns are sent to every task; more of them are joined by a shuffle.
MOST_BROADCAST_SOURCES = 100_000


def source_targets(
    sizes: DataFrame, source: str, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Each source's target, from one row per source with its total ``source_size``.

    Sources take the weights in turn, by name (code points, NULL last), and
    share the total of all sizes.  No target exceeds ``max_repeats`` times its
    source: with sources ordered by how soon they fill up, the first that does
    not fill at the water level of the rest fixes that level for all.
    """
    by_name = Window.orderBy(F.col(source).asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn(
        "__weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("__cap", (F.col("source_size") * max_repeats).cast("double"))
    everything = Window.partitionBy(F.lit(0))
    by_fill = Window.partitionBy(F.lit(0)).orderBy(F.col("__cap") / F.col("__weight"), F.col(source).asc_nulls_last())
    filled_before = F.coalesce(F.sum("__cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("__weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = ranked.withColumn("__total", F.sum("source_size").over(everything)).withColumn(
        "__level", (F.col("__total") - filled_before) / open_weight
    )
    stays_open = F.when(F.col("__cap") / F.col("__weight") >= F.col("__level"), F.col("__level"))
    first_open = F.first(stays_open, ignorenulls=True).over(
        by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return level.withColumn(
        "target", F.least(F.col("__cap"), F.coalesce(first_open * F.col("__weight"), F.col("__cap")))
    ).select(source, "source_size", "target")


def queue_place(key: str) -> Column:
    """A row's place in the shuffled queue of its source: 63 bits of a hash, never
    negative, so that ranges of leading bits follow each other in this order."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(SHUFFLE_SEED)), 1)


def mix_sources(
    df: DataFrame,
    key: str,
    source: str,
    size: str,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``: how often the mix takes a row.
    Columns of these names are replaced.

    Every source is a queue of its documents in shuffled order, gone through up
    to ``max_repeats`` times.  A document finishes at the source's tokens up to
    and including it, divided by the source's target; the mix takes documents
    by finish time until the total budget (all sizes) is spent.  The shuffle is
    a hash of the key, so reruns agree.  Rows of size 0 are taken once.  ``df``
    is read three times, so store it first if it is costly to compute.
    """
    work = Workspace(df.sparkSession, "mix")
    rows = df.drop("source_size", "target", "copies").withColumn("__shuffle", queue_place(key))
    sizes = rows.groupBy(source).agg(F.sum(size).cast("long").alias("source_size"), F.count("*").alias("__rows"))
    sizes = work.save(sizes, "sizes")
    budget, n_rows = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("__rows"), F.lit(0))).first()
    targets = source_targets(sizes.drop("__rows"), source, weights, max_repeats).withColumnRenamed(source, "__source")

    order = [F.col("__shuffle"), F.col(key), F.col(size)]
    queued = running_total(rows, [source], hash_cell(F.shiftleft("__shuffle", 1), n_rows), order, F.col(size), "__queued")
    queued = work.save(
        queued.join(targets, F.col(source).eqNullSafe(F.col("__source")), "left").drop("__source"), "queued"
    )

    def finish(turn):
        return (F.col("__queued") + turn * F.col("source_size")) / F.col("target")

    turns = (
        queued.filter(F.col(size) > 0)
        .select(size, "__shuffle", "__queued", "source_size", "target",
                F.explode(F.array(*[F.lit(t) for t in range(max_repeats)])).alias("__turn"))
        .select(F.col(size).alias("size"), finish(F.col("__turn")).alias("finish"), F.col("__shuffle").alias("tie"))
    )
    cells = max(1, n_rows // ROWS_PER_CELL)
    taken = running_total(
        turns, [], F.floor(F.col("finish") * cells), [F.col("finish"), F.col("tie")], F.col("size"), "spent"
    ).filter(F.col("spent") <= budget)
    last = taken.agg(F.max(F.struct("finish", "tie"))).first()[0]
    last_finish, last_tie = (last["finish"], last["tie"]) if last else (-1.0, 0)

    copies = F.when(F.col(size) == 0, F.lit(1)).otherwise(sum(
        F.when(
            (finish(F.lit(t)) < last_finish) | ((finish(F.lit(t)) == last_finish) & (F.col("__shuffle") <= last_tie)), 1
        ).otherwise(0)
        for t in range(max_repeats)
    ))
    return queued.withColumn("copies", copies).drop("__shuffle", "__queued")


def repeat_to_targets(
    df: DataFrame,
    key: str,
    text: str,
    source: str,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """The mix itself: every row of ``df`` as often as ``mix_sources`` takes it.

    The mix is worked out on keys and word counts.  What it takes of a source is
    a number of whole turns and the start of one more, so each row can tell by
    its place in the queue how often it is there, and the texts are neither
    shuffled nor stored.  Exact repeats of a document share one place: the last
    turn takes all of them or none.
    """
    spark = df.sparkSession
    document, words = F.xxhash64(key, text), count_words(F.col(text), ASCII_SPACE)
    narrow = df.select(document.alias("document"), F.col(source).alias("source"), words.alias("size"))
    narrow = Workspace(spark, "mix").save(narrow, "documents")
    turns = (
        mix_sources(narrow, "document", "source", "size", weights, max_repeats)
        .filter("size > 0")
        .groupBy("source", "copies").agg(F.max(F.struct(queue_place("document"), "document")).alias("last"))
        .groupBy(F.col("source").alias("__source"))
        .agg(F.max("copies").alias("__most"), F.max_by("last", "copies").alias("__last"))
    )
    turns = bounded_broadcast(Workspace(spark, "mix").save(turns, "turns"), MOST_BROADCAST_SOURCES)
    place = F.struct(queue_place("__document"), "__document")
    has_words = F.coalesce(F.col(text), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    copies = F.when(~has_words, 1).when(place <= F.col("__last"), F.col("__most")).otherwise(F.col("__most") - 1)
    return (
        df.withColumn("__document", document)
        .join(turns, F.col(source).eqNullSafe(F.col("__source")), "left")
        .withColumn("__copies", copies)
        .filter("__copies > 0")
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
        .select(*df.columns)
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "source", count_words(F.col("text"), ASCII_SPACE).alias("size")
    )
    documents = Workspace(spark, "document-sizes").save(documents, "sizes")
    return mix_sources(documents, "doc_id", "source", "size").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
