"""Dropping boilerplate lines that recur across documents, by log templates.

Lines are sorted into a tree of fixed depth: first by their number of words,
then by their leading words; names and numbers among these all take the same
branch.  Within a leaf, the words of a line that the fewest other lines have at
their place are variable fields; lines that agree on all other words share a
template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import Workspace

LEADING_WORDS = 3
# The leading words are sought among so many.
SEARCHED_WORDS = 8
# Shorter lines recur by chance too: they count from so many documents on.
LEAST_WORDS = 4
SHORT_LINE_DOCUMENTS = 7
# Prose may differ in a word by chance: a template with fields counts from so many
# documents on.
TEMPLATE_DOCUMENTS = 8
# Share of a template's words that must be fixed.
LEAST_FIXED = 0.8
FIELD = "<*>"


def word_count(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def mask_numbers(text: Column) -> Column:
    """Words that hold a digit are variable fields from the start."""
    return F.regexp_replace(text, r"[^ ]*[0-9][^ ]*", FIELD)


def leaf_of(line: Column) -> Column:
    """The line's place in the tree: its word count and leading words.  Words with
    a capital or a digit may be fields and are passed over; a line of such words
    only goes by the first ones."""
    start = F.substring_index(line, " ", SEARCHED_WORDS)
    plain = F.trim(F.regexp_replace(start, r"(?:^| )[^ ]*[A-Z0-9][^ ]*", ""))
    leading = F.substring_index(F.when(plain != "", plain).otherwise(mask_numbers(start)), " ", LEADING_WORDS)
    return F.xxhash64(word_count(line), leading)


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def recurring_lines(df: DataFrame, work: Workspace, template_documents: int, short_line_documents: int) -> DataFrame:
    """(document, line, keeper) of each distinct line of ``df(document, text)``
    that recurs; ``keeper`` is one of the documents that share it.

    A line recurs if two documents have it word for word, or if
    ``template_documents`` have its template and at most a fifth of it are
    fields.  Lines of under ``LEAST_WORDS`` words recur if
    ``short_line_documents`` have them word for word; blank lines are layout and
    never do.

    Only leaves that two documents reach are looked into.  There, equal lines
    are counted once, so a line copied a million times weighs no more than one.
    What is joined to lines is stored first: both sides are then plain shuffles,
    in which Spark splits a line or leaf that many documents share.
    """
    written = F.filter(lines_of(F.col("text")), lambda x: x.rlike(r"\S"))
    places = F.transform(written, lambda x: F.struct(leaf_of(x).alias("leaf"), F.xxhash64(x).alias("id")))
    leaves = (
        df.select("document", F.inline(F.array_distinct(places))).groupBy("leaf")
        .agg(F.min("document").alias("a"), F.max("document").alias("b"), (F.min("id") != F.max("id")).alias("varied"))
        .filter("a <> b").select("leaf", "varied")
    )
    leaves = work.save(leaves, "leaves")
    lines = df.select("document", F.explode(F.array_distinct(written)).alias("line")).withColumn("leaf", leaf_of(F.col("line")))
    lines = work.save(lines.join(leaves, "leaf"), "lines")
    is_short = word_count(F.col("line")) < LEAST_WORDS

    distinct = work.save(lines.filter(~is_short).groupBy("leaf", F.xxhash64("line").alias("id")).agg(
        F.split(mask_numbers(F.first("line")), " ").alias("words"), F.first("varied").alias("varied"),
        F.min("document").alias("a"), F.max("document").alias("b"), F.count("*").alias("documents"),
    ), "distinct")
    # A leaf with one line has nothing to compare it with.
    words = distinct.filter("varied").select(
        "leaf", "id", "a", "documents", F.ceil(F.size("words") * LEAST_FIXED).cast("int").alias("least"), F.posexplode("words").alias("at", "word")
    ).filter(F.col("word") != FIELD)
    common = work.save(words.groupBy("leaf", "at", "word").agg(F.count("*").alias("n")).filter("n > 1"), "common")
    # In the lines of a template a fixed word is at least as frequent as any
    # value of a field, however many lines there are.  So each line is known by
    # its most frequent words and their places, hashed and combined.
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("n"), "at", F.xxhash64("at", "word").alias("place"))))
    templates = (
        words.join(common, ["leaf", "at", "word"]).groupBy("leaf", "id")
        .agg(ranked.alias("ranked"), F.first("least").alias("least"), F.first("a").alias("a"), F.first("documents").alias("documents"))
        .filter(F.size("ranked") >= F.col("least"))
        .select("leaf", "id", "a", "documents", F.aggregate(
            F.slice("ranked", 1, F.col("least")), F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y["place"])
        ).alias("template"))
    )
    templates = work.save(templates, "templates")
    # The first documents of a template's lines are different ones as a rule, and
    # never more than have it; lines that several documents share recur anyway.
    recurring = templates.groupBy("leaf", "template").agg(
        F.min("a").alias("keeper"), F.greatest(F.count_distinct("a"), F.max("documents")).alias("documents")
    ).filter(F.col("documents") >= template_documents).drop("documents")
    alike = templates.join(recurring, ["leaf", "template"]).select("leaf", "id", "keeper")
    shared = distinct.filter("a <> b").select("leaf", "id", F.col("a").alias("keeper"))
    short = (
        lines.filter(is_short).groupBy("leaf", F.xxhash64("line").alias("id"))
        .agg(F.count_distinct("document").alias("documents"), F.min("document").alias("keeper"))
        .filter(F.col("documents") >= short_line_documents).drop("documents")
    )
    found = alike.unionByName(shared).unionByName(short).groupBy("leaf", "id").agg(F.min("keeper").alias("keeper"))
    found = work.save(found, "found")
    return lines.withColumn("id", F.xxhash64("line")).join(found, ["leaf", "id"]).select("document", "line", "keeper")


def drop_recurring_lines(
    df: DataFrame, key: str, text: str, template_documents: int = TEMPLATE_DOCUMENTS,
    short_line_documents: int = SHORT_LINE_DOCUMENTS,
) -> DataFrame:
    """``df`` without the lines whose template recurs across documents; adds
    ``n_lines``, ``n_recurring`` (different lines that recur) and ``n_dropped``,
    which replace columns of these names.

    One document keeps a template's lines, the one with the smallest hash, so
    that a text with copies survives once; all others lose them.  A document is
    known by its key and text, so repeated rows count as one and keep the same
    lines.  A line repeated in one document only does not recur.  NULL text has
    no lines and stays NULL.
    """
    work = Workspace(df.sparkSession, "line-templates")
    document = F.xxhash64(F.col(key), F.col(text))
    found = recurring_lines(df.select(document.alias("document"), F.col(text).alias("text")), work, template_documents,
                            short_line_documents)
    by_document = found.groupBy(F.col("document").alias("__document")).agg(
        F.collect_set(F.xxhash64("line")).alias("__recurring"),
        F.collect_set(F.when(F.col("document") != F.col("keeper"), F.xxhash64("line"))).alias("__dropped"),
    )
    kept = F.filter("__lines", lambda x: ~F.array_contains("__dropped", F.xxhash64(x)))
    joined = df.withColumn("__document", document).join(by_document, "__document", "left")
    cut = joined.withColumn("__lines", lines_of(F.col(text))).withColumn("__kept", F.when(F.size("__dropped") > 0, kept))
    return cut.withColumns({
        "n_lines": F.when(F.col(text).isNull(), 0).otherwise(F.size("__lines")).cast("long"),
        text: F.when(F.col("__kept").isNull(), F.col(text)).otherwise(F.array_join("__kept", "\n")),
        "n_recurring": F.coalesce(F.size("__recurring"), F.lit(0)).cast("long"),
        "n_dropped": F.when(F.col("__kept").isNull(), 0).otherwise(F.size("__lines") - F.size("__kept")).cast("long"),
    }).drop("__document", "__recurring", "__dropped", "__lines", "__kept")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its recurring lines."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(documents, "doc_id", "text").select(
        "doc_id", "n_lines", "n_recurring", "n_dropped", "text"
    )
