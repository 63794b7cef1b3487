"""Conversations from messages that quote each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.totals import ROWS_PER_CELL, global_rank
from farebox.session import Workspace

# Quote marks at the start of a line: one ">" per level, with blanks between.
QUOTE_MARKS = r"^(?:[ \t]*>)+[ \t]?"


def quote_level(line: Column) -> Column:
    marks = F.regexp_extract(line, QUOTE_MARKS, 0)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))


def normalised(line: Column) -> Column:
    """Letters and digits in lower case, single blanks between words: quoting
    programs change spacing and punctuation."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE_MARKS, "")), r"[^\p{L}\p{N}]+", " "))


def link_replies(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id, levels) of the replies among ``messages(message_id,
    thread_id, place, text)``: who wrote what a message quotes, and how many
    levels deep it quotes others.  ``place`` numbers the messages by time.

    Each quoted passage, a line under its quote marks, is matched by hash with
    the latest message of the thread that says it itself and is older than the
    reply.  The parent is the author of the outermost quotes, and of these the
    latest.  A passage is followed through time in stretches of messages, each
    starting with the last author of those before, so a greeting in every
    message is spread over many tasks.
    """
    lines = messages.filter("thread_id is not null").select(
        "thread_id", F.struct("place", "message_id").alias("said"), F.explode(F.split("text", "\n")).alias("line")
    ).select("thread_id", "said", quote_level(F.col("line")).alias("level"), normalised(F.col("line")).alias("passage"))
    stretch = F.floor(F.col("said.place") / ROWS_PER_CELL)
    passages = lines.filter("passage <> ''").groupBy("thread_id", F.xxhash64("passage").alias("passage"), "said").agg(
        F.max(F.when(F.col("level") == 0, F.col("said"))).alias("author"), F.min(F.when(F.col("level") > 0, F.col("level"))).alias("level")
    ).withColumn("stretch", stretch)

    same = ["thread_id", "passage"]
    earlier = Window.partitionBy(*same, "stretch").orderBy("said").rowsBetween(Window.unboundedPreceding, -1)
    stretches = Window.partitionBy(*same).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = passages.groupBy(*same, "stretch").agg(F.max("author").alias("last")).select(
        *same, "stretch", F.max("last").over(stretches).alias("before")
    )
    quotes = passages.withColumn("source", F.max("author").over(earlier)).filter("level is not null").join(before, [*same, "stretch"])
    quotes = quotes.withColumn("source", F.coalesce("source", "before")).filter("source is not null")
    outermost = quotes.groupBy("said").agg(
        F.max(F.struct(-F.col("level"), "source")).alias("best"), F.max("level").alias("levels")
    )
    return outermost.select(
        F.col("said.message_id").alias("message_id"), F.col("best.source.message_id").alias("parent_id"), "levels"
    )


def reply_chains(replies: DataFrame, work: Workspace) -> DataFrame:
    """(message_id, parent_id, root_id, depth) of each reply.

    Every step doubles how far up a message sees, so a chain of n replies takes
    log2(n) steps; replies that have reached their root sit out the next ones.
    """
    seen = work.save(replies.select(
        "message_id", "parent_id", F.col("parent_id").alias("root_id"), F.lit(1).alias("depth"), F.lit(True).alias("open")
    ), "up-0")
    step = 0
    while seen.filter("open").limit(1).count():
        above = seen.select(
            F.col("message_id").alias("root_id"), F.col("root_id").alias("next"), F.col("depth").alias("more"),
            F.col("open").alias("goes_on"),
        )
        moved = seen.filter("open").drop("open").join(above, "root_id", "left").select(
            "message_id", "parent_id", F.coalesce("next", "root_id").alias("root_id"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("goes_on", F.lit(False)).alias("open"),
        )
        step += 1
        seen = work.save(seen.filter("not open").unionByName(moved), f"up-{step}")
    return seen.drop("open")


def reply_conversations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order, without quotes.

    ``messages`` holds message_id, thread_id, sent_at, role and text.  Returns
    one row per message: ``conversation_id`` (the message that started it),
    ``depth`` (replies between the two), sent_at, message_id, parent_id, role
    and the text the author wrote.  Sorting a conversation by depth, sent_at and
    message_id puts every message after the one it answers.  Messages that
    quote nothing known start a conversation; a message_id that comes twice
    counts once (earliest, then smallest text), and a NULL one is dropped.
    Messages without a thread are linked to none.

    A message can quote as many levels deep as it has messages above it or is
    known to quote.  Lines with more quote marks are the author's own, such as a
    prompt in front of code.
    """
    work = Workspace(messages.sparkSession, "quotations")
    order = Window.partitionBy("message_id").orderBy("sent_at", "text", "role")
    once = messages.filter("message_id is not null").withColumn("__n", F.row_number().over(order)).filter("__n = 1")
    once = once.select("message_id", "thread_id", "sent_at", "role", "text")
    once = work.save(global_rank(once, [F.col("sent_at"), F.col("message_id")], "place", work), "messages")
    links = work.save(link_replies(once), "links")
    linked = once.join(reply_chains(links, work), "message_id", "left").withColumn("depth", F.coalesce("depth", F.lit(0)))
    linked = linked.join(links.select("message_id", "levels"), "message_id", "left")
    deepest = F.greatest("depth", "levels")
    own = F.filter(
        F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: (quote_level(x) == 0) | (quote_level(x) > deepest)
    )
    return linked.select(
        F.coalesce("root_id", "message_id").alias("conversation_id"), "depth",
        "sent_at", "message_id", "parent_id", "role", F.btrim(F.array_join(own, "\n"), F.lit(" \t\r\n")).alias("text"),
    )
