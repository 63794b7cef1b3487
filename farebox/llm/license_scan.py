"""License notices in text, found by an exact set-similarity join.

License templates are sets of words.  A block of text meets a template if it
holds at least a given share of the template's words.  Ordering all words from
rare to frequent makes most blocks fail early: a block that meets a template
must share one of the template's rarest words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.words import NON_WORD, split_words
from farebox.session import Workspace

CONTAINMENT = 0.8

# Phrases whose every place is reported, with the license they name.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Published license notices, with the license they grant.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
    "later version.": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
}


# Columns that a scan adds.
FOUND = ("n_words", "places", "first_word", "last_word", "phrase_labels", "all_labels", "containment")


def template_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def word_ranks(words: Column, df: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """The templates' words from rare to frequent, by how many documents of the
    corpus hold them; at most one row per template word reaches the driver."""
    present = df.select(F.explode(F.array_distinct(F.filter(words, lambda w: w.isin(vocabulary)))).alias("word"))
    held = {r["word"]: r["count"] for r in present.groupBy("word").count().collect()}
    return {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (held.get(w, 0), w)))}


def scan_licenses(
    df: DataFrame,
    text: str,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Add to the other columns of ``df``, for each row: ``n_words``; ``places``,
    ``first_word`` and ``last_word`` of the phrases; the labels of phrases
    (``phrase_labels``) and of phrases and notices (``all_labels``); and
    ``containment``, the largest share of a notice found (1 for a phrase).
    Columns of these names are replaced.

    Text is cut into blocks of twice the longest template, each starting in the
    middle of the one before, so every notice lies whole in a block and each
    place belongs to the one block whose first half it starts in.  NULL and
    empty texts have no words, labels or places.
    """
    templates = [(template_words(t), label, True) for t, label in phrases.items()]
    templates += [(template_words(t), label, False) for t, label in notices.items()]
    vocabulary = sorted({w for words, _, _ in templates for w in words})
    half = max(len(words) for words, _, _ in templates)
    words = split_words(F.lower(text), NON_WORD)
    rank = word_ranks(words, df, vocabulary)

    wanted = []
    for number, (template, label, is_phrase) in enumerate(templates):
        ranks = sorted({rank[w] for w in template})
        least = len(ranks) if is_phrase else math.ceil(containment * len(ranks) - 1e-9)
        for at, prefix in enumerate(ranks[: len(ranks) - least + 1]):
            wanted.append((number, label, template if is_phrase else None, ranks, least, at, prefix))
    prefixes = sorted({w[-1] for w in wanted})
    rare_words = [w for w in vocabulary if rank[w] in set(prefixes)]

    # One pass over the texts keeps each row's number of words and the blocks
    # that hold a prefix word; the row number is stored, so it never changes.
    work = Workspace(df.sparkSession, "licenses")
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("__words") - 1) / half).cast("int")),
        lambda i: F.struct(i.alias("block"), F.slice("__words", i * half + 1, 2 * half).alias("words")),
    )
    blocks = F.filter(blocks, lambda b: F.exists(b["words"], lambda w: w.isin(rare_words)))
    kept = [F.col(c) for c in df.columns if c != text and c not in FOUND]
    scanned = work.save(
        df.select(*kept, words.alias("__words")).select(
            *kept, F.size("__words").cast("long").alias("n_words"),
            F.when(F.exists("__words", lambda w: w.isin(rare_words)), blocks).alias("__blocks"),
            F.monotonically_increasing_id().alias("__row"),
        ),
        "blocks",
    )

    schema = "template int, label string, phrase array<string>, wanted array<int>, least int, at int, prefix int"
    prefix_index = df.sparkSession.createDataFrame(wanted, schema)
    ranks = F.create_map(*[F.lit(x) for w in vocabulary for x in (w, rank[w])])
    held = (
        scanned.filter("__blocks is not null")
        .select("__row", F.explode("__blocks").alias("b")).select("__row", "b.block", "b.words")
        .withColumn("held", F.array_sort(F.array_distinct(
            F.transform(F.filter("words", lambda w: w.isin(vocabulary)), lambda w: ranks[w])
        )))
    )
    # Prefix filter: join on a shared rare word.  Length filter: enough words in
    # the block.  Positional filter: enough words left after the shared one.
    shared = held.select("*", F.posexplode("held").alias("place", "prefix")).join(F.broadcast(prefix_index), "prefix")
    left = F.least(F.size("held") - F.col("place"), F.size("wanted") - F.col("at"))
    candidates = shared.filter((F.size("held") >= F.col("least")) & (left + F.col("at") >= F.col("least")))
    met = candidates.withColumn("overlap", F.size(F.array_intersect("held", "wanted"))).filter("overlap >= least")
    starts = F.filter(
        F.sequence(F.lit(0), F.least(F.lit(half), F.size("words")) - 1),
        lambda i: F.slice("words", i + 1, F.size("phrase")) == F.col("phrase"),
    )
    met = met.dropDuplicates(["__row", "block", "template"]).select(
        "__row", "label", F.col("phrase").isNotNull().alias("is_phrase"),
        (F.col("overlap") / F.size("wanted")).alias("share"),
        F.when(F.col("phrase").isNotNull(), starts).alias("starts"), (F.col("block") * half).alias("offset"),
    ).filter("not is_phrase or size(starts) > 0")
    results = met.groupBy("__row").agg(
        F.sum(F.when(F.col("is_phrase"), F.size("starts")).otherwise(0)).cast("long").alias("places"),
        F.min(F.col("offset") + F.array_min("starts")).cast("long").alias("first_word"),
        F.max(F.col("offset") + F.array_max("starts")).cast("long").alias("last_word"),
        F.array_sort(F.collect_set(F.when(F.col("is_phrase"), F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_set("label")).alias("all_labels"),
        F.max("share").alias("containment"),
    )
    none = F.array().cast("array<string>")
    return scanned.drop("__blocks").join(results, "__row", "left").drop("__row").withColumns({
        "places": F.coalesce("places", F.lit(0)).cast("long"),
        "phrase_labels": F.coalesce("phrase_labels", none),
        "all_labels": F.coalesce("all_labels", none),
        "containment": F.coalesce("containment", F.lit(0.0)),
    })


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(documents, "text").select(
        "doc_id", "n_words", F.col("places").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("all_labels", ",").alias("labels"),
        F.col("containment").alias("score"),
    )
