"""License notices inside documents, found by an exact set-similarity join.

A notice is a set of words. A text is cut into half-overlapping blocks, each twice as
long as the longest notice, so wherever a notice stands, one block holds it whole. The
join finds every block that contains enough of a notice's words:

1. Words of notices are counted over all documents and ranked, rarest first.
2. A notice that needs ``needed`` of its words can't miss them all in its first
   ``words - needed + 1``, its prefix. The same holds for a block. So only blocks with a
   word of some prefix go on, and they meet the notices in a join on that word.
3. Blocks with too few known words, or too few after the shared word, drop out.
4. The remaining pairs are compared in full.

Phrases are notices that need all their words, and these must also stand in a row.
Everything is DataFrame functions, without Python workers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.llm.tables import by_size, read_table, stored

#: A word is a run of letters, digits and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Sentences by which authors put their work under a license.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "apache-2.0-terms": "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0",
    "gpl-3.0": "licensed under the GNU General Public License, version 3",
    "mit": "Released under the MIT License",
    "mit-terms": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

#: Share of a notice's different words that a block must hold.
CONTAINED = 0.9


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _templates(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str], contained: float) -> DataFrame:
    """Phrases and notices: label, in_row, the list ``said``, the set ``words`` and how many are ``needed``."""
    rows = [(label, True, text, 1.0) for label, text in phrases.items()] + [(label, False, text, contained) for label, text in notices.items()]
    said = spark.createDataFrame(rows, "label string, in_row boolean, text string, share double").withColumn("said", words_of(F.col("text")))
    return (said.withColumn("words", F.array_distinct("said")).where(F.size("words") > 0)
            .select("label", "in_row", "said", "words", F.ceil(F.round(F.size("words") * F.col("share"), 6)).cast("int").alias("needed")))


def _by_rarity(texts: DataFrame, known: list[str]) -> list[str]:
    """The ``known`` words, those in the fewest texts first."""
    found = texts.select(F.explode(F.array_intersect(_list(known), words_of(F.col("text")))).alias("word"))
    counts = dict(found.groupBy("word").count().collect())  # at most a row per known word
    return sorted(known, key=lambda word: (counts.get(word, 0), word))


def _list(words: list[str]) -> Column:
    return F.array(*[F.lit(word) for word in words])


def notices_found(texts: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                  contained: float = CONTAINED) -> DataFrame:
    """Every block of ``texts`` (doc_id, text_key, text) with a phrase or notice that it holds.

    Returns doc_id, text_key, block, label, in_row, ``starts`` (the words, from 0, where a
    phrase begins; each is listed by one block only) and ``share`` (of the notice's words).
    """
    templates = _templates(texts.sparkSession, phrases, notices, contained)
    given = templates.collect()  # as many rows as the caller gave phrases and notices
    if not given:
        return texts.select("doc_id", "text_key", F.lit(0).alias("block"), F.lit("").alias("label"), F.lit(True).alias("in_row"),
                            F.array(F.lit(0)).alias("starts"), F.lit(0.0).alias("share")).limit(0)
    ranked = _by_rarity(texts, sorted({word for t in given for word in t.words}))
    prefixes = {t.label: [w for w in ranked if w in t.words][: len(t.words) - t.needed + 1] for t in given}
    stride = max(len(t.said) for t in given)
    least = min(t.needed for t in given)

    first_words = _list(sorted({word for prefix in prefixes.values() for word in prefix}))
    blocks = (texts.select("doc_id", "text_key", words_of(F.col("text")).alias("words"))
              .where(F.arrays_overlap("words", first_words))
              .select("doc_id", "text_key", F.posexplode(F.transform(
                  F.sequence(F.lit(0), F.size("words") - 1, F.lit(stride)), lambda at: F.slice("words", at + 1, 2 * stride))).alias("block", "words"))
              .where(F.arrays_overlap("words", first_words))
              .withColumn("known", F.array_intersect(_list(ranked), "words")))
    prefix = F.slice("known", 1, F.greatest(F.size("known") - least + 1, F.lit(0)))
    entries = blocks.select("*", F.posexplode(prefix).alias("at", "word"))

    sides = templates.select("label", "in_row", "said", F.array_intersect(_list(ranked), "words").alias("asked"), "needed")
    sides = sides.select("*", F.posexplode(F.slice("asked", F.lit(1), F.size("asked") - F.col("needed") + 1)).alias("asked_at", "word"))
    rest = F.least(F.size("known") - F.col("at"), F.size("asked") - F.col("asked_at"))  # what both can share from this word on
    pairs = (entries.join(by_size(sides), "word")
             .where((F.size("known") >= F.col("needed")) & (rest >= F.col("needed")))
             .withColumn("common", F.array_intersect("known", "asked"))
             .where((F.size("common") >= F.col("needed")) & (F.col("common")[0] == F.col("word"))))  # a pair meets in its first common word only
    begins = F.filter(F.sequence(F.lit(0), F.least(F.lit(stride), F.size("words")) - 1),
                      lambda at: F.slice("words", at + 1, F.size("said")) == F.col("said"))
    return (pairs.select("doc_id", "text_key", "block", "label", "in_row",
                         F.when(F.col("in_row"), F.transform(begins, lambda at: at + F.col("block") * stride)).otherwise(F.array().cast("array<int>")).alias("starts"),
                         (F.size("common") / F.size("asked")).alias("share"))
            .where(~F.col("in_row") | (F.size("starts") > 0)))


def licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
             contained: float = CONTAINED) -> DataFrame:
    """The licenses that each document names; a row per row of ``docs`` (columns doc_id and text).

    Returns doc_id, n_words, n_base (places of ``phrases``), first_word and last_word (the
    first and last of them, NULL without any), base_labels, labels (with those of
    ``notices``; both sorted and joined by commas) and score (the greatest share of a
    notice's words found together, 1 for a phrase, 0 for none). NULL texts are empty, texts
    of any length are searched whole, and repeated rows get equal results. Other columns
    have no effect, and an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    found = (notices_found(texts, phrases, notices, contained)
             .groupBy("doc_id", "text_key", "block", "label", "in_row").agg(F.first("starts").alias("starts"), F.max("share").alias("share"))
             .groupBy("doc_id", "text_key")
             .agg(F.sum(F.size("starts")).alias("n_base"), F.min(F.array_min("starts")).alias("first_word"), F.max(F.array_max("starts")).alias("last_word"),
                  F.collect_set(F.when(F.col("in_row"), F.col("label"))).alias("base_labels"), F.collect_set("label").alias("labels"), F.max("share").alias("score")))
    found = by_size(stored(found.withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})))
    names = {c: F.coalesce(F.array_join(F.array_sort(c), ","), F.lit("")).alias(c) for c in ("base_labels", "labels")}
    return (texts.select("doc_id", "text_key", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"))
            .join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long"), F.col("last_word").cast("long"),
                    names["base_labels"], names["labels"], F.coalesce("score", F.lit(0.0)).alias("score")))


def licenses_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``licenses`` over the documents table."""
    return licenses(read_table(spark, folder, "documents"))
