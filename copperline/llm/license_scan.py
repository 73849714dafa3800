"""License mentions and notices in texts, found by voting along diagonals.

The hashes of all neighbouring word pairs are joined with the pairs of the templates below.
A hit votes for the diagonal "place in the text minus place in the template": words that
stand in the template's order share one diagonal, and a missing or an added word moves to a
diagonal next to it. Votes of neighbouring diagonals are merged, as many as a text with few words added or
missing would meet, and a merged span counts if it covers enough of the template. So a notice's
words must stand in order within about its length. A phrase must be complete and unbroken, on
one diagonal.

Only Spark functions are used. The templates are a fixed, small table. Null and empty texts
have no words and no labels; rows repeated exactly each get the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copperline.llm.word_columns import hashes, windows, words

#: Phrases that name a license, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of common license notices, and the labels they earn when mostly present.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of"
    " the gnu general public license as published by the free software foundation": "gpl-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software"
    " and associated documentation files": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met": "bsd-notice",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
}
COVERED = 0.8
#: Words that may be added to or missing from a notice: two, or one for each eight of a longer one.
STRAY = 2
STRAY_SHARE = 8


def _templates(documents: DataFrame) -> DataFrame:
    rows = [(text, label, True) for text, label in PHRASES.items()]
    rows += [(text, label, False) for text, label in NOTICES.items()]
    table = documents.sparkSession.createDataFrame(rows, "template string, label string, phrase boolean")
    pairs = windows(hashes(words(F.col("template"))), ["11"])
    return table.select("label", "phrase", F.size(pairs).alias("pairs"), F.posexplode(pairs).alias("at", "pair"))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_base (phrases found), first_word and last_word (their smallest and
    largest start), base_labels, labels (of phrases and notices) and score (the best cover)."""
    key = F.xxhash64("doc_id", "text").alias("row_key")
    found = words(F.col("text"))
    pairs = documents.select(key, F.posexplode(windows(hashes(found), ["11"])).alias("place", "pair"))
    hits = pairs.join(F.broadcast(_templates(documents)), "pair")
    diagonals = hits.groupBy("row_key", "label", "phrase", "pairs", (F.col("place") - F.col("at")).alias("start")).agg(
        F.collect_set("at").alias("covered")
    )
    longest = max(len(text.split()) for text in NOTICES)
    order = Window.partitionBy("row_key", "label", "phrase").orderBy("start")
    after = order.rangeBetween(0, max(STRAY, longest // STRAY_SHARE))
    stray = F.when(F.col("phrase"), 0).otherwise(F.greatest(F.lit(STRAY), F.floor(F.col("pairs") / STRAY_SHARE)))
    spans = diagonals.withColumn("near", F.collect_list(F.struct("start", "covered")).over(after))
    merged = F.filter("near", lambda diagonal: diagonal["start"] <= F.col("start") + stray)
    together = F.array_distinct(F.flatten(F.transform(merged, lambda diagonal: diagonal["covered"])))
    spans = spans.withColumn("cover", F.size(together) / F.col("pairs"))
    spans = spans.where(F.col("cover") >= F.when(F.col("phrase"), 1.0).otherwise(COVERED))
    base = lambda c: F.when(F.col("phrase"), F.col(c))
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    labels = spans.groupBy("row_key").agg(
        F.count(base("start")).alias("n_base"),
        F.min(base("start")).cast("long").alias("first_word"),
        F.max(base("start")).cast("long").alias("last_word"),
        joined(base("label")).alias("base_labels"),
        joined("label").alias("labels"),
        F.max("cover").alias("score"),
    )
    rows = documents.select("doc_id", key, F.size(found).cast("long").alias("n_words"))
    return rows.join(labels, "row_key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
