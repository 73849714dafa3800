"""Benchmark passages in a corpus, found by spaced seeds.

A seed is the hash of the words under the ones of a fixed mask; the words under its zeros
are ignored, so a replaced word there does not hide a match. The seeds of all benchmark
items are joined with those at every place of every text. A hit only proposes where in the
text the item would begin: there all its words are compared with the text's, place by place,
and an item counts as contained when the equal words make up enough of it.

Only Spark functions are used. An item shorter than the masks has one seed, the hash of all
its words, which is joined with the texts' windows of the same length. Null and empty texts and items match nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copperline.llm.storage import written
from copperline.llm.word_columns import hashes, once, windows, words

MASKS = ["11011011", "11100111"]
COVERED = 0.6
BROADCAST_SEEDS = 1_000_000


def _seeds(texts: DataFrame, masks: list[str], *keep: str) -> DataFrame:
    seeds = windows(hashes(words(F.col("text"))), masks)
    rows = texts.select(*keep, F.posexplode(seeds).alias("n", "seed")).where("seed is not null")
    length = F.get(F.array(*(F.lit(len(mask)) for mask in masks)), F.col("n") % len(masks))
    return rows.select(*keep, "seed", F.expr(f"n div {len(masks)}").alias("place"), length.alias("length"))


def _words_at(found: Column) -> Callable[[Column], Column]:
    """For each proposal, the text's words where the item's would stand; null outside the text."""

    def parts(known: Column) -> Column:
        def part(hit: Column) -> Column:
            places = F.sequence(F.lit(0), hit["item_words"] - 1)
            there = F.transform(places, lambda k: F.get(known, hit["first_word"] + k))
            return F.struct(hit["item_id"], hit["item_key"], hit["first_word"], there.alias("there"))

        return F.transform(found, part)

    return parts


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, first_word (where the item would begin in the text), n_matched (words
    equal in place), item_words and cover, for each contained item; the best overlap of each pair."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    items = items.withColumns({"item_words": F.size(words(F.col("text"))), "item_key": F.xxhash64("text")})
    item = ["item_id", "item_key", "item_words"]
    whole = min(map(len, MASKS))
    short = items.where(F.col("item_words").between(1, whole - 1)).select("item_words").distinct().collect()
    masks = MASKS + ["1" * n for n in sorted(row[0] for row in short)]
    tests = _seeds(items, masks, *item).where(F.col("length") == F.least("item_words", F.lit(whole)))
    tests = written(tests.drop("length").withColumnRenamed("place", "at"), "benchmark-seeds")
    items = items.select(*item, hashes(words(F.col("text"))).alias("item"))
    if tests.count() <= BROADCAST_SEEDS:
        tests, items = F.broadcast(tests), F.broadcast(items)
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    hit = F.struct(*item, (F.col("place") - F.col("at")).cast("int").alias("first_word"))
    hits = _seeds(texts, masks, "doc_id").join(tests, "seed").groupBy("doc_id").agg(F.collect_set(hit).alias("found"))
    hits = written(hits, "benchmark-hits")
    parts = once(hashes(words(F.col("text"))), _words_at(F.col("found")))
    compared = texts.join(hits, "doc_id").select("doc_id", F.explode(parts).alias("hit")).select("doc_id", "hit.*")
    equal = F.size(F.filter(F.zip_with("there", "item", lambda a, b: a == b), lambda same: same))
    matched = compared.join(items, ["item_id", "item_key"]).withColumn("n_matched", equal)
    cover = F.col("n_matched") / F.col("item_words")
    best = matched.withColumn("cover", cover).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("cover", "n_matched", "item_words", "first_word")).alias("best")
    )
    return best.where(F.col("best.cover") >= COVERED).select(
        "doc_id", "item_id", "best.first_word", "best.n_matched", "best.item_words", "best.cover"
    )
