"""Turns raw documents into deduplicated, clean training text with token ids.

STAGES names the steps in order. Each takes (spark, docs, data_dir) and returns what is left
of `docs`; all but the last keep the columns of the documents table. `run` applies them to
the whole table, writing each stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copperline.llm import decontamination, line_dedup, near_duplicates, pieces, toxicity
from copperline.llm.jobs import table, tokenizer_file
from copperline.llm.storage import written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity grammar rejects."""
    # Scoring adds columns; the documents' own ones may have the same names.
    own = {name: f"own {name}" for name in docs.columns if name not in ("doc_id", "text")}
    scored = toxicity.score_documents(docs.withColumnsRenamed(own), table(spark, data_dir, "labels"))
    kept = scored.where("predicted = 0").select("doc_id", "text", *own.values())
    return kept.withColumnsRenamed({renamed: name for name, renamed in own.items()}).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut runs of lines seen earlier; documents without any text, or left without, are dropped."""
    cut = line_dedup.remove_repeated_lines(docs)
    return cut.where(F.col("text").rlike(r"\S")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicates (5-word shingles, similarity 0.8) keep the smallest doc_id."""
    groups = near_duplicates.near_duplicate_groups(docs, size=5, percent=80)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that contain a benchmark item."""
    leaks = decontamination.benchmark_overlaps(docs, table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every text."""
    return pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
