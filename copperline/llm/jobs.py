"""Jobs over a folder of corpus tables: `documents`, `benchmark`, `labels`, `embeddings`, `pages`.

Every function takes (spark, data_dir) and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copperline.llm import (
    decontamination,
    language_model,
    license_scan,
    line_dedup,
    near_duplicates,
    neighbours,
    pieces,
    ranked_search,
    repeated_strings,
    token_alignment,
    token_counts,
    toxicity,
    warc,
)
from copperline.llm.storage import bound_batches


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder, for jobs that read its texts in bounded batches."""
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per document, and which documents exceed a 2,048-token context."""
    path = tokenizer_file("word_bpe_49k.json")
    return token_counts.count_tokens(table(spark, data_dir, "documents"), path)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, with a round-trip check."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels outside the held-out fold."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_documents(docs, table(spark, data_dir, "labels")).drop("text")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under a language model of the training folds."""
    return language_model.score_documents(table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document less the runs of lines that stand earlier in the corpus."""
    return line_dedup.remove_repeated_lines(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, and where."""
    return decontamination.benchmark_overlaps(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document (3-word shingles, similarity 0.9)."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose number is divisible by 20."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing all strings of 200 bytes found twice leaves of each document."""
    cut = repeated_strings.remove_repeated_strings(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from WARC archives that hold each payload once."""
    index = warc.write_pages(table(spark, data_dir, "pages"))
    index = warc.rewrite_archives(warc.resolve_revisits(index))
    return warc.read_archives(index.select("archive").distinct()).drop("url")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for every benchmark item."""
    return ranked_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every document."""
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignment.align_documents(table(spark, data_dir, "documents"), *paths)
    digest = F.when(F.length("groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")
