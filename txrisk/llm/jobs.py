"""The corpus operators applied to a folder of tables, with production settings.

Each job takes the session and the folder that holds ``documents.parquet`` (and the
other tables named), reads whole tables and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from . import (compression_quality, decontaminate, exact_dedup, host_quality, language_mix, line_dedup, near_dedup,
               packing, passage_dedup, token_counts, warc)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the line passages that already occurred: id, text and line counts."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(spark, docs)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of what is kept."""
    return passage_dedup.remove_repeated_passages(spark, _table(spark, data_dir, "documents")).drop("kept_text")


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules and come from a trusted source."""
    return host_quality.judge_by_host(spark, _table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document and its share."""
    return language_mix.identify_languages(spark, _table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packing.pack_documents(spark, _table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from ``labels``."""
    return compression_quality.score_quality(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``benchmark`` items that documents contain, with how much of each is covered."""
    return decontaminate.find_leaks(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which ones exceed 1,024 tokens."""
    return token_counts.count_tokens(spark, _table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and the one to keep."""
    return near_dedup.find_near_duplicates(spark, _table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes ``pages`` as web archives and lists the records read back from them."""
    pages = _table(spark, data_dir, "pages")
    path = new_work_dir(spark, "warc")
    warc.write_warc(pages, path)
    id_type = pages.schema["page_id"].dataType
    return warc.read_warc(spark, path).select(
        F.col("page_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies of others but for the case of A-Z, and which one stays."""
    docs = _table(spark, data_dir, "documents")
    path = f"{data_dir.rstrip('/')}/documents.parque[t]"  # a pattern: a stream takes a single file only through one
    index = new_work_dir(spark, "text-index")
    exact_dedup.start_index(spark.readStream.schema(docs.schema).parquet(path), index).awaitTermination()
    return exact_dedup.find_copies(spark, docs, exact_dedup.read_index(spark, index))
