"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents its
predecessor kept and the folder of tables, and returns the documents that go on; the last
returns the packed sequences. ``run`` applies them to the table ``documents``, storing
each step's result as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import decontaminate, language_mix, line_dedup, near_dedup, packing
from txrisk.llm.columns import has_word
from txrisk.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without an identifiable language; ``lang`` becomes the one found.

    Null texts and texts without a letter go; repeated rows are judged alike. Where no
    document names a language there is nothing to learn from, and all rows stay.
    """
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs
    found = language_mix.language_mix(spark, docs, F.col("text"))
    return (docs.withColumn("__found", found).where(F.col("__found.lang_pred") != language_mix.UNKNOWN)
            .withColumn("lang", F.col("__found.lang_pred")).select(*docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut line passages that occurred before; documents of which nothing is left go.

    Null texts stay, and so do texts without a word. Repeated rows are cut alike.
    """
    cleaned = line_dedup.remove_repeated_lines(spark, docs)
    counted = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cleaned.where((F.col("n_removed") == 0) | has_word(F.col("text"))).withColumns(counted).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, with the smallest id of the group."""
    kept = near_dedup.documents_to_keep(spark, docs).select(F.struct("doc_id", "text_key").alias("__key"))
    keyed = docs.withColumn("__key", F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    return keyed.join(kept, "__key", "left_semi").dropDuplicates(["__key"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain items of the table ``benchmark``, each of their repeated rows too; null texts stay."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return decontaminate.without_leaks(spark, docs, benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences; null texts count as empty, repeated rows are packed each."""
    return packing.pack_documents(spark, docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``<data_dir>/documents.parquet`` and return the packed sequences."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
