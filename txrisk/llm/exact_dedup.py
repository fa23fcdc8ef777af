"""Exact deduplication of documents that keep arriving.

A stream reads each new file once and keeps, for every text it has met, a digest, how
often it came, and the identifier and place of the document that stays: the one with
the largest identifier. This index lives in keyed state on disk, without expiry, so a
copy is found however late it arrives, and a stopped stream goes on where it was. Later
arrivals can displace the document that stays, so verdicts are read from the index once
the stream has caught up. Wherever digests agree, the texts themselves are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .repeats import repeat_candidates
from .storage import stored

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
NO_RESERVED_SPACE = ("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else unchanged; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))  # ASCII alone: the same, but faster
            .otherwise(F.translate(text, _LETTERS, _LETTERS.lower())))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _located(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """``doc_id``, the normalised ``text``, its ``digest``, and where the row is stored."""
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    text = normalised(F.col("text"))
    return docs.select("doc_id", text.alias("text"), digest(text).alias("digest"), place.alias("place"))


def start_index(arriving: DataFrame, checkpoint_dir: str, digest: Callable[[Column], Column] = sha256) -> StreamingQuery:
    """Bring the index in ``checkpoint_dir`` up to date with the stream ``arriving``, then stop.

    ``arriving`` reads Parquet files with ``doc_id`` and ``text``. Files that an earlier
    run has indexed are not read again. Each partition of the state has a store of its own,
    so the session is told not to reserve disk space for them.
    """
    conf = arriving.sparkSession.conf
    conf.set(*NO_RESERVED_SPACE)
    before = conf.get(STATE_PROVIDER, None)
    conf.set(STATE_PROVIDER, ON_DISK)
    try:
        counted = _located(arriving, digest).groupBy("digest").agg(F.count("*"), F.max(F.struct("doc_id", "place")))
        return (counted.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint_dir)
                .trigger(availableNow=True).start())
    finally:
        if before is None:
            conf.unset(STATE_PROVIDER)
        else:
            conf.set(STATE_PROVIDER, before)


def read_index(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The index as a table: ``digest``, ``group_size`` and ``keeper`` (``doc_id`` and ``place``)."""
    return spark.read.format("statestore").load(checkpoint_dir).select(
        "key.digest", F.col("value.count").alias("group_size"), F.col("value.max").alias("keeper"))


def _verdicts(rows: DataFrame) -> DataFrame:
    """The result columns of documents joined with their group; those without one are alone."""
    alone = F.col("group_size").isNull()
    return rows.select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("keep_id"),
                       F.when(alone, 1).otherwise(F.col("group_size")).alias("group_size"),
                       (alone | (F.col("place") == F.col("keeper.place"))).alias("kept"), "text_sha256")


def find_copies(spark: SparkSession, docs: DataFrame, index: DataFrame,
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every document.

    ``docs`` are the Parquet files that ``index`` covers; columns other than ``doc_id``
    and ``text`` are ignored. Texts are equal when they agree but for the case of A-Z; a
    null text is an empty one. Of equal texts the largest ``doc_id`` stays. Of rows that
    share it too, one stays; a missing id gives way to any other. An empty table gives an
    empty result.

    Texts are compared byte by byte where digests agree: as least and greatest text of a
    digest, which each task reduces before any shuffle, and only for documents that the
    index shows to repeat. Different texts under one digest are then grouped by text.
    """
    rows = _located(docs, digest)
    repeated = index.where("group_size > 1")
    marked, may_repeat = repeat_candidates(rows, F.col("digest"), repeated, F.col("digest"))
    clashing = stored(spark, marked.where(may_repeat).groupBy("digest").agg((F.min("text") != F.max("text")).alias("differ"))
                      .where("differ").select("digest"), "digest-clashes")
    own = rows.select("doc_id", "digest", "place", sha256(F.col("text")).alias("text_sha256"))
    if clashing.isEmpty():
        return _verdicts(own.join(repeated, "digest", "left"))
    unclear = rows.join(clashing, "digest").withColumn("text_sha256", sha256(F.col("text")))
    by_text = unclear.groupBy("digest", "text").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "place")).alias("keeper"))
    return _verdicts(own.join(clashing, "digest", "left_anti").join(repeated, "digest", "left")).union(
        _verdicts(unclear.join(by_text, ["digest", "text"])))
