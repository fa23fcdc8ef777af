"""Removal of passages that repeat across a corpus, word by word.

Every 20 consecutive words form a window; all words of a window that already occurred
earlier are removed. Windows are compared by 64-bit hashes in two steps. Each window is
first represented by the least hash of the eight-word runs in it, its anchor, which
neighbouring windows share: one value for about seven windows. Only windows whose anchor
occurs in several documents are then compared themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stored
from .words import hash_words, slices

WINDOW_WORDS = 20
ANCHOR_WORDS = 8


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, in log2(width) passes."""
    n, span, least = len(values) - width + 1, 1, values
    if n <= 0:
        return values[:0]
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[:n], least[width - span:width - span + n])


def _windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash and anchor of each window of each text."""
    words = hash_words(texts)
    runs, first = words.runs(WINDOW_WORDS)
    parts, part_first = words.runs(ANCHOR_WORDS)
    for i in range(len(texts)):
        yield (runs[first[i]:first[i + 1]],
               sliding_least(parts[part_first[i]:part_first[i + 1]], WINDOW_WORDS - ANCHOR_WORDS + 1))


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values), kind))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct anchors, and the starts of windows that it repeats itself."""
    for batch in batches:
        for part in slices(batch):
            anchors, again = [], []
            for windows, least in _windows(part.column("text")):
                anchors.append(np.unique(least).view(np.int64))
                repeat = np.ones(len(windows), bool)
                repeat[np.unique(windows, return_index=True)[1]] = False
                again.append(np.flatnonzero(repeat).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("tag"), part.column("text_key"), _lists(anchors, pa.int64()),
                 _lists(again, pa.int32())], ["doc_id", "tag", "text_key", "anchors", "again"])


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First occurrences in each document of the windows whose anchor other documents hold too."""
    for batch in batches:
        for part in slices(batch):
            starts, found = [], []
            for (windows, least), shared in zip(_windows(part.column("text")), part.column("shared")):
                distinct, at = np.unique(windows, return_index=True)
                near = np.isin(least[at].view(np.int64), shared.values.to_numpy())
                starts.append(at[near].astype(np.int32))
                found.append(distinct[near].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("tag"), _lists(starts, pa.int32()), _lists(found, pa.int64())],
                ["doc_id", "tag", "starts", "windows"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removes the covered words and digests the rest."""
    for batch in batches:
        total, removed, digest, kept = [], [], [], []
        for text, starts, copy in zip(batch.column("text"), batch.column("starts"), batch.column("is_copy")):
            words = (text.as_py() or b"").split()
            keep = words
            if copy.as_py() and len(words) >= WINDOW_WORDS:
                keep = []
            elif starts.is_valid and len(starts.values):
                edges = np.zeros(len(words) + 1, np.int32)
                at = np.unique(starts.values.to_numpy())
                edges[at] += 1
                edges[at + WINDOW_WORDS] -= 1
                keep = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            total.append(len(words))
            removed.append(len(words) - len(keep))
            kept.append(b" ".join(keep))
            digest.append(sha256(kept[-1]).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(digest, pa.string()),
             pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def remove_repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text`` of every document.

    Needs ``doc_id`` and ``text``; other columns are ignored. A word goes if it lies in a
    window that also starts in a document with a smaller id, or earlier in its own one.
    All windows are judged on the original texts. The kept words are joined by single
    spaces, and ``kept_sha256`` is the digest of that text. Null and empty texts have no
    words, and texts of fewer than 20 words lose none. Rows that agree in id and text
    count as one document; documents without an id come after all others.

    Equal texts are settled by their hash first. Anchors and windows are counted by
    partial aggregates, and hot ones are joined back by equi-joins that adaptive
    execution splits, so that no group has to fit into one task.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.hash("text").alias("tag"), F.xxhash64("text").alias("text_key"),
                       F.col("text").cast("binary").alias("text"))
    sketches = stored(spark, rows.mapInArrow(_anchors, f"doc_id {id_type}, tag int, text_key long, anchors array<long>, "
                                                       "again array<int>"), "anchors")
    later = F.coalesce(F.col("doc_id") > F.col("first"), F.col("first").isNotNull())
    firsts = sketches.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = sketches.select("doc_id", "tag", "text_key").join(firsts, "text_key").where(later).select("doc_id", "tag").distinct()
    copies = stored(spark, copies, "copies").select(F.col("doc_id").alias("copy_id"), F.col("tag").alias("copy_tag"))
    is_copy = F.col("doc_id").eqNullSafe(F.col("copy_id")) & (F.col("tag") == F.col("copy_tag"))

    anchors = sketches.join(copies, is_copy, "left_anti").select("doc_id", "tag", F.explode("anchors").alias("anchor"))
    common = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = anchors.join(common, "anchor").groupBy("doc_id", "tag").agg(F.collect_set("anchor").alias("shared"))
    shared = shared.toDF("own_id", "own_tag", "shared")
    is_own = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("tag") == F.col("own_tag"))
    suspects = stored(spark, rows.join(shared, is_own).select("doc_id", "tag", "text", "shared").mapInArrow(
        _suspects, f"doc_id {id_type}, tag int, starts array<int>, windows array<long>"), "windows")

    windows = suspects.select("doc_id", "tag", F.explode(F.arrays_zip("starts", "windows")).alias("w")).select(
        "doc_id", "tag", F.col("w.starts").alias("start"), F.col("w.windows").alias("window"))
    firsts = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = windows.join(firsts.select("window", "first"), "window").where(later).select("doc_id", "tag", "start")
    inner = sketches.where(F.size("again") > 0).select("doc_id", "tag", F.explode("again").alias("start"))
    covered = repeats.union(inner).groupBy("doc_id", "tag").agg(F.collect_set("start").alias("starts"))
    cuts = covered.join(copies, is_copy, "full").select(
        F.when(F.col("tag").isNull(), F.col("copy_id")).otherwise(F.col("doc_id")).alias("own_id"),
        F.coalesce("tag", "copy_tag").alias("own_tag"), "starts", F.col("copy_tag").isNotNull().alias("is_copy"))
    return rows.join(cuts, is_own, "left").select(
        "doc_id", "text", "starts", F.coalesce("is_copy", F.lit(False)).alias("is_copy")).mapInArrow(
        _cut, f"doc_id {id_type}, n_words long, n_removed long, kept_sha256 string, kept_text string")
