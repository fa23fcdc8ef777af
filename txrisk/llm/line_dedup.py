"""Removal of passages of whole lines that repeat across a corpus.

Every three consecutive lines form a window. A window whose lines already occurred
earlier (in a document with a smaller id, or further up in the same one) is a repeat;
all lines that lie in a repeated window are removed. A text of fewer lines is one window
by itself, so copies of it go as a whole. One or two common lines within longer texts stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import has_word, let
from .storage import stored

WINDOW_LINES = 3
NO_LINE = "\n"  # stands for the lines a short text lacks; no line can equal it
_JOINED = ["__repeats_id", "__repeats_text", "__repeats_starts"]  # beside any columns of the documents


def _window_hashes(text: Column, size: int) -> Column:
    """(position, hash) of each run of ``size`` lines that holds a word; a shorter text is one run."""
    def hashes(lines: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(lines) - size, F.lit(0))), lambda at: F.struct(
            at.alias("at"),
            F.when(has_word(F.array_join(F.slice(lines, at + 1, size), "")),
                   F.xxhash64(*[F.coalesce(F.get(lines, at + i), F.lit(NO_LINE)) for i in range(size)])).alias("window")))

    return F.when(text.isNotNull(), let(F.split(text, "\n"), hashes))


def _without(text: Column, starts: Column, size: int) -> Column:
    """``text`` without the lines that any window beginning at ``starts`` covers."""
    covered = F.flatten(F.transform(starts, lambda at: F.sequence(at, at + size - 1)))
    return let(F.split(text, "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered), lambda at: F.get(lines, at)), "\n"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with repeated line windows cut from ``text``, plus ``n_lines`` and ``n_removed``.

    Needs ``doc_id`` and ``text``; other columns pass through, but for those named like
    the two counts, which are replaced. Lines are compared exactly, as split at ``\\n``.
    Null texts stay null with no lines; texts without a word stay as they are. A text
    whose lines all repeat becomes empty. Rows that agree in id and text are one document
    stored several times and are all cleaned alike; of other equal texts the smallest
    id keeps its lines.

    Windows are reduced to a count and a first position by a partial aggregate, so a
    passage that a large share of documents holds costs one row per task; the join back
    is an ordinary equi-join whose skewed partitions adaptive execution splits.
    """
    docs = docs.drop("n_lines", "n_removed")
    key = [F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text")]
    windows = stored(spark, docs.select(*key, F.explode(_window_hashes(F.col("text"), window)).alias("w"))
                     .select("_id", "_text", "w.at", "w.window").where("window is not null"), "line-windows")
    firsts = (windows.groupBy("window").agg(F.min(F.struct("_id", "_text", "at")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("window", "first"))
    repeats = (windows.join(firsts, "window")
               .where(~F.struct("_id", "_text", "at").eqNullSafe(F.col("first")))
               .groupBy("_id", "_text").agg(F.collect_set("at")).toDF(*_JOINED))
    own_id, own_text, starts = map(F.col, _JOINED)
    joined = docs.join(repeats, F.col("doc_id").eqNullSafe(own_id) & (F.xxhash64("text") == own_text), "left")
    lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    cleaned = F.when(starts.isNull(), F.col("text")).otherwise(_without(F.col("text"), starts, window))
    covered = F.coalesce(F.size(F.array_distinct(F.flatten(F.transform(
        starts, lambda at: F.sequence(at, at + window - 1))))), F.lit(0))
    removed = F.least(lines, covered)
    return joined.select(*[cleaned.alias(c) if c == "text" else F.col(c) for c in docs.columns],
                         lines.cast("long").alias("n_lines"), removed.cast("long").alias("n_removed"))
