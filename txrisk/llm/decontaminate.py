"""Finding documents that hold passages of an evaluation benchmark.

Greedy string tiling covers a benchmark item with the longest word runs it shares with a
document, in any order, so an item counts as leaked even when its parts were reordered
or interrupted. Runs of five words are the seeds: documents and items are joined on their
hashes, first on the telling ones, without which no document can cover enough of an item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from .storage import stored
from .words import hash_words, slices

TILE_WORDS = 5
MIN_COVERAGE = 0.5
_SLICES, _SLICE_BITS = 1024, 32768  # a bitmap of 4 MB, however large the benchmark
_DOC, _ITEM = ["doc_id", "text_key"], ["item_id", "item_key"]


def tile(item_at: np.ndarray, text_at: np.ndarray) -> list[int]:
    """Lengths of the tiles, given where runs of ``TILE_WORDS`` words match in item and text.

    Matches on one diagonal join into the longest common runs. The longest is marked
    first; what marked words leave of the others competes again with its new length.
    """
    order = np.lexsort((item_at, text_at - item_at))
    item_at, text_at = item_at[order], text_at[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(item_at) != 1) | (np.diff(text_at) != 1)
    begin = np.flatnonzero(fresh)
    lengths = np.diff(np.append(begin, len(order))) + TILE_WORDS - 1
    heap = [(-int(n), int(a), int(b)) for n, a, b in zip(lengths, item_at[begin], text_at[begin])]
    heapify(heap)
    in_item, in_text, tiles = set(), set(), []
    while heap:
        length, a, b = heappop(heap)
        free, run = [], 0
        for i in range(-length + 1):
            if i < -length and a + i not in in_item and b + i not in in_text:
                run += 1
            else:
                free.append((run, i - run))
                run = 0
        if free[0][0] == -length:
            in_item.update(range(a, a - length))
            in_text.update(range(b, b - length))
            tiles.append(-length)
        else:
            for run, at in free:
                if run >= TILE_WORDS:
                    heappush(heap, (-run, a + at, b + at))
    return tiles


def _item_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of ``TILE_WORDS`` words of each item."""
    for batch in batches:
        for part in slices(batch):
            words = hash_words(part.column("text"), lower=True)
            runs, first = words.runs(TILE_WORDS)
            owner = np.repeat(np.arange(part.num_rows), np.diff(first))
            yield pa.RecordBatch.from_arrays(
                [part.column(name).take(pa.array(owner)) for name in _ITEM]
                + [pa.array(np.diff(words.first)[owner]), pa.array(np.arange(len(runs)) - first[owner]), pa.array(runs.view(np.int64))],
                [*_ITEM, "item_words", "item_at", "run"])


def _run_bitmap(runs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the top 25 bits of every run are marked."""
    place = F.shiftrightunsigned("run", 39)
    parts = (runs.groupBy(F.shiftrightunsigned("run", 54).alias("slice"))
             .agg(F.bitmap_construct_agg(place % _SLICE_BITS).alias("bits")).collect())
    bitmap = np.zeros((_SLICES, _SLICE_BITS // 8), np.uint8)
    for part in parts:
        bitmap[part["slice"]] = np.frombuffer(part["bits"], np.uint8)
    return bitmap.reshape(-1)


def _seed_finder(spark: SparkSession, bitmap: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the documents with runs that the bitmap knows, and where those runs are."""
    shared = spark.sparkContext.broadcast(bitmap)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                runs, first = hash_words(part.column("text"), lower=True).runs(TILE_WORDS)
                place = (runs >> np.uint64(39)).astype(np.int64)
                at = np.flatnonzero(shared.value[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                ends = np.searchsorted(at, first)
                owner = np.flatnonzero(np.diff(ends))
                seeds = pa.StructArray.from_arrays(
                    [pa.array(runs[at].view(np.int64)), pa.array(at - np.repeat(first[:-1], np.diff(ends)))], ["run", "text_at"])
                lists = pa.ListArray.from_arrays(pa.array(np.append(ends[owner], len(at)).astype(np.int32)), seeds)
                yield pa.RecordBatch.from_arrays([*(part.column(name).take(pa.array(owner)) for name in _DOC), lists], [*_DOC, "seeds"])

    return find


def telling_places(spread: np.ndarray, item_words: int, min_coverage: float) -> np.ndarray:
    """Places of the runs of which every leaking document holds at least one.

    ``spread`` says for each run of an item how many runs of the benchmark equal it. The
    most widespread ones are left out for as long as all of them together cover too few
    words for a leak, so an opening that many items share brings no pairs about.
    """
    rank = np.empty(len(spread), np.int64)
    rank[np.argsort(-spread, kind="stable")] = np.arange(len(spread))
    covered_from = np.full(item_words, len(spread))
    for i in range(TILE_WORDS):
        covered_from[i:i + len(rank)] = np.minimum(covered_from[i:i + len(rank)], rank)
    needed = max(1, int(np.ceil(min_coverage * item_words)))
    return np.flatnonzero(rank >= np.sort(covered_from)[needed - 1])


def _telling_runs(runs: DataFrame, min_coverage: float) -> DataFrame:
    """``item`` and ``run`` of the telling runs of every item."""
    @F.pandas_udf(ArrayType(IntegerType()))
    def places(spread: pd.Series, item_words: pd.Series) -> pd.Series:
        return pd.Series([telling_places(np.asarray(n), size, min_coverage) for n, size in zip(spread, item_words)], dtype=object)

    counted = (runs.join(runs.groupBy("run").agg(F.count("*").alias("n")), "run").groupBy("item", "item_words")
               .agg(F.sort_array(F.collect_list(F.struct("item_at", "run", "n"))).alias("runs")))
    return (counted.select("item", "runs", F.explode(places("runs.n", "item_words")).alias("at"))
            .select("item", F.get("runs.run", F.col("at")).alias("run")).distinct())


@F.pandas_udf(ArrayType(IntegerType()))
def _tiles(matches: pd.Series) -> pd.Series:
    """The tile lengths of each list of matching places."""
    def lengths(own) -> list[int]:
        at = np.array([(m["item_at"], m["text_at"]) for m in own], np.int64)
        return tile(at[:, 0], at[:, 1])

    return pd.Series([lengths(own) for own in matches], dtype=object)


def _leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, min_coverage: float) -> tuple[DataFrame, DataFrame]:
    """The leaks of each different document ``doc``, and a row per document that shares any run."""
    id_type, item_type = (frame.schema[name].dataType.simpleString() for frame, name in ((docs, "doc_id"), (benchmark, "item_id")))
    items = benchmark.where("text is not null").select("item_id", F.xxhash64("text").alias("item_key"), "text").dropDuplicates(_ITEM)
    runs = stored(spark, items.mapInArrow(_item_runs, f"item_id {item_type}, item_key long, item_words long, item_at long, run long")
                  .select(F.struct(*_ITEM).alias("item"), "item_words", "item_at", "run"), "benchmark-runs")
    found = stored(spark, docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        _seed_finder(spark, _run_bitmap(runs)), f"doc_id {id_type}, text_key long, seeds array<struct<run:long,text_at:long>>")
        .select(F.struct(*_DOC).alias("doc"), "seeds"), "benchmark-seeds")
    seeds = found.dropDuplicates(["doc"]).select("doc", F.inline("seeds"))
    pairs = seeds.select("doc", "run").distinct().join(_telling_runs(runs, min_coverage), "run").select("doc", "item").distinct()
    matches = (pairs.join(runs, "item").join(seeds, ["doc", "run"]).groupBy("doc", "item", "item_words")
               .agg(F.collect_list(F.struct("item_at", "text_at")).alias("matches"))
               .where(TILE_WORDS * F.size(F.array_distinct("matches.item_at")) >= min_coverage * F.col("item_words")))
    covered = F.aggregate("tiles", F.lit(0), lambda total, length: total + length)
    leaks = (matches.select("doc", "item", "item_words", _tiles("matches").alias("tiles"))
             .select("doc", "item.item_id", F.size("tiles").alias("n_tiles"), covered.alias("matched_words"),
                     F.col("item_words").cast("int").alias("item_words"))
             .withColumn("coverage", F.col("matched_words") / F.col("item_words")).where(F.col("coverage") >= min_coverage))
    return leaks, found.select("doc")


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per document and leaked item: ``doc_id``, ``item_id``, tiles, matched words and coverage.

    Needs ``doc_id`` and ``text``, and ``item_id`` and ``text`` in ``benchmark``; ids are of any
    type, other columns are ignored. Words are compared without regard to the case of A-Z.
    An item leaks when tiles of at least five words cover ``min_coverage`` of its words; items
    of fewer than five words never do, nor do null and empty texts. Documents that leak nothing
    have no row. Repeated documents are reported each, repeated items once; different texts
    under one ``item_id`` are items of their own.

    Only documents that share a run with the benchmark leave the task that reads them.
    """
    leaks, found = _leaks(spark, docs, benchmark, min_coverage)
    return found.join(leaks, "doc").select("doc.doc_id", "item_id", "n_tiles", "matched_words", "item_words", "coverage")


def without_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The rows of ``docs`` that leak no item of ``benchmark``, unchanged. See ``find_leaks``."""
    leaks, _ = _leaks(spark, docs, benchmark, min_coverage)
    leaking = stored(spark, leaks.select(F.col("doc").alias("__leaking")).distinct(), "leaking")
    return docs.join(leaking, F.struct("doc_id", F.xxhash64("text").alias("text_key")) == F.col("__leaking"), "left_anti")
