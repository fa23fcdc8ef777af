"""Packing of tokenised documents into training sequences of fixed capacity.

Which lengths go together depends only on how many pieces of each length there are, so
the plan is made on a table of at most ``capacity`` counts, however many documents
exist. The pieces then look up their places by length and rank, in parallel.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from threading import Timer
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .byte_level import as_symbols, read_tokenizer
from .storage import stored

CAPACITY = 2048
END_OF_TEXT = b"\0\0\0\0"
CACHE_BYTES = 96 << 20
IDLE_SECONDS = 3  # after a task, until its worker lets go of the cached words
ENTRY_BYTES = 160  # what Python holds for a cached word beside its text and ids
RANK_BLOCK = 1 << 16


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit numbers.

    The vocabulary drops white space and never merges across it, so a text's ids are
    those of its words in order. Words of ASCII and western European letters are cut
    here into the runs that the vocabulary merges within, which recur far more often
    than whole words; all others go through the whole tokenizer. At most about
    ``CACHE_BYTES`` are held. The tasks of a stage follow each other closely and share them;
    once a worker has no further task, they are released.
    """

    _PLAIN = re.compile(r"(?!.*<\|)[!-~À-ÖØ-öø-ÿ]+")
    _RUNS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.runs: dict[str, bytes] = {}
        self.held = 0
        self.release = None

    def keep(self) -> None:
        """A task begins: hold on to the words."""
        if self.release:
            self.release.cancel()

    def release_soon(self) -> None:
        """A task ends: forget the words unless another one begins."""
        self.release = Timer(IDLE_SECONDS, self.forget)
        self.release.daemon = True
        self.release.start()

    def forget(self) -> None:
        self.clear()
        self.runs.clear()
        self.held = 0

    def _hold(self, text: str | bytes, ids: bytes) -> None:
        if self.held > CACHE_BYTES:
            self.forget()
        self.held += len(text) + len(ids) + ENTRY_BYTES

    def _run_ids(self, run: str) -> bytes:
        ids = self.runs.get(run)
        if ids is None:
            ids = np.array([t.id for t in self.merge(as_symbols(run))], "<u4").tobytes()
            self._hold(run, ids)
            self.runs[run] = ids
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if self._PLAIN.fullmatch(text):
            ids = b"".join(map(self._run_ids, self._RUNS.findall(text.lower())))
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self._hold(word, ids)
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The vocabulary, kept for all tasks of a Python worker."""
    return WordIds(tokenizer_json)


def cut_into_pieces(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None,
                    capacity: int = CAPACITY) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of each document's pieces.

    A document is its token ids and one closing id 0; a longer one than ``capacity`` is
    cut every ``capacity`` tokens.
    """
    vocabulary = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path, "word_bpe_49k.json"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, step = word_ids(vocabulary.value), 4 * capacity
        known.keep()
        try:
            for batch in batches:
                row, at, size, check = [], [], [], []
                for i, text in enumerate(batch.column("text")):
                    ids = b"".join(map(known.__getitem__, (text.as_py() or b"").split())) + END_OF_TEXT
                    for start in range(0, len(ids), step):
                        part = ids[start:start + step]
                        row.append(i)
                        at.append(start // 4)
                        size.append(len(part) // 4)
                        check.append(crc32(part))
                start = np.array(at, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array((start // capacity).astype(np.int32)),
                     pa.array(start), pa.array(size, pa.int64()), pa.array(check, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
        finally:
            known.release_soon()

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        pieces, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


class _Plan:
    """Sequences grouped by free space, and the placements made so far.

    A placement puts pieces ``first_rank`` onwards of one length into consecutive
    sequences, ``each`` per sequence, beginning at ``offset``.
    """

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.gaps: list[int] = []
        self.groups: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.placed: list[tuple[int, int, int, int, int, int]] = []
        self.used: dict[int, int] = defaultdict(int)

    def free(self, gap: int, first: int, count: int) -> None:
        if gap and count:
            if not self.groups[gap]:
                insort(self.gaps, gap)
            self.groups[gap].append((first, count))

    def take(self, at_least: int) -> tuple[int, int, int] | None:
        """A group of sequences with the least free space that fits, removed from the plan."""
        at = bisect_left(self.gaps, at_least)
        if at == len(self.gaps):
            return None
        gap = self.gaps[at]
        first, count = self.groups[gap].pop()
        if not self.groups[gap]:
            self.gaps.pop(at)
        return gap, first, count

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def place(self, length: int, n: int, first: int, each: int, gap: int) -> None:
        self.placed.append((length, self.used[length], n, first, each, self.capacity - gap))
        self.used[length] += n


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go, given how many there are of each.

    Of pieces above a third of the capacity at most two share a sequence, so they are
    matched in pairs: the longest left takes the longest partner that fits. Shorter
    pieces, longest first, fill the tightest gap that holds them; new sequences open
    only when none does. Pieces of equal length are placed in whole runs.
    """
    plan, left = _Plan(capacity), dict(counts)
    large = sorted(length for length in left if 3 * length > capacity)
    for length in reversed(large):
        at = bisect_left(large, capacity - length + 1) - 1
        while left[length] and at >= 0:
            other = large[at]
            n = left[length] // 2 if other == length else min(left[length], left[other])
            if other <= length and n:
                first = plan.open(n)
                plan.place(length, n, first, 1, capacity)
                plan.place(other, n, first, 1, capacity - length)
                plan.free(capacity - length - other, first, n)
                left[length] -= n
                left[other] -= n
            at -= 1
        if n := left[length]:
            first = plan.open(n)
            plan.place(length, n, first, 1, capacity)
            plan.free(capacity - length, first, n)
            left[length] = 0
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while n := left[length]:
            gap, first, count = plan.take(length) or (capacity, None, -(-n // (capacity // length)))
            first = plan.open(count) if first is None else first
            each = gap // length
            full = min(count, n // each)
            if full:
                plan.place(length, full * each, first, each, gap)
                plan.free(gap - each * length, first, full)
            rest = min(n - full * each, each) if full < count else 0
            if rest:
                plan.place(length, rest, first + full, rest, gap)
                plan.free(gap - rest * length, first + full, 1)
            plan.free(gap, first + full + bool(rest), count - full - bool(rest))
            left[length] -= full * each + rest
    return pd.DataFrame(plan.placed, columns=["length", "first_rank", "n", "first_sequence", "each", "offset"])


def _ranked(pieces: DataFrame) -> DataFrame:
    """Stored ``pieces`` with their ``rank`` among those of equal length.

    Rows are counted in blocks of their files and numbered within each block, so that no
    task sorts more than a block, even where most pieces have the same length.
    """
    own = pieces.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    own = own.withColumn("block", F.floor(F.col("row") / RANK_BLOCK))
    key = ["length", "file", "block"]
    before = Window.partitionBy("length").orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = own.groupBy(*key).count().select(*key, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = own.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy("row")) - 1)
    return within.join(starts, key).withColumn("rank", F.col("rank") + F.col("before")).select(*pieces.columns, "rank")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None,
                   capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: ``cut_into_pieces`` with its ``sequence_id`` and ``offset`` there.

    Needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts are
    documents of the closing id alone. Repeated rows are packed each. Sequences are
    filled from offset 0 without gaps; an empty table gives no sequences.
    """
    pieces = stored(spark, cut_into_pieces(spark, docs, tokenizer_path, capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan = spark.sparkContext.broadcast(
        {length: p.sort_values("first_rank").to_numpy() for length, p in plan_sequences(counts, capacity).groupby("length")})

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for size, ranks in rank.groupby(length.to_numpy()):
            runs, at = plan.value[size], ranks.to_numpy()
            _, first_rank, _, first, each, offset = runs[np.searchsorted(runs[:, 1], at, side="right") - 1].T
            own = np.flatnonzero(length.to_numpy() == size)
            out[own, 0] = first + (at - first_rank) // each
            out[own, 1] = offset + (at - first_rank) % each * size
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return _ranked(pieces).withColumn("place", place("length", "rank")).select(*pieces.columns, "place.*")
