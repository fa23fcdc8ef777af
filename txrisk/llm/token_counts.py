"""Token counts of texts under a byte-level byte-pair vocabulary.

Only counts are needed, so no token ids are produced: a piece of text begins as a list
of single-byte symbols, merging pairs by rank, and every merge lowers the count by one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_level import as_symbols, read_tokenizer

TOKEN_LIMIT = 1024
CACHE_ENTRIES = 600_000

#: How byte-level vocabularies of this family cut text before merging: contractions,
#: then runs of letters, of digits and of other characters with an optional space before,
#: then white space.
_SPACE = r"\p{White_Space}"
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
                      rf"|{_SPACE}+(?![^{_SPACE}])|{_SPACE}+")
#: A space before white space or at the end: text can't be cut at its spaces alone.
_SPACE_RUN = regex.compile(r" (?=\s|\Z)")


class PairMerger:
    """Counts the tokens of texts by merging pairs, remembering pieces already counted."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        model = settings["model"]
        self.ids = model["vocab"]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[self.ids[left], self.ids[right]] = (rank, self.ids[left + right])
        special = [regex.escape(t["content"]) for t in settings["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.chunks: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def merged_length(self, piece: str) -> int:
        """Symbols left of ``piece`` after merging the lowest-ranked adjacent pair until none is left.

        The symbols form a linked list; a heap holds the mergeable pairs by rank and
        position. A pair that changed since it was pushed is recognised by its rank.
        """
        symbols = [self.ids[s] for s in as_symbols(piece)]
        count, merges = len(symbols), self.merges
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        heap = [(found[0], i) for i in range(count - 1) if (found := merges.get((symbols[i], symbols[i + 1])))]
        heapify(heap)
        left = count
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if j >= count or symbols[i] < 0 or (found := merges.get((symbols[i], symbols[j]))) is None or found[0] != rank:
                continue
            symbols[i], symbols[j] = found[1], -1
            left -= 1
            after[i] = k = after[j]
            if k < count:
                before[k] = i
                if found := merges.get((symbols[i], symbols[k])):
                    heappush(heap, (found[0], i))
            if (h := before[i]) >= 0 and (found := merges.get((symbols[h], symbols[i]))):
                heappush(heap, (found[0], h))
        return left

    def _count_pieces(self, text: str) -> int:
        total, known = 0, self.pieces
        for piece in PIECE.findall(text):
            n = known.get(piece)
            if n is None:
                if len(known) >= CACHE_ENTRIES:
                    known.clear()
                n = known[piece] = self.merged_length(piece)
            total += n
        return total

    def count(self, text: str) -> int:
        """Tokens of a whole text; special tokens spelt out in it count as one each."""
        if self.special and "<" in text and (found := self.special.findall(text)):
            return len(found) + sum(map(self.count, self.special.split(text)))
        if not text or _SPACE_RUN.search(text):
            return self._count_pieces(text)
        first, *rest = text.split(" ")  # a space always begins a new piece here
        known = self.chunks
        if len(known) >= CACHE_ENTRIES:
            known.clear()
        total = self._count_pieces(first)
        for word in rest:
            n = known.get(word)
            if n is None:
                n = known[word] = self._count_pieces(" " + word)
            total += n
        return total


@lru_cache(maxsize=1)
def merger(tokenizer_json: str) -> PairMerger:
    """The merger of a vocabulary, kept for all tasks of a Python worker."""
    return PairMerger(tokenizer_json)


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None,
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every text.

    Needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts have
    no bytes and no tokens; repeated rows are counted each. The vocabulary is a
    byte-level ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in the folder
    TOKENIZER_DIR; its few megabytes are broadcast. No shuffle takes place.
    """
    vocabulary = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path, "byte_bpe_50k.json"))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = merger(vocabulary.value)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
