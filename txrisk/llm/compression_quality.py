"""Text quality from how well a text compresses with examples of good and of bad text.

Two zstandard dictionaries are built from labelled text. A text that resembles the bad
examples shrinks more with theirs; the difference of the two sizes, relative to their
sum, is calibrated to a probability on further labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .language_mix import held_out

SAMPLE_DOCS = 3000
SAMPLE_TEXT_CHARS = 30_000
DICTIONARY_BYTES = 512 << 10
EXCERPT_BYTES = 512
CHUNK_BYTES = 512
LEVEL = 3
THRESHOLD = 0.3


class CompressionScorer:
    """The two dictionaries and the calibration of the size difference."""

    def __init__(self, good: list[bytes], bad: list[bytes]):
        self.dictionaries = [self._dictionary(texts) for texts in (good, bad)]
        self.weights = np.zeros(3)
        self._packers: list[zstandard.ZstdCompressor] | None = None

    @staticmethod
    def _dictionary(texts: list[bytes]) -> bytes:
        """Excerpts from the middle of the texts, end to end, as one dictionary of raw content."""
        size = max(EXCERPT_BYTES, DICTIONARY_BYTES // max(1, len(texts)))
        starts = [max(0, (len(text) - size) // 2) for text in texts]
        return b"\n".join(text[at:at + size] for text, at in zip(texts, starts))[:DICTIONARY_BYTES].ljust(8)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_packers": None}

    def features(self, text: str | None) -> tuple[float, float]:
        """The size difference relative to the sum, and the shrinkage with the better dictionary.

        Long texts are compressed in chunks, so that the dictionary counts throughout.
        """
        if self._packers is None:
            kinds = [zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for d in self.dictionaries]
            for kind in kinds:
                kind.precompute_compress(level=LEVEL)
            self._packers = [zstandard.ZstdCompressor(dict_data=kind, write_content_size=False) for kind in kinds]
        data = (text or "").encode()
        if not data:
            return 0.0, 1.0
        good, bad = (sum(len(packer.compress(data[i:i + CHUNK_BYTES])) for i in range(0, len(data), CHUNK_BYTES))
                     for packer in self._packers)
        return (bad - good) / (bad + good), min(good, bad) / len(data)

    def calibrate(self, texts: list[str], labels: np.ndarray) -> None:
        """Fit a logistic curve to the features by Newton's method with a small ridge."""
        x = self._design(np.array([self.features(text) for text in texts]))
        weights = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (labels - p) - 1e-3 * weights
            curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
            weights = weights + np.linalg.solve(curve, slope)
        self.weights = weights

    @staticmethod
    def _design(features: np.ndarray) -> np.ndarray:
        features = features.reshape(-1, 2)
        return np.column_stack([np.ones(len(features)), 20 * features[:, 0], features[:, 1]])

    def scores(self, texts: Iterator[str | None]) -> np.ndarray:
        x = self._design(np.array([self.features(text) for text in texts], float))
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> CompressionScorer | None:
    """Dictionaries and calibration from labelled documents outside the held-out fifth.

    At most ``sample_docs`` texts of each label (the first by a hash of the id) are used:
    half for the dictionaries, half for the calibration, where each label has its true
    weight. Texts of over 30,000 characters lend that many from their middle. None when
    either label has fewer than two texts.
    """
    marked = (labels.where("doc_id is not null and quality in (0, 1)").where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
              .where("quality = other").select("doc_id", "quality"))
    totals = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - SAMPLE_TEXT_CHARS) / 2) + 1).cast("int")
    excerpts = docs.where(F.length("text") > 0).select("doc_id", F.substring("text", middle, F.lit(SAMPLE_TEXT_CHARS)).alias("text"))
    texts: dict[int, list[str]] = {}
    for quality in (0, 1):
        chosen = marked.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
        found = excerpts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
        texts[quality] = [r["text"] for r in found.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).collect()]
    if min(map(len, texts.values())) < 2:
        return None
    scorer = CompressionScorer(*([text.encode() for text in texts[quality][::2]] for quality in (1, 0)))
    fit, labels_fit = [], []
    for quality in (0, 1):
        own = texts[quality][1::2]
        fit += own
        labels_fit += [quality] * len(own)
    scorer.calibrate(fit, np.array(labels_fit))
    drawn = len(texts[1][1::2]) / len(texts[0][1::2])
    scorer.weights[0] += np.log(totals[1] / totals[0] / drawn)  # from the sample's balance to the true one
    return scorer


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Needs ``doc_id`` and ``text``, and ``doc_id`` and ``quality`` (1: good) in ``labels``;
    other columns are ignored, and only the text takes part in a score. Null and empty
    texts get the score of text that shows no difference. Repeated rows are scored each.
    Labels that contradict each other or are null are ignored; without two texts of each
    label every score is 0.5.
    """
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    scorer = learn_quality(docs, labels)
    if scorer is None:
        scored = rows.withColumn("score", F.lit(0.5))
    else:
        model = spark.sparkContext.broadcast(scorer)

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(model.value.scores(texts), dtype="float64")

        scored = rows.withColumn("score", score("text"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
