"""Language identification for texts that may mix languages.

Character n-grams of labelled documents give each language a likelihood for every
word. A document is then a mixture: expectation-maximisation finds the share of each
language, and the set of languages is the one whose likelihood, less a penalty for each
further language, is highest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import hash_words, slices

BUCKETS = 1 << 16
SLICE_BYTES = 1 << 19  # of text at once: each byte takes some 60 bytes while it is judged
GRAM_BYTES = 4
EM_STEPS = 8
REFINE_STEPS = 3
FOLDS = 5
UNKNOWN = "und"
#: The least likelihood a word has in any language, relative to its best one: words such
#: as names and numbers say little about the language.
LEAST_SHARE = 1e-4
MAX_LANGUAGES = 200


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: one in five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the n-grams ending at each byte of each word, where words begin, and texts' first words.

    An n-gram never reaches beyond its word; shorter ones stand for the word's beginning.
    """
    words = hash_words(texts)
    lengths = words.ends - words.starts
    first = np.concatenate([[0], np.cumsum(lengths)])
    offset = np.arange(first[-1]) - np.repeat(first[:-1], lengths)
    data = words.data[offset + np.repeat(words.starts, lengths)].astype(np.uint32)
    data += 32 * ((data >= 65) & (data <= 90)).astype(np.uint32)
    code = data.copy()
    for back in range(1, GRAM_BYTES):
        code[back:] += np.where(offset[back:] >= back, data[:-back] << np.uint32(8 * back), 0).astype(np.uint32)
    return (code * np.uint32(2654435761)) >> np.uint32(16), first, words.first


def learn_languages(docs: DataFrame, max_languages: int = MAX_LANGUAGES) -> tuple[list[str], np.ndarray]:
    """The languages in ``lang`` and the log-likelihood of every n-gram bucket in each.

    Learns the ``max_languages`` with the most texts, so that a column full of stray values
    stays harmless, and counts all their whole texts: per-task sums, then one aggregate of
    at most 65,536 rows per language, which also bounds what reaches the driver.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    learned = [r["lang"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                buckets, first, text_words = _grams(part.column("text"))
                ends = first[text_words]
                languages, own = np.unique(part.column("lang").to_numpy(zero_copy_only=False), return_inverse=True)
                owner = np.repeat(own, np.diff(ends))
                for i, language in enumerate(languages):
                    seen = np.bincount(buckets[owner == i], minlength=BUCKETS)
                    sums[language] = sums.get(language, 0) + seen
        for language, seen in sums.items():
            at = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(at), pa.string()), pa.array(at.astype(np.int32)),
                                              pa.array(seen[at].astype(np.int64))], ["lang", "bucket", "n"])

    counted = (labelled.where(F.col("lang").isin(learned))
               .mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    found = counted.toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), 0.5)
    np.add.at(counts, (found["bucket"].to_numpy(), found["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int)),
              found["n"].to_numpy())
    return languages, np.ascontiguousarray(np.log(counts / counts.sum(0)).T.astype(np.float32))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums along the last axis of the runs ``first[i]:first[i + 1]`` (none of them empty)."""
    return np.add.reduceat(values, first[:-1], axis=-1)


def _fit(likelihood: np.ndarray, first: np.ndarray, shares: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation from ``shares`` on: new shares, and the log-likelihood before the last step."""
    words = np.diff(first)
    for _ in range(steps):
        joint = likelihood * np.repeat(shares, words, axis=1)
        total = joint.sum(0)
        joint /= total
        shares = _sums(joint, first) / words.astype(np.float32)
    return shares, _sums(np.log(total, dtype=np.float64), first)


def estimate_mixtures(likelihood: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages (rows) in each text (columns), and how many languages it has.

    ``likelihood`` has a row per language and a column per word. Languages enter in the
    order of their shares in the mixture of all; each must raise the log-likelihood by
    half the logarithm of the word count, else the text keeps the smaller set.
    """
    n_languages, n_texts = len(likelihood), len(first) - 1
    even = np.full((n_languages, n_texts), 1 / n_languages, np.float32)
    full, _ = _fit(likelihood, first, even, EM_STEPS)
    order = np.argsort(np.argsort(-full, axis=0, kind="stable"), axis=0, kind="stable")
    shares, value = (order == 0).astype(np.float32), np.empty(n_texts)
    value[:] = _sums(np.log((likelihood * np.repeat(shares, np.diff(first), axis=1)).sum(0), dtype=np.float64), first)
    sizes, open_texts = np.ones(n_texts, int), np.arange(n_texts)
    for size in range(2, n_languages + 1):
        words = np.diff(first)[open_texts]
        own_first = np.concatenate([[0], np.cumsum(words)])
        columns = np.arange(own_first[-1]) + np.repeat(first[open_texts] - own_first[:-1], words)
        start = np.where(order[:, open_texts] < size, full[:, open_texts] + np.float32(1e-3), np.float32(0))
        own, fitted = _fit(likelihood[:, columns], own_first, start / start.sum(0), REFINE_STEPS)
        better = fitted - value[open_texts] > 0.5 * np.log(words)
        open_texts = open_texts[better]
        if not len(open_texts):
            break
        shares[:, open_texts], value[open_texts], sizes[open_texts] = own[:, better], fitted[better], size
    return shares, sizes


def language_mix(spark: SparkSession, training: DataFrame, text: Column) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``n_langs`` for each ``text``.

    Learned from the texts of ``training`` that have a ``lang``. ``lang_pred`` has the
    largest share of the text's words, and ``score`` is that share. Null texts and texts
    without a letter are ``und`` with score 0, as is everything when ``training`` names no
    language.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0).alias("n_langs"))
    languages, table = learn_languages(training)
    if not languages:
        return unknown
    model = spark.sparkContext.broadcast((np.array(languages, object), table))

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        names, grams = model.value
        lang, score, n_langs = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts), np.int32)
        buckets, first, text_words = _grams(texts)
        known = np.flatnonzero(np.diff(text_words))
        if len(known):
            value = np.stack([_sums(own[buckets], first) for own in grams])
            likelihood = np.maximum(np.exp(value - value.max(0)), np.float32(LEAST_SHARE))
            shares, n_langs[known] = estimate_mixtures(likelihood, np.append(text_words[known], text_words[-1]))
            lang[known], score[known] = names[shares.argmax(0)], np.minimum(shares.max(0), 1.0)
        return lang, score, n_langs

    @F.arrow_udf("lang_pred string, score double, n_langs int")
    def identify(texts: pa.Array) -> pa.Array:
        parts = [predict(part.column(0)) for part in slices(
            pa.RecordBatch.from_arrays([texts], ["text"]), limit=SLICE_BYTES)]
        lang, score, n_langs = (np.concatenate(x) for x in zip(*parts)) if parts else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                                           pa.array(n_langs, pa.int32())], ["lang_pred", "score", "n_langs"])

    return F.coalesce(identify(F.when(text.rlike(r"\p{L}"), text)), unknown)


def identify_languages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``n_langs`` of every text.

    Needs ``doc_id``, ``text`` and ``lang``; other columns are ignored. The model is
    learned from the labelled documents outside the held-out fifth; only ``text`` takes
    part in a prediction. Repeated rows are judged each. See ``language_mix``.
    """
    found = language_mix(spark, docs.where(~held_out(F.col("doc_id"))), F.col("text"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*")
