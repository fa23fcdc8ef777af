"""Near-duplicate documents by one-permutation minimum hashing.

A document is the set of its five-word shingles. Documents with equal sets are one node.
The hashes of a set fall into 128 bins, whose minima are its signature; empty bins borrow
from others in an order of their own. Nodes that agree in a band of four bins share a
bucket, where all are compared with one of them, the hub, on their full sets. What stays
apart in a bucket is searched by rare shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from .components import connected_components
from .storage import stored
from .words import hash_words, mix, slices

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BINS, BAND_BINS = 128, 4
_BIN_SHIFT = np.uint64(57)
#: For each bin, the order in which it looks for a filled bin, itself first.
_LENDERS = np.argsort(np.random.RandomState(11).rand(BINS, BINS), axis=1).astype(np.int16)
_LENDERS[np.arange(BINS), np.arange(BINS)] = -1


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than five words has its whole sequence as its only shingle; one
    without words has none. A-Z count as a-z.
    """
    words = hash_words(texts, lower=True)
    runs, first = words.runs(SHINGLE_WORDS)
    sets = [np.unique(runs[a:b]) for a, b in zip(first[:-1], first[1:])]
    counts = np.diff(words.first)
    for length in range(1, SHINGLE_WORDS):
        if len(short := np.flatnonzero(counts == length)):
            runs, first = words.runs(length)
            for i in short:
                sets[i] = runs[first[i]:first[i] + 1]
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash of each bin; an empty bin takes that of the first filled bin in its order."""
    bins = (shingles >> _BIN_SHIFT).astype(np.int64)
    at = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = bins[at]
    least = shingles[at]
    return least if len(filled) == BINS else least[_LENDERS[:, filled].argmin(1)]


def _node(shingles: np.ndarray) -> np.int64:
    """A hash of a whole set, the same for equal sets only."""
    return mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set size, a hash of its set (the node), and its bands."""
    factors = mix(np.arange(1, BINS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for part in slices(batch):
            sets = shingle_sets(part.column("text"))
            bands = [(signature(s) * factors).reshape(-1, BAND_BINS).sum(1, dtype=np.uint64) if len(s) else
                     np.empty(0, np.uint64) for s in sets]
            ends = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
            flat = mix(np.concatenate(bands)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_node(s) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["doc_id", "text_key", "n_shingles", "node", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = shingle_sets(part.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array([_node(s) for s in sets], pa.int64()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])


@F.pandas_udf(BooleanType())
def _similar(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether two full sets share enough of their union."""
    def test(a: bytes, b: bytes) -> bool:
        x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        if 100 * min(len(x), len(y)) < SIMILARITY_PERCENT * max(len(x), len(y)):
            return False
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= SIMILARITY_PERCENT * (len(x) + len(y) - both)

    return pd.Series([test(a, b) for a, b in zip(left, right)], dtype=bool)


def _apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """The members of buckets that span several components."""
    members = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = members.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    return members.join(several, "band", "left_semi")


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node and shingle."""
    for batch in batches:
        for part in slices(batch, "shingles"):
            sets = [np.frombuffer(s.as_py(), np.int64) for s in part.column("shingles")]
            lengths = [len(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part.column(name).to_numpy(), lengths)) for name in ("node", "component", "size")]
                + [pa.array(np.concatenate(sets))], ["node", "component", "size", "shingle"])


def candidates_by_rare_shingles(spark: SparkSession, members: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of members in different components that can still be links, as ``a < b``.

    Needs ``node``, ``component`` and ``size`` of the members, and ``node`` and ``shingles`` in ``sets``.
    Whatever the order of shingles, two sets that share three quarters of their union have
    one in common among the first quarter of each, and enough others from there on. Rare
    shingles come first here, so that texts which only share a widespread passage do not meet.
    """
    nodes = members.select("node", "component", "size").distinct()
    rows = nodes.join(sets, "node").mapInArrow(_shingle_rows, "node long, component long, size long, shingle long")
    spread = (rows.groupBy("shingle").agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most"))
              .where("least != most").select("shingle", "n"))
    own = F.col("size") - F.size("shared")  # those found in no other component come first of all
    first = F.floor((100 - SIMILARITY_PERCENT) * F.col("size") / 100) + 1
    head = F.slice("shared", F.lit(1), F.greatest(first - own, F.lit(0)).cast("int"))
    heads = stored(spark, rows.join(spread, "shingle").groupBy("node", "component", "size")
                   .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
                   .select("node", "component", "size", F.inline(F.transform(head, lambda x, i: F.struct(
                       x["shingle"].alias("shingle"), (F.size("shared") - i).alias("rest"))))), "heads")
    most_shared = F.least("rest", "other_rest")
    return (heads.join(heads.toDF("other", "own", "other_size", "shingle", "other_rest"), "shingle")
            .where("node < other and component != own")
            .where((100 + SIMILARITY_PERCENT) * most_shared >= SIMILARITY_PERCENT * (F.col("size") + F.col("other_size")))
            .select(F.col("node").alias("a"), F.col("other").alias("b")).distinct())


def _links(spark: SparkSession, candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """The candidates whose full sets are similar."""
    return stored(spark, candidates.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
                  .where(_similar("left", "right")).select("a", "b"), "links")


def documents_to_keep(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text_key`` of one document for each group of near-duplicates.

    Unlike texts that share an id are groups of their own, as is each text without words.
    """
    kept = _labelled(spark, docs).where("kept")
    alone = F.when(F.col("component").isNull(), F.struct("doc_id", "text_key"))
    return (kept.groupBy("component", alone.alias("alone")).agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
            .select("first.doc_id", "first.text_key"))


def find_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_key`` of every document.

    Needs ``doc_id`` and ``text``; other columns are ignored. Documents are linked when
    their sets share at least 75 percent of their union. ``component_id`` is the smallest
    ``doc_id`` that links lead to, and that document is the one kept. Null texts and texts
    without words are linked with nothing. Repeated rows get equal results; ``text_key``,
    ``xxhash64`` of the text, tells apart different texts under one id.

    All members of a bucket are compared with its hub, the one with the smallest document
    id, which settles most groups of copies with few comparisons. Members of buckets that
    still span several components, mostly unlike texts that share a passage, are then
    searched by rare shingles, which finds every remaining link without comparing all
    pairs of a bucket. Two sets at the least similarity
    meet in no band with a chance of about 5 in a million.
    """
    return _labelled(spark, docs).drop("component")


def _labelled(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The near-duplicates with their ``component``, which is null for texts without words."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = stored(spark, docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        _sketch, f"doc_id {id_type}, text_key long, n_shingles long, node long, bands array<long>"), "sketches")
    found = sketches.where("n_shingles > 0")
    nodes = found.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"))
    members = (found.select("doc_id", "node", "bands").join(nodes, ["node"])
               .where(F.col("doc_id").eqNullSafe(F.col("first_id"))).dropDuplicates(["node"]))
    bands = members.select("node", "first_id", "size", F.explode("bands").alias("band"))
    hub = F.min(F.struct("first_id", F.col("node").alias("hub"), F.col("size").alias("hub_size"))).alias("hub")
    shared = bands.groupBy("band").agg(F.count("*").alias("n"), hub).where("n > 1").select("band", "hub.hub", "hub.hub_size")
    buckets = stored(spark, bands.join(shared, "band"), "buckets")
    wanted = buckets.select("first_id").distinct()
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    sets = stored(spark, texts.select("text").mapInArrow(_full_sets, "node long, shingles binary")
                  .dropDuplicates(["node"]), "sets")

    others = buckets.where("node != hub")
    to_hubs = (others.where(100 * F.least("size", "hub_size") >= SIMILARITY_PERCENT * F.greatest("size", "hub_size"))
               .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())
    links = _links(spark, to_hubs, sets)
    components = connected_components(spark, links)
    further = _links(spark, candidates_by_rare_shingles(spark, _apart(others, components), sets), sets)
    if not further.isEmpty():
        components = connected_components(spark, further.union(components))  # a component is a star around its least node

    labelled = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    labels = labelled.join(labelled.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    out = sketches.select("doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    component_id = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.join(labels.select("node", "component", "component_id"), "node", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept"),
        "text_key", "component")
