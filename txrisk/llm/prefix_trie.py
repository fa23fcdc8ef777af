"""The tree of shared beginnings of conversations.

Conversations that begin with the same turns share those turns' nodes, which is what a
trainer or a cache can compute once. Sorted by their turns, the conversations below any
node stand together. They are cut into shards of that order: a node whose conversations
all lie in one shard is finished there, in one pass that holds a single path. Only nodes
on the paths where two shards meet continue in the next shard. Every task is told how
long these shared paths are, returns its part of such nodes, and the parts are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

TURN_BYTES = 16
BATCH_NODES = 50_000
IDS_PER_PIECE = 4096
_NODES = ("node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, is_part boolean")


def _digest(value: Column) -> Column:
    return F.substring(F.unhex(F.sha2(value, 256)), 1, TURN_BYTES)


def turn_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` (a digest per turn, joined) and ``sizes`` (characters per turn)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    own = turns.select("conv_id", F.struct(
        "turn", _digest(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("digest"),
        F.length(text).alias("size")).alias("t"))
    paths = own.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return conversations.select("conv_id").where("conv_id is not null").distinct().join(paths, "conv_id", "left").select(
        "conv_id", F.unhex(F.array_join(F.transform("t.digest", F.hex), "")).alias("path"), F.col("t.size").alias("sizes"),
    ).select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("sizes", F.array().cast("array<int>")).alias("sizes"))


def common_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * TURN_BYTES] == b[:middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def _seams(shards: DataFrame) -> DataFrame:
    """Per shard, how many turns its first and last path share with the neighbouring shards.

    One row per shard, with -1 at both ends of the order.
    """
    @F.arrow_udf("int")
    def shared(last: pa.Array, following: pa.Array) -> pa.Array:
        return pa.array([-1 if a is None or b is None else common_turns(a, b)
                         for a, b in zip(last.to_pylist(), following.to_pylist())], pa.int32())

    ends = shards.groupBy(F.spark_partition_id().alias("shard")).agg(F.min("path").alias("low"), F.max("path").alias("high"))
    order = Window.orderBy("shard")
    return ends.select("shard", shared(F.lag("high").over(order), F.col("low")).alias("before"),
                       shared(F.col("high"), F.lead("low").over(order)).alias("after"))


class _Node:
    """An open node: its own size, what its finished descendants have added, and whether it began here."""

    __slots__ = ("key", "hash", "size", "is_new", "is_part", "first", "convs", "children", "leaves", "saved")

    def __init__(self, state, size: int, is_new: bool):
        self.hash, self.key = state, state.digest()[:TURN_BYTES]
        self.size, self.is_new, self.is_part = size, is_new, not is_new
        self.first, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0


def shard_nodes(rows: Iterator[tuple[int, bytes, list[int]]], before: int, after: int) -> Iterator[tuple]:
    """The nodes of one shard's sorted ``(conv_id, path, sizes)``, each when its last conversation has passed.

    Nodes of at most ``before`` turns on the first path, and at most ``after`` turns on
    the last one, are parts of nodes that neighbouring shards hold too.
    """
    open_nodes: list[_Node] = []

    def close(depth: int) -> Iterator[tuple]:
        while len(open_nodes) > depth + 1:
            node = open_nodes.pop()
            node.saved += node.convs * node.size - node.size * node.is_new
            parent = open_nodes[-1] if open_nodes else None
            if parent:
                parent.first = node.first if parent.first is None else min(parent.first, node.first)
                parent.convs += node.convs
                parent.children += node.is_new
                parent.leaves += node.leaves
                parent.saved += node.saved
            yield (node.key, parent and parent.key, len(open_nodes), node.first, node.convs, node.children, node.leaves,
                   node.saved, node.is_part)

    last = None
    for conv_id, path, sizes in rows:
        shared = before if last is None else common_turns(last, path)
        if last is not None:
            open_nodes[-1].leaves += shared < len(open_nodes) - 1  # nothing continues the previous conversation
            yield from close(shared)
        for depth in range(len(open_nodes), len(sizes) + 1):
            state = open_nodes[-1].hash.copy() if depth else hashlib.sha256()
            state.update(path[(depth - 1) * TURN_BYTES:depth * TURN_BYTES] if depth else b"")
            open_nodes.append(_Node(state, sizes[depth - 1] if depth else 0, last is not None or depth > before))
        end = open_nodes[-1]
        end.first = conv_id if end.first is None else min(end.first, conv_id)
        end.convs += 1
        last = path
    if last is not None:
        open_nodes[-1].leaves += after < len(open_nodes) - 1
        for node in open_nodes[:after + 1]:
            node.is_part = True
        yield from close(-1)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard; its rows carry the lengths of the paths shared with its neighbours."""
    schema = pa.schema([("node", pa.binary()), ("parent", pa.binary()), *((name, pa.int64()) for name in (
        "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")), ("is_part", pa.bool_())])
    first = next((b for b in batches if b.num_rows), None)
    if first is None:
        return
    rows = (row for batch in chain([first], batches)
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes"))))
    nodes = shard_nodes(rows, first.column("before")[0].as_py(), first.column("after")[0].as_py())
    while found := list(islice(nodes, BATCH_NODES)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its sorted pieces of ids, fed piece by piece."""
    node, state = None, None
    for batch in batches:
        found = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if key != node:
                if node is not None:
                    found.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])


def ending_conversations(paths: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: a digest of the conversations that end there.

    It covers their ids in ascending order, in decimal, joined by commas. Ids are joined
    into pieces first, so that a node where very many end is a short list of pieces.
    """
    pieces = paths.select(_digest(F.col("path")).alias("node"), "conv_id").groupBy(
        "node", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
            .mapInArrow(_hash_ids, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """One row per node: a distinct sequence of first turns that some conversation begins with.

    ``turns`` needs ``conv_id``, ``turn`` (the order), ``role`` and ``text``; other columns
    are ignored. ``conversations`` names all conversations by ``conv_id``, those without any
    turn too; left out, they are the ones in ``turns``. The root is the node of no turns.

    ``conv_id`` is the smallest conversation of a node, ``parent_conv_id`` that of its
    parent (null for the root), ``depth`` the number of turns, ``n_convs`` the conversations
    that begin so, ``n_children`` the nodes one turn longer. Over a node and all below it,
    ``n_leaves`` counts the nodes without children, and ``saved_tokens`` adds up the
    characters of each node's last turn times its conversations beyond the first.
    ``ends_sha256`` digests the conversations that end at the node.

    A null role or text equals an empty one. Rows without ``turn`` come first; rows of one
    ``turn`` are ordered by their content, and repeated rows are turns of their own. Rows
    without ``conv_id`` belong to no conversation. Without conversations there is no node.
    A conversation is held as 20 bytes a turn, never as text.
    """
    spark = turns.sparkSession
    paths = turn_paths(turns, turns if conversations is None else conversations)
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    marked = paths.withColumn("shard", F.spark_partition_id()).join(F.broadcast(_seams(paths)), "shard")
    nodes = stored(spark, marked.select("conv_id", "path", "sizes", "before", "after").mapInArrow(_build, _NODES), "trie-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    joined = nodes.where("is_part").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    nodes = nodes.where("not is_part").select(joined.columns).union(joined)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = hashlib.sha256().hexdigest()
    return (nodes.join(parents, "parent", "left").join(ending_conversations(paths), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))
