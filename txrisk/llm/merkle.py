"""A signed-off inventory of a corpus: Merkle trees over its documents.

Each document is a leaf, each language a tree over its leaves in the order of their ids,
and the languages' roots are the leaves of one last tree. Its root stands for the whole
corpus. A document comes with the hashes beside its way up, so that a received copy can be
checked against the root without any other document.

No sort puts the leaves in order. Bitmaps record which ids exist; counting the bits below
an id gives its place. Nodes then fall into blocks of 1,024 places, each of which yields
ten levels at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WORD_BITS = 6  # a bitmap word holds 64 ids
DIRECTORY_BITS = 16
BLOCK_LEVELS = 10


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_hash(fields: tuple[str, ...] = FIELDS) -> Column:
    """The hash of a document's fields, each written as its length in bytes, a colon and its value (null: ``-``)."""
    values = [F.col(c).cast("string") for c in fields]
    return sha256(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]))


def _group() -> Column:
    """The language as a text that is never null and sorts like it, null first."""
    return F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("group")


def _key() -> Column:
    """The id to order by; a missing one counts as the least whole number."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("key")


def _counts_before(counts: DataFrame, low: int, high: int) -> DataFrame:
    """``group``, ``at`` and ``before``: how many ids the group has in all smaller ``at``.

    ``counts`` holds ``n`` per ``at``, all of them from ``low`` to ``high``. Sums run within
    runs of 65,536 numbers, on top of what a directory of such runs says, so no task sums
    up a whole group.
    """
    if low == high:
        return counts.select("group", "at", F.lit(0).cast("long").alias("before"))
    run = F.shiftright(F.col("at") - low, DIRECTORY_BITS)
    totals = counts.groupBy("group", run.alias("at")).agg(F.sum("n").alias("n"))
    upper = _counts_before(totals, 0, high - low >> DIRECTORY_BITS).toDF("group", "run", "upper")
    earlier = Window.partitionBy("group", "run").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return (counts.withColumn("run", run).withColumn("own", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
            .join(upper, ["group", "run"]).select("group", "at", (F.col("own") + F.col("upper")).alias("before")))


def places(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``at``, the place of each ``key`` within its ``group``, and the group's ``size``."""
    position = F.col("key").bitwiseAND(2**WORD_BITS - 1).cast("int")
    bit, smaller = (F.call_function("shiftleft", F.lit(x).cast("long"), position) for x in (1, -1))
    word = F.shiftright("key", WORD_BITS)
    words = leaves.groupBy("group", word.alias("at")).agg(F.bit_or(bit).alias("ids")).withColumn("n", F.bit_count("ids").cast("long"))
    words = stored(leaves.sparkSession, words, "id-bitmaps")
    low, high = words.agg(F.min("at"), F.max("at")).first()
    sizes = words.groupBy("group").agg(F.sum("n").alias("size"))
    found = words.join(_counts_before(words, low or 0, high or 0), ["group", "at"]).select(
        "group", F.col("at").alias("word"), "ids", "before")
    return (leaves.withColumn("word", word).join(found, ["group", "word"]).join(sizes, "group")
            .withColumn("at", F.col("before") + F.bit_count(F.col("ids").bitwiseAND(F.bitwise_not(smaller))))
            .drop("word", "ids", "before"))


def _levels(nodes: Column, height: Column) -> Column:
    """``nodes`` and the ``height`` levels above them; two neighbours have one parent, a last single one too."""
    def parents(level: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / 2).cast("int")),
                           lambda i: sha256(F.concat(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit("")))))

    steps = F.slice(F.array(*map(F.lit, range(BLOCK_LEVELS))), F.lit(1), height)
    return F.aggregate(steps, F.array(nodes), lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))))


def _way_up(levels: Column, height: Column, slot: Column) -> Column:
    """The hashes to the left and right of each node on the way from ``slot`` to the top of ``levels``."""
    def beside(level: Column, j: Column) -> Column:
        i = F.call_function("shiftright", slot, j)
        other = F.coalesce(F.get(level, i.bitwiseXOR(1)), F.lit(""))
        return F.struct(F.when(i % 2 == 1, other).otherwise("").alias("left"), F.when(i % 2 == 0, other).otherwise("").alias("right"))

    return F.transform(F.slice(levels, F.lit(1), height), beside)


def climb(nodes: DataFrame, keep: list[str], finish) -> DataFrame:
    """The columns ``keep`` and ``group`` of every node, its ``path`` to the top, and what ``finish`` adds.

    ``nodes`` needs ``group``, ``at``, ``size`` (of the group) and ``hash``. ``finish``
    takes ``group`` and ``hash`` of the groups' tops and may add columns and a further
    ``path``.
    """
    spark = nodes.sparkSession
    slots = F.sort_array(F.collect_list(F.struct(F.col("at").bitwiseAND(2**BLOCK_LEVELS - 1).cast("int").alias("slot"), "hash", *keep)))
    blocks = nodes.groupBy("group", "size", F.shiftright("at", BLOCK_LEVELS).alias("at")).agg(slots.alias("slots"))
    height = F.when(F.col("size") == 1, 0).otherwise(F.least(F.lit(BLOCK_LEVELS), F.length(F.bin(F.col("size") - 1))))
    blocks = blocks.withColumn("height", height).withColumn("levels", _levels(F.col("slots.hash"), F.col("height")))
    blocks = stored(spark, blocks, "tree-blocks")
    tops = blocks.select("group", "at", F.ceil(F.col("size") / 2**BLOCK_LEVELS).alias("size"),
                         F.get(F.element_at("levels", -1), F.lit(0)).alias("hash"))
    if (tops.agg(F.max("size")).first()[0] or 1) > 1:
        upper = climb(tops, ["at"], finish)
    else:
        upper = finish(tops.select("group", "hash")).withColumn("at", F.lit(0).cast("long"))
    upper = upper.withColumnRenamed("path", "upper")
    rest = [c for c in upper.columns if c not in ("group", "at", "upper")]
    return (blocks.join(upper, ["group", "at"])
            .select("group", *rest, "upper", "levels", "height", F.explode("slots").alias("s"))
            .select("group", *[F.col(f"s.{c}").alias(c) for c in keep], *rest,
                    F.concat(_way_up(F.col("levels"), F.col("height"), F.col("s.slot")), "upper").alias("path")))


def _root_over_groups(tops: DataFrame) -> DataFrame:
    """``subroot``, ``root`` and the ``path`` between them for the top ``hash`` of each ``group``."""
    ordered = stored(tops.sparkSession, tops.orderBy("group").withColumn("n", F.monotonically_increasing_id()), "subroots")
    part = F.shiftright("n", 33)  # such numbers hold the partition in their upper bits, and the row's place in it below
    everything = F.lit("").alias("group")
    starts = _counts_before(ordered.groupBy(everything, part.alias("at")).agg(F.count("*").alias("n")), 0, 2**31)
    nodes = ordered.withColumnRenamed("group", "own").join(starts.select(F.col("at").alias("part"), "before"), part == F.col("part"))
    nodes = nodes.select(everything, "own", "hash", F.col("hash").alias("subroot"), F.lit(ordered.count()).alias("size"),
                         (F.col("n").bitwiseAND(2**33 - 1) + F.col("before")).alias("at"))
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    top = climb(nodes, ["own", "subroot"], lambda tops: tops.select("group", F.col("hash").alias("root"), no_path.alias("path")))
    return top.drop("group").withColumnRenamed("own", "group")


def build_manifest(docs: DataFrame) -> DataFrame:
    """One row per document id and language: its ``leaf``, ``subroot``, ``root`` and ``path``.

    Needs ``doc_id`` (a whole number), ``source``, ``lang``, ``n_chars`` and ``text``;
    other columns are ignored. ``group`` and ``key`` stand for the language and the id.
    Leaves are in the order of their ids within a language; two neighbours are hashed into
    their parent, a last single one alone, until one is left. The languages' roots are
    joined the same way, in the order of their names, null first. ``path`` lists the hash
    to the left or right of each node on the way up, empty where there is none.

    An id names one document of a language: of several rows that share it, the one with
    the least leaf is in the tree, and equal rows are one leaf. A missing id counts as the
    least whole number. An empty table has no root.
    """
    leaves = docs.select(_group(), _key(), leaf_hash().alias("hash")).groupBy("group", "key").agg(F.min("hash").alias("hash"))
    leaves = stored(docs.sparkSession, leaves.withColumn("leaf", F.col("hash")), "leaves")
    return climb(places(leaves), ["key", "leaf"], _root_over_groups)


def verify(received: DataFrame, manifest: DataFrame) -> DataFrame:
    """Check each row of ``received`` against a manifest: ``folded_root`` and whether it is the ``root``.

    Also returns the manifest's ``leaf``, ``subroot``, ``root`` and ``proof_sha256``, the
    hash of all hashes along the path. Rows whose id and language the manifest doesn't hold
    have none of these and are not verified, nor are further rows under one id that differ.
    """
    found = received.select("doc_id", _group(), _key(), leaf_hash().alias("own")).join(manifest, ["group", "key"], "left")
    proof = sha256(F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), ""))
    folded = F.when(F.col("path").isNotNull(), F.aggregate(
        "path", F.col("own"), lambda node, step: sha256(F.concat(step["left"], node, step["right"]))))
    return found.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
