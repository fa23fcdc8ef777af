"""Running sums, neighbours and positions within ordered groups, without one-task windows.

A window over a whole group puts the group in a single task, and evaluation groups
are large (a model run holds every scored row; a class holds most rows). These
helpers split each group by a caller-supplied *bucket*, a non-decreasing function of
the order column with a bounded number of values: totals per bucket are combined in
a small table, and only rows of one (group, bucket) meet in a window.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 500_000


def _g(group_cols):
    return list(group_cols)


def running_sum(df: DataFrame, group_cols, order_col: str, value_cols, bucket: Column,
                prefix: str = "cum_") -> DataFrame:
    """Add ``prefix + c``: the sum of ``c`` over the group's rows up to and including this one.

    Rows are ordered by ``order_col`` ascending, which must be unique within a group.
    """
    g = _g(group_cols)
    b = df.withColumn("_bk", bucket)
    tot = b.groupBy(*g, "_bk").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    before = Window.partitionBy(*g).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    off = tot.select(*g, "_bk", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                  for c in value_cols])
    inside = Window.partitionBy(*g, "_bk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    joined = b.join(off, [*g, "_bk"])
    return joined.select(*df.columns, *[(F.sum(c).over(inside) + F.col(f"_o_{c}")).alias(prefix + c)
                                        for c in value_cols])


def next_values(df: DataFrame, group_cols, order_col: str, value_cols, bucket: Column,
                prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c``: ``c`` of the group's next row by ``order_col`` (null on the last row)."""
    g = _g(group_cols)
    b = df.withColumn("_bk", bucket)
    firsts = b.groupBy(*g, "_bk").agg(F.min_by(F.struct(*value_cols), F.col(order_col)).alias("_first"))
    after = Window.partitionBy(*g).orderBy("_bk")
    firsts = firsts.select(*g, "_bk", F.lead("_first").over(after).alias("_nb"))
    inside = Window.partitionBy(*g, "_bk").orderBy(order_col)
    joined = b.join(firsts, [*g, "_bk"])
    return joined.select(*df.columns, *[
        F.coalesce(F.lead(c).over(inside), F.col(f"_nb.{c}")).alias(prefix + c) for c in value_cols])


def positions(df: DataFrame, group_cols, order_cols, bucket: Column, out_col: str = "pos") -> DataFrame:
    """Add ``out_col``: the 0-based position of each row in its group ordered by ``order_cols``.

    ``bucket`` must not decrease along that order.
    """
    g = _g(group_cols)
    b = df.withColumn("_bk", bucket)
    sizes = b.groupBy(*g, "_bk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*g).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    off = sizes.select(*g, "_bk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*g, "_bk").orderBy(*order_cols)
    joined = b.join(off, [*g, "_bk"])
    return joined.select(*df.columns, (F.row_number().over(inside) - 1 + F.col("_off")).alias(out_col))


def with_quantile_bucket(df: DataFrame, col: str, rows_per_bucket: int = ROWS_PER_BUCKET,
                         out_col: str = "_qb") -> DataFrame:
    """Add ``out_col``: the bucket of ``col`` between approximate quantile boundaries.

    The number of buckets follows from the number of rows, so that each holds about
    ``rows_per_bucket`` of them however crowded the values are. The boundaries come from
    one sketch pass and the bucket is found by binary search, so it never decreases as
    the value grows. Nulls go to an extra bucket.
    """
    from pyspark.ml.feature import Bucketizer

    buckets = -(-df.count() // rows_per_bucket)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(b for b in set(df.approxQuantile(col, probs, 0.25 / buckets)) if math.isfinite(b)) if probs else []
    if not bounds:
        return df.withColumn(out_col, F.lit(0.0))
    splits = [float("-inf"), *bounds, float("inf")]
    src = f"_{out_col}_src"
    staged = df.withColumn(src, F.col(col).cast("double"))
    out = Bucketizer(splits=splits, inputCol=src, outputCol=out_col, handleInvalid="keep").transform(staged)
    return out.drop(src)


_LARGEST = sys.float_info.max


def exact_quantiles(df: DataFrame, group_cols, value_col: str, quantiles, buckets: int = 1024) -> DataFrame:
    """Exact linearly interpolated quantiles per group, by histogram narrowing.

    For n values the q-quantile sits at position ``h = q * (n - 1)`` from 0 and is
    ``v[floor(h)] + (h - floor(h)) * (v[floor(h) + 1] - v[floor(h)])``. Each wanted
    position is found by repeated passes: count the values of its value range in
    ``buckets`` equal-width buckets (a filter and a hash aggregate), keep the bucket
    holding the position, and stop when the range holds one distinct value. Infinite
    values count like any others; NaN counts as null. No group is gathered in one task; the
    driver only sees bucket counts.
    Returns ``(group..., quantile, value)`` for groups with a non-null value.
    """
    g = list(group_cols)
    spark = df.sparkSession
    vals = df.select(*g, F.col(value_col).cast("double").alias("_v")).where("_v is not null and not isnan(_v)").persist()
    stats = vals.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_a"), F.max("_v").alias("_b")).collect()
    targets = {}  # (group key, position) -> [low, high, rows below low, resolved value]
    wanted = []
    for r in stats:
        key = tuple(r[c] for c in g)
        n = r["_n"]
        for q in quantiles:
            h = q * (n - 1)
            lo = int(math.floor(h))
            hi = min(lo + 1, n - 1)
            wanted.append((key, q, lo, hi, h - lo))
            for pos in (lo, hi):
                targets.setdefault((key, pos), [r["_a"], r["_b"], 0, None])
    key_schema = ", ".join(f"`{c}` {vals.schema[c].dataType.simpleString()}" for c in g)

    def open_targets():
        return [(k, t) for k, t in targets.items() if t[3] is None]

    while True:
        for _, t in open_targets():
            if t[0] == t[1]:
                t[3] = t[0]
        pending = open_targets()
        if not pending:
            break
        rows = [(*key, i, t[0], t[1]) for i, ((key, pos), t) in enumerate(pending)]
        tdf = spark.createDataFrame(rows, ", ".join(x for x in [key_schema, "_t int, _lo double, _hi double"] if x))
        cond = [vals[c].eqNullSafe(tdf[c]) for c in g] + [vals["_v"] >= tdf["_lo"], vals["_v"] <= tdf["_hi"]]
        # The ends of a range always fall into different buckets, so every pass narrows it.
        low, high = F.greatest("_lo", F.lit(-_LARGEST)), F.least("_hi", F.lit(_LARGEST))
        share = (F.col("_v") / 2 - low / 2) / F.nullif(high / 2 - low / 2, F.lit(0.0))
        bucket = (F.when(F.col("_v") == F.col("_lo"), 0).when(F.col("_v") == F.col("_hi"), buckets + 1)
                  .otherwise(F.coalesce(F.least(F.floor(share * buckets), F.lit(buckets - 1)), F.lit(0)) + 1).cast("int"))
        hist = (vals.join(F.broadcast(tdf), cond).groupBy("_t", bucket.alias("_k"))
                .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_mn"), F.max("_v").alias("_mx")).collect())
        by_t: dict = {}
        for h in hist:
            by_t.setdefault(h["_t"], []).append((h["_k"], h["_c"], h["_mn"], h["_mx"]))
        for i, ((_, pos), t) in enumerate(pending):
            below = t[2]
            for _, c, mn, mx in sorted(by_t[i]):
                if below + c > pos:
                    t[0], t[1], t[2] = mn, mx, below
                    break
                below += c
    vals.unpersist()
    out = []
    for key, q, lo, hi, frac in wanted:
        a, b = targets[(key, lo)][3], targets[(key, hi)][3]
        out.append((*key, float(q), a if a == b or not frac else a + frac * (b - a)))
    schema = ", ".join(x for x in [key_schema, "quantile double, value double"] if x)
    return spark.createDataFrame(out, schema)
