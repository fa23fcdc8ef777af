"""Profiling of labelled purchases: fraud by country, class balance, distributions, trends.

These are the tables behind the exploratory charts. Each is an aggregate with
map-side combine; quantiles are exact (``percentile``) unless the approximate
variant is asked for.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import exact_quantiles

UNKNOWN = "Unknown"
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _rate_columns(target_col: str):
    return [F.count(F.lit(1)).alias("total_transactions"),
            F.count_if(F.col(target_col) == 1).alias("fraud_count")]


def country_fraud_stats(df: DataFrame, country_col: str = "country", target_col: str = "class") -> DataFrame:
    """Per country: purchases, frauds and fraud rate (0 to 1); rows without a country are skipped.

    Ordered by fraud count descending, then country.
    """
    stats = (df.where(F.col(country_col).isNotNull()).groupBy(country_col).agg(*_rate_columns(target_col))
             .withColumn("fraud_rate", F.col("fraud_count") / F.col("total_transactions")))
    return stats.select(F.col(country_col).alias("country"), "total_transactions", "fraud_count", "fraud_rate") \
        .orderBy(F.desc("fraud_count"), F.asc("country"))


def top_by_count(stats: DataFrame, top_n: int = 15) -> DataFrame:
    """The first ``top_n`` countries by fraud count, then name, with a rank from 1."""
    w = Window.orderBy(F.desc("fraud_count"), F.asc("country"))
    top = stats.orderBy(F.desc("fraud_count"), F.asc("country")).limit(top_n)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *stats.columns)


def top_by_rate(stats: DataFrame, min_transactions: int = 100, top_n: int = 15) -> DataFrame:
    """Among countries with at least ``min_transactions`` purchases, the ``top_n`` highest fraud rates."""
    w = Window.orderBy(F.desc("fraud_rate"), F.asc("country"))
    top = (stats.where(F.col("total_transactions") >= min_transactions)
           .orderBy(F.desc("fraud_rate"), F.asc("country")).limit(top_n))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *stats.columns)


def country_overview(rows: DataFrame, stats: DataFrame, top_n: int = 10, min_transactions: int = 100,
                     target_col: str = "class") -> DataFrame:
    """Both country rankings side by side, each row against the overall fraud percentage."""
    overall = rows.agg((100.0 * F.avg(F.when(F.col(target_col) == 1, 1.0).otherwise(0.0))).alias("overall_fraud_pct"))

    def shape(df, name):
        return df.select(F.lit(name).alias("ranking"), "rank", "country", "total_transactions", "fraud_count",
                         (100.0 * F.col("fraud_rate")).alias("fraud_pct"))

    both = shape(top_by_count(stats, top_n), "by_count").unionByName(
        shape(top_by_rate(stats, min_transactions, top_n), "by_rate"))
    return both.crossJoin(F.broadcast(overall))


def country_volume_split(stats: DataFrame, top_n: int = 20) -> DataFrame:
    """Legitimate and fraudulent counts for the ``top_n`` countries with most fraud."""
    return top_by_count(stats, top_n).select(
        "country", (F.col("total_transactions") - F.col("fraud_count")).alias("legit_count"), "fraud_count")


def class_distribution(df: DataFrame, target_col: str = "class") -> DataFrame:
    """Rows and percentage per class 0 and 1 (zero-filled) and the ratio of class 0 to class 1."""
    agg = df.agg(F.count_if(F.col(target_col) == 0).alias("n0"), F.count_if(F.col(target_col) == 1).alias("n1"),
                 F.count(F.lit(1)).alias("n"))
    ratio = F.try_divide(F.col("n0").cast("double"), F.when(F.col("n1") > 0, F.col("n1")))
    return agg.select(
        F.inline(F.array(F.struct(F.lit(0).alias("class"), F.col("n0").alias("count")),
                         F.struct(F.lit(1).alias("class"), F.col("n1").alias("count")))),
        "n", ratio.alias("imbalance_ratio"),
    ).select("class", "count", F.try_divide(100.0 * F.col("count"), F.col("n")).alias("pct"), "imbalance_ratio")


def _unpivot(df: DataFrame, columns, value_name: str = "value", cast: str = "double") -> DataFrame:
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast(cast).alias(value_name)) for c in columns])))


def _quartiles(long: DataFrame, group: str, value: str, names=("p25", "p50", "p75")) -> DataFrame:
    """Exact interpolated quartiles per group, one row per group with three columns."""
    q = exact_quantiles(long, [group], value, [0.25, 0.5, 0.75])
    return q.groupBy(group).agg(*[F.max(F.when(F.col("quantile") == p, F.col("value"))).alias(n)
                                  for p, n in zip((0.25, 0.5, 0.75), names)])


def numeric_summary(df: DataFrame, columns) -> DataFrame:
    """Per column over non-null values: count, mean, sample std, min, exact interpolated quartiles, max."""
    long = _unpivot(df, columns).where(F.col("value").isNotNull())
    stats = long.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    spine = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    out = spine.join(stats, "column", "left").join(_quartiles(long, "column", "value"), "column", "left")
    return out.select("column", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min",
                      "p25", "p50", "p75", "max")


def equal_width_histogram(df: DataFrame, value_col: str, bins: int, group_cols=()) -> DataFrame:
    """``bins`` equal-width bins from min to max per group; the last bin holds the maximum.

    A group whose values are all equal spans value - 0.5 to value + 0.5. Every bin of
    every non-empty group appears, empty ones with count 0.
    """
    g = list(group_cols)
    vals = df.where(F.col(value_col).isNotNull())
    rng = vals.groupBy(*g).agg(F.min(value_col).alias("_lo0"), F.max(value_col).alias("_hi0"))
    rng = rng.select(*g, F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                     F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    edge = lambda i: F.col("_lo") + i * (F.col("_hi") - F.col("_lo")) / bins
    # Bin by arithmetic, then correct by comparing with the exact edges on both sides.
    # One range row per group (a handful of columns or runs), so it is broadcast.
    joined = vals.join(F.broadcast(rng), g) if g else vals.crossJoin(F.broadcast(rng))
    est = F.least(F.greatest(F.floor((F.col(value_col) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * bins), F.lit(0)),
                  F.lit(bins - 1)).cast("int")
    b = joined.withColumn("_e", est)
    b = b.withColumn("_e", F.when((F.col("_e") > 0) & (F.col(value_col) < edge(F.col("_e"))), F.col("_e") - 1)
                     .when((F.col("_e") < bins - 1) & (F.col(value_col) >= edge(F.col("_e") + 1)), F.col("_e") + 1)
                     .otherwise(F.col("_e")))
    counts = b.groupBy(*g, F.col("_e").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = rng.select(*g, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = spine.join(counts, [*g, "bin"], "left")
    return out.select(*g, "bin", edge(F.col("bin")).alias("bin_start"), edge(F.col("bin") + 1).alias("bin_end"),
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def numeric_histogram(df: DataFrame, columns, bins: int = 50) -> DataFrame:
    """Equal-width histograms of several columns, one row per column and bin."""
    return equal_width_histogram(_unpivot(df, columns), "value", bins, ["column"])


def box_stats(df: DataFrame, value_col: str, class_col: str = "class") -> DataFrame:
    """Box-plot figures overall (``'all'``) and per class ``'0'`` / ``'1'``.

    Quartiles interpolate linearly; whiskers are the extreme values within 1.5 IQR
    of the quartiles; outliers are the values beyond the whiskers.
    """
    vals = df.where(F.col(value_col).isNotNull()).select(F.col(value_col).cast("double").alias("v"),
                                                         F.col(class_col).cast("string").alias("_c"))
    tagged = vals.select("v", F.explode(F.array(F.lit("all"), F.col("_c"))).alias("group"))
    n = tagged.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    q = n.join(_quartiles(tagged, "group", "v", ("q1", "median", "q3")), "group")
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence, hi_fence = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    # No value lies between a fence and its whisker, so outliers are the values beyond the fences.
    w = tagged.join(F.broadcast(q), "group").groupBy("group").agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo_fence) | (F.col("v") > hi_fence)).alias("outliers"))
    spine = df.sparkSession.createDataFrame([("all",), ("0",), ("1",)], "group string")
    out = spine.join(q.join(w, "group"), "group", "left")
    return out.select("group", F.coalesce("n", F.lit(0)).alias("n"), "q1", "median", "q3", "iqr", "lower_whisker",
                      "upper_whisker", "outliers")


def density_by_class(df: DataFrame, value_col: str, class_col: str = "class", points: int = 100) -> DataFrame:
    """Gaussian kernel density per class at ``points`` grid points, with Scott's bandwidth.

    Bandwidth h = s * n^(-1/5) with s the sample standard deviation; the grid spans
    min - 2h to max + 2h. The per-class grid is small and broadcast; every distinct value
    adds its kernel, times its count, to every grid point of its class.
    """
    vals = df.where(F.col(value_col).isNotNull()).select(F.col(class_col).alias("class"), F.col(value_col).cast("double").alias("v"))
    st = vals.groupBy("class").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.avg("v").alias("mean"),
                                   F.min("v").alias("lo"), F.max("v").alias("hi"))
    st = st.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2)).where((F.col("n") >= 2) & (F.col("h") > 0))
    start, stop = F.col("lo") - 2 * F.col("h"), F.col("hi") + 2 * F.col("h")
    grid = st.select("class", "n", "h", "mean", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                     start.alias("_a"), stop.alias("_z"))
    grid = grid.withColumn("x", F.when(F.col("point") == points - 1, F.col("_z"))
                           .otherwise(F.col("_a") + F.col("point") * ((F.col("_z") - F.col("_a")) / (points - 1))))
    kern = F.exp(-F.pow(F.col("x") - F.col("v"), 2) / (2 * F.pow(F.col("h"), 2)))
    distinct = vals.groupBy("class", "v").agg(F.count(F.lit(1)).alias("_w"))
    dens = (distinct.join(F.broadcast(grid.select("class", "point", "x", "h")), "class")
            .groupBy("class", "point").agg(F.sum(F.col("_w") * kern).alias("_k")))
    out = grid.join(dens, ["class", "point"])
    return out.select(F.col("class").cast("int").alias("class"), F.col("point").cast("int").alias("point"), "x",
                      (F.col("_k") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"), "mean")


def category_top_values(df: DataFrame, columns, top_n: int = 20) -> DataFrame:
    """Per column the ``top_n`` most frequent non-null values, ties by value, ranked from 1."""
    long = _unpivot(df, columns, cast="string").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column").orderBy(F.desc("count"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_n) \
        .select("column", "rank", "value", "count")


def _period_rates(df: DataFrame, key, target_col: str):
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("transactions"), F.count_if(F.col(target_col) == 1).alias("fraud_count"))


def _pct():
    return F.try_divide(100.0 * F.col("fraud_count"), F.when(F.col("transactions") > 0, F.col("transactions")))


def fraud_over_time(df: DataFrame, time_col: str = "purchase_time", target_col: str = "class",
                    freqs=("D", "W", "M")) -> DataFrame:
    """Purchases, frauds and fraud percentage per day, week (to Sunday) or month (to its last day).

    Every period between the first and the last purchase appears, empty ones with 0
    purchases and a null percentage.
    """
    day = F.to_date(F.col(time_col))
    labels = {"D": day, "W": F.date_add(day, 6 - F.weekday(day)), "M": F.last_day(day)}
    steps = {"D": "INTERVAL 1 DAY", "W": "INTERVAL 7 DAYS", "M": "INTERVAL 1 MONTH"}
    rows = df.where(F.col(time_col).isNotNull())
    out = None
    for f in freqs:
        counts = _period_rates(rows.withColumn("period", labels[f]), "period", target_col)
        bounds = counts.agg(F.min("period").alias("a"), F.max("period").alias("z"))
        if f == "M":
            seq = F.expr(f"transform(sequence(trunc(a, 'MM'), trunc(z, 'MM'), {steps[f]}), d -> last_day(d))")
        else:
            seq = F.expr(f"sequence(a, z, {steps[f]})")
        spine = bounds.select(F.explode(seq).alias("period"))
        part = spine.join(counts, "period", "left").select(
            F.lit(f).alias("freq"), "period", F.coalesce("transactions", F.lit(0)).alias("transactions"),
            F.coalesce("fraud_count", F.lit(0)).alias("fraud_count"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("fraud_pct", _pct())


def fraud_by_hour(df: DataFrame, hour_col: str = "hour_of_day", target_col: str = "class") -> DataFrame:
    """Purchases, frauds and fraud percentage per hour of day that occurs."""
    return _period_rates(df.where(F.col(hour_col).isNotNull()), hour_col, target_col) \
        .withColumn("fraud_pct", _pct()).select(hour_col, "transactions", "fraud_count", "fraud_pct")


def fraud_by_weekday(df: DataFrame, day_col: str = "day_of_week", target_col: str = "class") -> DataFrame:
    """Seven rows, Monday (0) first, with English day names; empty days have 0 purchases."""
    counts = _period_rates(df.where(F.col(day_col).isNotNull()), day_col, target_col)
    spine = df.sparkSession.createDataFrame(list(enumerate(WEEKDAY_NAMES)), f"{day_col} int, day_name string")
    out = spine.join(counts, day_col, "left")
    return out.select(day_col, "day_name", F.coalesce("transactions", F.lit(0)).alias("transactions"),
                      F.coalesce("fraud_count", F.lit(0)).alias("fraud_count")).withColumn("fraud_pct", _pct())


def approx_quantiles(df: DataFrame, columns, quantiles=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                     relative_error: float = 0.0005) -> DataFrame:
    """Approximate quantiles per column with a bounded rank error, and the exact value count.

    ``percentile_approx`` keeps a mergeable sketch per task, so memory does not grow
    with the input; its rank error is at most ``relative_error * n``.
    """
    accuracy = int(math.ceil(1.0 / relative_error))
    long = _unpivot(df, columns).where(F.col("value").isNotNull())
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = long.groupBy("column").agg(F.percentile_approx("value", qs, accuracy).alias("_v"), F.count(F.lit(1)).alias("n"))
    return agg.select("column", F.posexplode("_v").alias("_i", "value"), "n").select(
        "column", qs[F.col("_i")].alias("quantile"), "value", "n")
