"""Explanations built on per-row Shapley values: global importance, top factors, waterfalls, summaries.

Per-row explanations work on the array of a row's contributions (see
``trees.shap_arrays``), so they are projections with no shuffle. Global figures are
aggregates over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import exact_quantiles


def _by_magnitude(a, b):
    """Comparator: larger |shap_value| first, then feature name."""
    ka, kb = F.abs(a["shap_value"]), F.abs(b["shap_value"])
    return (F.when(ka > kb, -1).when(ka < kb, 1)
            .when(a["feature"] < b["feature"], -1).when(a["feature"] > b["feature"], 1).otherwise(0))


def _by_signed(a, b):
    """Comparator: larger shap_value first, then feature name."""
    ka, kb = a["shap_value"], b["shap_value"]
    return (F.when(ka > kb, -1).when(ka < kb, 1)
            .when(a["feature"] < b["feature"], -1).when(a["feature"] > b["feature"], 1).otherwise(0))


def shap_importance(shap: DataFrame, top_n: int = 10) -> DataFrame:
    """Per model, the ``top_n`` features by mean absolute Shapley value (ties by name), ranked from 1."""
    imp = shap.groupBy("model_name", "feature").agg(F.avg(F.abs("shap_value")).alias("shap_importance"))
    w = Window.partitionBy("model_name").orderBy(F.desc("shap_importance"), F.asc("feature"))
    return imp.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_n) \
        .select("model_name", "rank", "feature", "shap_importance")


def top_factors(wide: DataFrame, id_cols, top_n: int = 10) -> DataFrame:
    """Per row, the ``top_n`` features by |shap_value|, listed from most towards fraud to most against."""
    top = F.slice(F.array_sort("contributions", _by_magnitude), 1, top_n)
    ordered = F.array_sort(top, _by_signed)
    out = wide.select("model_name", *id_cols, F.posexplode(ordered).alias("_p", "_c"))
    return out.select("model_name", *id_cols, (F.col("_p") + 1).cast("int").alias("position"), "_c.feature",
                      "_c.feature_value", "_c.shap_value", (F.col("_c.shap_value") > 0).alias("towards_fraud"))


def waterfall(wide: DataFrame, id_cols, max_display: int = 10) -> DataFrame:
    """Per row: step 0 the base value, then contributions by |shap_value| with the running total.

    Features beyond ``max_display - 1`` are pooled into a last step named ``'other features'``.
    """
    keep = max_display - 1
    srt = F.array_sort("contributions", _by_magnitude)
    shown = F.slice(srt, 1, keep)
    rest = F.slice(srt, keep + 1, 1 << 30)
    pooled = F.when(F.size(rest) > 0, F.array(F.struct(
        F.lit("other features").alias("feature"), F.lit(None).cast("double").alias("feature_value"),
        F.aggregate(rest, F.lit(0.0), lambda acc, x: acc + x["shap_value"]).alias("shap_value")))).otherwise(
        F.array().cast("array<struct<feature:string,feature_value:double,shap_value:double>>"))
    steps = F.concat(shown, pooled)
    staged = wide.select("model_name", *id_cols, "base_value", steps.alias("_s"))
    running = F.transform("_s", lambda x, i: F.struct(
        (i + 1).alias("step"), x["feature"].alias("feature"), x["feature_value"].alias("feature_value"),
        x["shap_value"].alias("contribution"),
        F.aggregate(F.slice("_s", 1, i + 1), F.col("base_value"), lambda acc, y: acc + y["shap_value"]).alias("cumulative")))
    base = F.struct(F.lit(0).alias("step"), F.lit(None).cast("string").alias("feature"),
                    F.lit(None).cast("double").alias("feature_value"), F.col("base_value").alias("contribution"),
                    F.col("base_value").alias("cumulative"))
    out = staged.select("model_name", *id_cols, F.inline(F.concat(F.array(base), running)))
    return out.select("model_name", *id_cols, F.col("step").cast("int").alias("step"), "feature", "feature_value",
                      "contribution", "cumulative")


def shap_summary(shap: DataFrame, top_n: int = 10) -> DataFrame:
    """Per model and feature: mean |shap|, 5th / 50th / 95th percentiles and correlation with the feature value.

    Only the ``top_n`` features by mean |shap| per model are kept.
    """
    g = ["model_name", "feature"]
    agg = shap.groupBy(*g).agg(F.avg(F.abs("shap_value")).alias("mean_abs"),
                               F.corr("feature_value", "shap_value").alias("corr"))
    q = exact_quantiles(shap, g, "shap_value", [0.05, 0.5, 0.95])
    q = q.groupBy(*g).agg(*[F.max(F.when(F.col("quantile") == v, F.col("value"))).alias(n)
                            for v, n in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95"))])
    out = agg.join(q, g)
    w = Window.partitionBy("model_name").orderBy(F.desc("mean_abs"), F.asc("feature"))
    out = out.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_n)
    corr = F.when(~F.isnan("corr"), F.col("corr"))
    return out.select("model_name", "feature", "mean_abs", "p05", "p50", "p95", corr.alias("corr"))


def top_feature(wide: DataFrame, id_cols) -> DataFrame:
    """Per row, the feature with the greatest |shap_value| (ties by name) and its signed value."""
    first = F.array_sort("contributions", _by_magnitude)[0]
    return wide.select("model_name", *id_cols, "base_value", "raw_output", first["feature"].alias("top_feature"),
                       first["shap_value"].alias("top_contribution"))
