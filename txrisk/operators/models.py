"""Classifiers as MLlib estimators, weighted training, out-of-fold scores and cross-validated search.

Models train on a feature-array column converted to an MLlib vector at the boundary
(``array_to_vector``) and return the fraud probability as a double. Every fit is a
set of distributed Spark jobs; only model parameters and metric rows reach the driver.
"""

from __future__ import annotations

import itertools
import math
import random

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_NAMES = ("logistic_regression", "random_forest", "xgboost", "lightgbm")
UNLIMITED_DEPTH = 30  # the deepest tree MLlib grows; stands for "no depth limit"


def class_weight_column(df: DataFrame, target: str = "class"):
    """Balanced weights ``n / (2 * n_class)`` as a column expression (class counts are two numbers)."""
    counts = {r[target]: r["n"] for r in df.groupBy(target).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    expr = F.lit(1.0)
    for c, k in counts.items():
        expr = F.when(F.col(target) == c, F.lit(n / (2.0 * k))).otherwise(expr)
    return expr


def build_estimator(name: str, n_rows_weight: float | None = None, **params):
    """The estimator for one of the four model names (case-insensitive); other names raise ``ValueError``.

    ``params`` override the defaults with MLlib parameter names. Defaults: logistic
    regression with an L2 penalty of inverse strength C = 1 (``regParam = 1 / (C * sum of
    weights)``); a balanced forest of 400 trees, depth 12, 30 rows per leaf, sqrt
    features; boosted trees of 500 rounds, depth 6, rate 0.05, row and feature sampling
    0.8; balanced boosted trees of 600 rounds, depth 5, rate 0.05, feature sampling 0.8.
    """
    key = name.lower()
    common = dict(featuresCol="_vec", labelCol="_label", seed=42)
    if key == "logistic_regression":
        c = params.pop("C", 1.0)
        reg = 1.0 / (c * n_rows_weight) if n_rows_weight else 0.0
        base = dict(maxIter=1000, regParam=reg, elasticNetParam=0.0, standardization=False, weightCol="_weight",
                    featuresCol="_vec", labelCol="_label")
        base.update(params)
        return LogisticRegression(**base)
    if key == "random_forest":
        base = dict(numTrees=400, maxDepth=12, minInstancesPerNode=30, featureSubsetStrategy="sqrt",
                    weightCol="_weight", cacheNodeIds=True, **common)
        base.update(params)
        return RandomForestClassifier(**base)
    if key == "xgboost":
        base = dict(maxIter=500, maxDepth=6, stepSize=0.05, subsamplingRate=0.8, featureSubsetStrategy="0.8", **common)
        base.update(params)
        return GBTClassifier(**base)
    if key == "lightgbm":
        base = dict(maxIter=600, maxDepth=4, stepSize=0.05, featureSubsetStrategy="0.8", weightCol="_weight", **common)
        base.update(params)
        return GBTClassifier(**base)
    raise ValueError(f"unknown model {name!r}; expected one of {MODEL_NAMES}")


def training_frame(df: DataFrame, weighted: bool, target: str = "class", features: str = "features") -> DataFrame:
    """The MLlib input: vector, double label and (balanced or unit) weight.

    Most encoded features of a row are 0. The assembler stores such vectors sparsely, so a
    fit's cached input does not grow with the number of categories.
    """
    weight = class_weight_column(df, target) if weighted else F.lit(1.0)
    rows = df.select("*", array_to_vector(F.col(features)).alias("_dense"), F.col(target).cast("double").alias("_label"),
                     weight.alias("_weight"))
    return VectorAssembler(inputCols=["_dense"], outputCol="_vec").transform(rows).drop("_dense")


def uses_weights(name: str) -> bool:
    return name.lower() in ("logistic_regression", "random_forest", "lightgbm")


def fit(name: str, train: DataFrame, target: str = "class", **params):
    """Fit the named model on ``train`` (with ``features`` and ``target``); returns the MLlib model."""
    weighted = uses_weights(name)
    frame = training_frame(train, weighted, target).select("_vec", "_label", "_weight").cache()
    total_w = frame.agg(F.sum("_weight")).first()[0] if name.lower() == "logistic_regression" else None
    est = build_estimator(name, total_w, **params)
    model = est.fit(frame)
    frame.unpersist()
    return model


def score(model, df: DataFrame, keep=("purchase_id",), target: str = "class") -> DataFrame:
    """``keep`` columns, ``y_true`` and ``y_proba`` (probability of class 1) for every row."""
    vec = df.select(*keep, F.col(target).alias("y_true"), array_to_vector(F.col("features")).alias("_vec"))
    out = model.transform(vec)
    return out.select(*keep, F.col("y_true").cast("int").alias("y_true"),
                      vector_to_array(F.col("probability"))[1].alias("y_proba"))


def grid_candidates(grid: dict) -> list:
    """All combinations of a parameter grid, in a fixed order (last key varies fastest)."""
    keys = list(grid)
    return [dict(zip(keys, vals)) for vals in itertools.product(*[grid[k] for k in keys])]


def random_candidates(grid: dict, n_iter: int, seed: int = 42) -> list:
    """``n_iter`` distinct grid candidates drawn with a seed (the whole grid when it is no larger)."""
    cands = grid_candidates(grid)
    if len(cands) <= n_iter:
        return cands
    idx = sorted(random.Random(seed).sample(range(len(cands)), n_iter))
    return [cands[i] for i in idx]


# Search-space names mapped to MLlib parameters of the forest.
FOREST_PARAMS = {"n_estimators": "numTrees", "max_depth": "maxDepth", "min_samples_leaf": "minInstancesPerNode"}


def forest_params(candidate: dict) -> dict:
    out = {}
    for k, v in candidate.items():
        if k == "min_samples_split":
            raise ValueError("min_samples_split has no MLlib counterpart")
        if k not in FOREST_PARAMS:
            raise ValueError(f"unknown forest parameter {k!r}")
        out[FOREST_PARAMS[k]] = UNLIMITED_DEPTH if (k == "max_depth" and v is None) else int(v)
    return out


def f1_at_half(scored: DataFrame) -> float:
    """F1 of the positive class at threshold 0.5 (0 on a zero denominator), as one aggregate."""
    r = scored.agg(F.count_if((F.col("y_true") == 1) & (F.col("y_proba") >= 0.5)).alias("tp"),
                   F.count_if((F.col("y_true") != 1) & (F.col("y_proba") >= 0.5)).alias("fp"),
                   F.count_if((F.col("y_true") == 1) & (F.col("y_proba") < 0.5)).alias("fn")).first()
    denom = 2 * r["tp"] + r["fp"] + r["fn"]
    return 2 * r["tp"] / denom if denom else 0.0


def over_all_cores(df: DataFrame) -> DataFrame:
    """``df`` in at least one partition per core, for a fit that runs alone and takes long per row, as forests do."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


ROWS_PER_PARTITION = 100_000


def sized_for_concurrent_fits(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """``df`` in one partition per ``rows_per_partition`` rows.

    Several fits run at once over the same input; small inputs in few partitions let
    each fit's passes run as few tasks while the fits themselves use the cores.
    """
    return df.repartition(max(1, math.ceil(df.count() / rows_per_partition)))


def cross_validate(rows: DataFrame, folds: DataFrame, name: str, candidates: list, to_params=forest_params,
                   key: str = "row_id", target: str = "class", parallelism: int = 8) -> list:
    """Per candidate and fold: F1 on the training folds and on the held-out fold.

    ``folds`` maps ``key`` to ``fold``. Fits run as concurrent Spark jobs over one
    cached input (``parallelism`` at a time). Returns dicts with candidate index,
    parameters, fold, train_score and test_score, in candidate and fold order.
    """
    from concurrent.futures import ThreadPoolExecutor

    data = sized_for_concurrent_fits(rows.join(folds.select(key, "fold"), key)).cache()
    fold_ids = sorted(r["fold"] for r in data.select("fold").distinct().collect())

    def run(task):
        ci, f = task
        cand = candidates[ci]
        train, test = data.where(F.col("fold") != f), data.where(F.col("fold") == f)
        model = fit(name, train, target, **to_params(cand))
        return {"candidate": ci, "params": {k: "None" if v is None else str(v) for k, v in cand.items()},
                "fold": f, "train_score": f1_at_half(score(model, train, (key,), target)),
                "test_score": f1_at_half(score(model, test, (key,), target))}

    tasks = [(ci, f) for ci in range(len(candidates)) for f in fold_ids]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, tasks))
    data.unpersist()
    return results


def importance_table(spark, model, names, top_n: int = 10) -> DataFrame:
    """``(rank, feature, importance)``: the model's top features by built-in importance, ties by name.

    A model without tree importances, or a name list of another length, is an error.
    """
    if not hasattr(model, "featureImportances"):
        raise RuntimeError("model has no tree feature importances")
    imp = model.featureImportances.toArray()
    if len(imp) != len(names):
        raise RuntimeError(f"{len(names)} feature names for {len(imp)} model features")
    rows = sorted(zip(names, (float(v) for v in imp)), key=lambda t: (-t[1], t[0]))[:top_n]
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(rows)], "rank int, feature string, importance double")
