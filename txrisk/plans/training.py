"""Training jobs: enriched table, split, encoding, oversampling, model fits, tuning and evaluation.

Intermediate tables (enriched rows, encoded splits, oversampled rows) are written
under the job's folder and read back, which cuts lineage: a lost executor restarts
from stored files, and every fit reads a stable input.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import evaluation as ev
from ..operators import geo, models, preprocessing as pp, sampling, selection
from ..sources.tables import read_table, require_columns, save
from .common import (cleaned_purchases, enriched_from_clean, enriched_purchases, geolocated_purchases, materialize,
                     numbered, out_folder, valid_purchases, write_and_read)


# --- enriched table ----------------------------------------------------------------

def enrich_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw purchases to the enriched feature table, written as Parquet (replacing an earlier copy).

    Also writes ``row_counts``: rows read, rows after the duplicate removal and rows
    after the IP filter.
    """
    folder = out_folder(spark, out_dir, "enrich_purchases")
    raw = read_table(spark, data_dir, "purchases")
    require_columns(read_table(spark, data_dir, "ip_ranges").schema, [geo.LOWER, geo.UPPER, geo.COUNTRY], "ip_ranges")
    clean = write_and_read(spark, numbered(cleaned_purchases(spark, data_dir)), f"{folder}/cleaned")
    enriched = write_and_read(spark, enriched_from_clean(spark, data_dir, clean), f"{folder}/enriched")
    counts = raw.agg(F.count(F.lit(1)).alias("rows_read")).crossJoin(
        clean.agg(F.count(F.lit(1)).alias("rows_after_dedupe"))).crossJoin(
        enriched.agg(F.count(F.lit(1)).alias("rows_after_ip_filter")))
    save(counts, f"{folder}/row_counts", "parquet")
    return enriched


def _enriched(spark: SparkSession, data_dir: str, folder: str | None = None, all_columns: bool = False) -> DataFrame:
    """The enriched rows, written once under the job's folder and read back (several passes follow).

    Only what models use is stored, unless ``all_columns`` are asked for.
    """
    folder = folder or out_folder(spark, None, "enriched")
    rows = enriched_purchases(spark, data_dir)
    return write_and_read(spark, rows if all_columns else pp.select_features(rows), f"{folder}/enriched")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return pp.select_features(enriched_purchases(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = materialize(spark, valid_purchases(spark, data_dir, ["class"]))
    return pp.stratified_split(rows, 0.2, 42).select("purchase_id", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = materialize(spark, valid_purchases(spark, data_dir, ["class"]))
    return pp.stratified_folds(rows, 5).select("purchase_id", "class", "fold")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return pp.fit_medians(_enriched(spark, data_dir))


def scale_std(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _enriched(spark, data_dir)
    med = {r["feature"]: r["median"] for r in pp.fit_medians(rows).collect()}
    return pp.fit_scales(rows, med)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return pp.fit_modes(materialize(spark, geolocated_purchases(spark, data_dir, ["source", "browser", "sex"])))


def _fitted_on_all(spark: SparkSession, data_dir: str, folder: str | None = None):
    rows = _enriched(spark, data_dir, folder)
    return rows, pp.fit_encoder(rows)


def one_hot_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, enc = _fitted_on_all(spark, data_dir)
    return pp.vocabulary_table(spark, rows, enc)


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, enc = _fitted_on_all(spark, data_dir)
    return enc.transform(rows)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return pp.class_weights(valid_purchases(spark, data_dir, ["class"]))


def sanitize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, enc = _fitted_on_all(spark, data_dir)
    return pp.sanitize_names(spark, enc.column_names())


# --- split, encode, oversample -------------------------------------------------------------

def _prepared(spark: SparkSession, data_dir: str, folder: str, resample: bool = True,
              fit_on_all: bool = False, all_columns: bool = False) -> dict:
    """Enriched rows split 20 / 80 by class, a fitted encoder, encoded training and test tables
    and (optionally) the oversampled training table, all written.

    The encoder is fitted on the training rows; with ``fit_on_all`` on all rows, so that
    the encoded rows are those of ``preprocess``. The enriched rows have ``all_columns`` or
    only those that models use."""
    rows = _enriched(spark, data_dir, folder, all_columns)
    split = write_and_read(spark, pp.stratified_split(pp.select_features(rows), 0.2, 42), f"{folder}/split")
    train_rows = split.where(F.col("split") == "train")
    enc = pp.fit_encoder(split if fit_on_all else train_rows)
    enc.save(spark, f"{folder}/encoder")
    train = write_and_read(spark, enc.transform(train_rows), f"{folder}/train_original")
    test = write_and_read(spark, enc.transform(split.where(F.col("split") == "test")), f"{folder}/test_original")
    out = {"rows": rows, "split": split, "encoder": enc, "train": train, "test": test}
    if resample:
        res = sampling.smote(train.select(F.col("purchase_id").alias("row_id"), "features", "class"), 5, 42)
        out["resampled"] = write_and_read(spark, res, f"{folder}/train_resampled")
    return out


def _shares(df: DataFrame, name: str) -> DataFrame:
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    return df.groupBy("class").agg(F.count(F.lit(1)).alias("count")).crossJoin(F.broadcast(total)).select(
        F.lit(name).alias("dataset"), "class", "count", (F.col("count") / F.col("_n")).alias("share"))


def smote(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encoded training rows with synthetic fraud rows until both classes are equal (written).

    Class shares before and after are written next to the table as ``class_shares``.
    """
    folder = out_folder(spark, out_dir, "smote")
    p = _prepared(spark, data_dir, folder, fit_on_all=True)
    shares = _shares(p["train"], "before").unionByName(_shares(p["resampled"], "after"))
    save(shares, f"{folder}/class_shares", "parquet")
    return p["resampled"]


def prepare_datasets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw purchases to the saved original training, oversampled training and original test tables.

    Returns the class counts and shares of the three tables.
    """
    folder = out_folder(spark, out_dir, "prepare_datasets")
    p = _prepared(spark, data_dir, folder)
    shares = (_shares(p["train"], "train_original").unionByName(_shares(p["resampled"], "train_resampled"))
              .unionByName(_shares(p["test"], "test_original")))
    return write_and_read(spark, shares, f"{folder}/class_shares")


# --- model fits ---------------------------------------------------------------------

def _fit_and_score(spark: SparkSession, name: str, train: DataFrame, test: DataFrame, folder: str,
                   **params) -> DataFrame:
    """Fit, save, reload, and score the test rows with the reloaded model."""
    model = models.fit(name, models.over_all_cores(train) if name == "random_forest" else train, **params)
    path = f"{folder}/model_{name}"
    model.write().overwrite().save(path)
    reloaded = type(model).load(path)
    return models.score(reloaded, test).select("purchase_id", "y_true", "y_proba")


def train_logistic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    folder = out_folder(spark, out_dir, "train_logistic")
    p = _prepared(spark, data_dir, folder, resample=False, fit_on_all=True)
    return _fit_and_score(spark, "logistic_regression", p["train"], p["test"], folder)


def _train_resampled(spark, data_dir, out_dir, name, job, params):
    """``params`` override the model's settings."""
    folder = out_folder(spark, out_dir, job)
    p = _prepared(spark, data_dir, folder, fit_on_all=True)
    return _fit_and_score(spark, name, p["resampled"], p["test"], folder, **params)


def train_random_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None, **params) -> DataFrame:
    return _train_resampled(spark, data_dir, out_dir, "random_forest", "train_random_forest", params)


def train_boosted_trees(spark: SparkSession, data_dir: str, out_dir: str | None = None, **params) -> DataFrame:
    return _train_resampled(spark, data_dir, out_dir, "xgboost", "train_boosted_trees", params)


def train_boosted_balanced(spark: SparkSession, data_dir: str, out_dir: str | None = None, **params) -> DataFrame:
    return _train_resampled(spark, data_dir, out_dir, "lightgbm", "train_boosted_balanced", params)


def out_of_fold(name: str, rows: DataFrame, folds: DataFrame, key: str = "purchase_id", parallelism: int = 5,
                prepare: Callable[[DataFrame, int], DataFrame] | None = None, **params) -> DataFrame:
    """Each row scored by the model fitted on the other folds; ``fold``, ``y_true``, ``y_proba``.

    The fold fits run as concurrent Spark jobs over one stored input. ``prepare`` turns the
    other folds' rows (given with the number of the fold set aside) into training rows.
    """
    from concurrent.futures import ThreadPoolExecutor

    data = materialize(rows.sparkSession, models.sized_for_concurrent_fits(rows.join(folds.select(key, "fold"), key)))
    fold_ids = sorted(r["fold"] for r in folds.select("fold").distinct().collect())

    def run(f):
        others = data.where(F.col("fold") != f)
        model = models.fit(name, prepare(others, f) if prepare else others, **params)
        return models.score(model, data.where(F.col("fold") == f), (key, "fold"))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(run, fold_ids))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def oof_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Out-of-fold scores of the balanced logistic regression over five stratified folds."""
    folder = out_folder(spark, out_dir, "oof_predictions")
    rows, enc = _fitted_on_all(spark, data_dir, folder)
    encoded = write_and_read(spark, enc.transform(rows), f"{folder}/encoded")
    folds = pp.stratified_folds(encoded, 5)
    oof = out_of_fold("logistic_regression", encoded, folds)
    return write_and_read(spark, oof.select("purchase_id", "fold", "y_true", "y_proba"), f"{folder}/oof")


# --- tuning -------------------------------------------------------------------------

FOREST_GRID = {"n_estimators": [200, 400, 600], "max_depth": [8, 12, 16], "min_samples_leaf": [10, 30, 50]}
_TUNE_SCHEMA = "candidate int, params map<string,string>, fold int, train_score double, test_score double"


def tune(spark: SparkSession, rows: DataFrame, name: str, grid: dict, search_type: str = "grid", n_iter: int = 20,
         cv: int = 3, seed: int = 42, folder: str | None = None, to_params=models.forest_params) -> tuple:
    """Cross-validated search: results per candidate and fold, the refitted best model and its settings."""
    if search_type == "grid":
        cands = models.grid_candidates(grid)
    elif search_type == "random":
        cands = models.random_candidates(grid, n_iter, seed)
    else:
        raise ValueError(f"search_type must be 'grid' or 'random', not {search_type!r}")
    folds = pp.stratified_folds(rows, cv, key="row_id")
    results = models.cross_validate(rows, folds, name, cands, to_params)
    table = spark.createDataFrame([(r["candidate"], r["params"], r["fold"], r["train_score"], r["test_score"])
                                   for r in results], _TUNE_SCHEMA)
    means = {}
    for r in results:
        means.setdefault(r["candidate"], []).append(r["test_score"])
    best = max(sorted(means), key=lambda c: sum(means[c]) / len(means[c]))
    best_model = models.fit(name, rows, **to_params(cands[best]))
    if folder:
        best_model.write().overwrite().save(f"{folder}/best_model")
        best_params = {k: "None" if v is None else str(v) for k, v in cands[best].items()}
        spark.createDataFrame([(best, best_params, sum(means[best]) / len(means[best]))],
                              "candidate int, params map<string,string>, mean_test_score double") \
            .write.mode("overwrite").parquet(f"{folder}/best")
    return table, best_model, cands[best]


def _tuning_rows(spark, data_dir, folder):
    return _prepared(spark, data_dir, folder)["resampled"]


def tune_grid(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    folder = out_folder(spark, out_dir, "tune_grid")
    table, _, _ = tune(spark, _tuning_rows(spark, data_dir, folder), "random_forest", FOREST_GRID, "grid", folder=folder)
    return table


def tune_random(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    folder = out_folder(spark, out_dir, "tune_random")
    table, _, _ = tune(spark, _tuning_rows(spark, data_dir, folder), "random_forest", FOREST_GRID, "random", 20,
                       folder=folder)
    return table


def _logistic_params(candidate: dict) -> dict:
    return {"C": float(candidate["C"])}


GRIDS = {"random_forest": {"n_estimators": [200, 400], "max_depth": [8, 12], "min_samples_leaf": [30]},
         "logistic_regression": {"C": [0.1, 1.0]}}


def tune_many(spark: SparkSession, data_dir: str, out_dir: str | None = None, grids: dict | None = None) -> DataFrame:
    """Tune the forest and the logistic regression, each with its own grid; results with a model column."""
    folder = out_folder(spark, out_dir, "tune_many")
    rows = _tuning_rows(spark, data_dir, folder)
    out = None
    for name, grid in (grids or GRIDS).items():
        conv = _logistic_params if name == "logistic_regression" else models.forest_params
        table, _, _ = tune(spark, rows, name, grid, "grid", folder=f"{folder}/{name}", to_params=conv)
        table = table.select(F.lit(name).alias("model"), "*")
        out = table if out is None else out.unionByName(table)
    return out


def feature_importance(spark: SparkSession, data_dir: str, out_dir: str | None = None, top_n: int = 10) -> DataFrame:
    """The forest's ten most important encoded features (impurity decrease, normalised to sum 1)."""
    folder = out_folder(spark, out_dir, "feature_importance")
    p = _prepared(spark, data_dir, folder, fit_on_all=True)
    model = models.fit("random_forest", models.over_all_cores(p["resampled"]))
    names = [r["sanitized_name"] for r in pp.sanitize_names(spark, p["encoder"].column_names()).orderBy("column_index").collect()]
    return models.importance_table(spark, model, names, top_n)


# --- train, evaluate, compare, promote ---------------------------------------------------

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("model_name", T.StringType()),
    T.StructField("profile_name", T.StringType()), T.StructField("threshold", T.DoubleType()),
    *[T.StructField(m, T.DoubleType()) for m in
      ("precision", "recall", "f1", "auc_pr", "roc_auc", "business_score", "total_score")],
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
])


def evaluate_model(spark: SparkSession, name: str, train: DataFrame, test: DataFrame, folder: str,
                   profile: str = "ecommerce", key: str = "purchase_id", train_key: str = "purchase_id",
                   **params) -> DataFrame:
    """Fit one model, pick its threshold from 5-fold out-of-fold scores, evaluate on the test rows.

    Writes the model (and checks that it reloads), appends one row of metrics and
    parameters to ``<folder>/runs``, writes the test scores, and returns the run's row.
    """
    if name.lower() not in models.MODEL_NAMES:
        raise ValueError(f"unknown model {name!r}; expected one of {models.MODEL_NAMES}")
    prof = ev.PROFILES[profile]
    fp_cost, fn_cost = prof["costs"]
    run_id = uuid.uuid4().hex
    model = models.fit(name, train, **params)
    path = f"{folder}/models/{run_id}"
    model.write().overwrite().save(path)
    model = type(model).load(path)
    folds = pp.stratified_folds(train, 5, key=train_key)
    oof = out_of_fold(name, train, folds, train_key, **params).withColumn("run_id", F.lit(run_id))
    sweep = ev.threshold_sweep(oof, ["run_id"], 200, fp_cost, fn_cost)
    best = (ev.best_threshold_metric(sweep, ["run_id"], "f1") if prof["threshold"] == "metric"
            else ev.best_threshold_cost(sweep, ["run_id"]))
    threshold = float(best.first()["threshold"])
    scores = models.score(model, test, (key,)).withColumn("run_id", F.lit(run_id)).withColumn(
        "model_name", F.lit(name.lower()))
    scores = write_and_read(spark, scores, f"{folder}/scores/{run_id}")
    metrics = selection.run_scores(scores, profile, ["run_id", "model_name"], threshold).first()
    logged = {k: str(v) for k, v in {"threshold": threshold, "profile": profile, "cv_folds": 5, **params}.items()}
    row = (run_id, name.lower(), profile, threshold, *[float(metrics[m]) for m in
           ("precision", "recall", "f1", "auc_pr", "roc_auc", "business_score", "total_score")], logged)
    run = spark.createDataFrame([row], RUNS_SCHEMA)
    run.write.mode("append").parquet(f"{folder}/runs")
    return run


def train_and_evaluate(spark: SparkSession, data_dir: str, model_name: str = "logistic_regression",
                       out_dir: str | None = None) -> DataFrame:
    """One named classifier on the enriched purchases: fit, out-of-fold threshold, test metrics, logged run.

    The logistic regression trains on the original training rows; the tree ensembles on
    the oversampled rows.
    """
    if model_name.lower() not in models.MODEL_NAMES:
        raise ValueError(f"unknown model {model_name!r}; expected one of {models.MODEL_NAMES}")
    folder = out_folder(spark, out_dir, "train_and_evaluate")
    p = _prepared(spark, data_dir, folder, resample=model_name.lower() != "logistic_regression")
    if model_name.lower() == "logistic_regression":
        train, key = p["train"], "purchase_id"
    else:
        train, key = p["resampled"], "row_id"
    run = evaluate_model(spark, model_name, train, p["test"], folder, "ecommerce", train_key=key)
    return run.select("run_id", "model_name", "threshold", "precision", "recall", "f1", "auc_pr", "roc_auc",
                      "business_score", "total_score")


def compare_and_promote(spark: SparkSession, runs: DataFrame, registry: DataFrame, model_runs: DataFrame,
                        champion_scores: DataFrame | None, registered_name: str, margin: float) -> DataFrame:
    """Rank new runs by total score and decide on promotion against the registry's champion."""
    board = selection.score_models(runs.withColumn("performance_score", F.col("total_score") - F.col("business_score"))
                                   .withColumn("cost_score", F.col("business_score")), ["run_id", "model_name"])
    stages = selection.registry_current_stages(registry, model_runs)
    best = board.where("rank = 1").select("run_id", "model_name", "total_score")
    champ_board = champion_scores if champion_scores is not None else board.limit(0)
    decision = selection.promotion_decision(best, champ_board, stages, registered_name, margin)
    return board.join(runs.select("run_id", "threshold"), "run_id").crossJoin(F.broadcast(decision.select(
        "challenger_run_id", "champion_version", "champion_score", "promote", "message"))).select(
        "rank", "run_id", "model_name", "threshold", "performance_score", "cost_score", "total_score",
        (F.col("promote") & (F.col("run_id") == F.col("challenger_run_id"))).alias("promoted"),
        "champion_version", "champion_score", "message").orderBy("rank")


def _train_all(spark, p, folder, profile, test_key="purchase_id", parallelism=4):
    from concurrent.futures import ThreadPoolExecutor

    def run(name):
        if name == "logistic_regression":
            return evaluate_model(spark, name, p["train"], p["test"], folder, profile, test_key, p.get("train_key", test_key))
        return evaluate_model(spark, name, p["resampled"], p["test"], folder, profile, test_key, "row_id")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        runs = list(pool.map(run, models.MODEL_NAMES))
    out = runs[0]
    for r in runs[1:]:
        out = out.unionByName(r)
    return out


def train_compare_promote(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          registered_name: str = "fraud_ecommerce") -> DataFrame:
    """Train the four models on enriched purchases, rank them by total score and decide on promotion.

    The champion is the registry's production version of ``registered_name``; its score
    is the total score of its logged test scores. The promoted run's new stage and the
    archived champion are appended to a copy of the registry log under the job folder.
    """
    folder = out_folder(spark, out_dir, "train_compare_promote")
    p = _prepared(spark, data_dir, folder)
    runs = write_and_read(spark, _train_all(spark, p, folder, "ecommerce"), f"{folder}/runs_table")
    registry = read_table(spark, data_dir, "model_registry")
    logged = selection.run_scores(read_table(spark, data_dir, "model_scores"), "ecommerce", ["run_id", "model_name"], 0.5)
    result = compare_and_promote(spark, runs, registry, read_table(spark, data_dir, "model_runs"), logged,
                                 registered_name, ev.PROFILES["ecommerce"]["margin"])
    result = write_and_read(spark, result, f"{folder}/leaderboard")
    decision = result.where("rank = 1").select(F.col("run_id").alias("challenger_run_id"),
                                                F.col("promoted").alias("promote"), "champion_version")
    stages = selection.registry_current_stages(registry, read_table(spark, data_dir, "model_runs"))
    champ = stages.where((F.col("registered_name") == registered_name) & F.col("is_champion")).select(
        F.col("version").alias("_v"), F.col("run_id").alias("_r"))
    decision = decision.join(champ, decision["champion_version"] == champ["_v"], "left").select(
        "challenger_run_id", "promote", "champion_version", F.col("_r").alias("champion_run_id"))
    save(registry.unionByName(selection.stage_changes(decision, registry, registered_name)),
         f"{folder}/model_registry", "parquet")
    return result


def feature_pipeline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw purchases through enrichment and the encoder fitted on the training split, applied to every row.

    One row per enriched purchase: its split, the encoded feature array and the label.
    """
    folder = out_folder(spark, out_dir, "feature_pipeline")
    rows = _enriched(spark, data_dir, folder)
    split = write_and_read(spark, pp.stratified_split(rows, 0.2, 42), f"{folder}/split")
    enc = pp.fit_encoder(split.where(F.col("split") == "train"))
    return enc.transform(split, extra=["split"]).select("purchase_id", "split", "features", "class")
