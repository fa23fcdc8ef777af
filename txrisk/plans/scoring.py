"""Jobs over logged model scores: predictions, metrics, curves, thresholds and model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation as ev
from ..operators import selection
from ..sources import tables
from ..sources.tables import read_table
from .common import out_folder

PROFILE = "ecommerce"
FP_COST, FN_COST = ev.PROFILES[PROFILE]["costs"]
RUN = ["run_id", "model_name"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def prediction_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged scores turned into 0/1 predictions at threshold 0.5."""
    return ev.add_prediction(_scores(spark, data_dir), 0.5)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_counts(_scores(spark, data_dir), RUN, 0.5)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_metrics(_scores(spark, data_dir), RUN, 0.5)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.average_precision(_scores(spark, data_dir), ["run_id"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(_scores(spark, data_dir), ["run_id"])


def expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = ev.confusion_counts(_scores(spark, data_dir), ["run_id"], 0.5)
    return ev.expected_loss(counts, FP_COST, FN_COST).select("run_id", "fp", "fn", "expected_loss")


def business_score(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = ev.expected_loss(ev.confusion_counts(_scores(spark, data_dir), ["run_id"], 0.5), FP_COST, FN_COST)
    return counts.select("run_id", ev.business_score_column(FN_COST).alias("business_score"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.threshold_sweep(_scores(spark, data_dir), ["run_id"], 200, FP_COST, FN_COST).select(
        "run_id", F.col("i").cast("int").alias("i"), "threshold", "tn", "fp", "fn", "tp", "precision", "recall", "f1",
        "expected_loss")


def best_threshold_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    sweep = ev.threshold_sweep(_scores(spark, data_dir), ["run_id"], 200, FP_COST, FN_COST)
    return ev.best_threshold_metric(sweep, ["run_id"], "f1")


def best_threshold_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    sweep = ev.threshold_sweep(_scores(spark, data_dir), ["run_id"], 200, FP_COST, FN_COST)
    return ev.best_threshold_cost(sweep, ["run_id"])


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.risk_bands(_scores(spark, data_dir)).select("run_id", "purchase_id", "risk_pct", "risk_band", "high_risk")


def confusion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_table(ev.confusion_counts(_scores(spark, data_dir), ["run_id"], 0.5), ["run_id"])


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.pr_curve(_scores(spark, data_dir), ["run_id"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(_scores(spark, data_dir), ["run_id"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(ev.confusion_counts(_scores(spark, data_dir), ["run_id"], 0.5), ["run_id"])


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.overview_kpis(_scores(spark, data_dir), ["run_id"], 0.5)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.score_histogram(_scores(spark, data_dir), ["run_id"], 40)


def error_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_cases(_scores(spark, data_dir), ["run_id"], 0.5)


def _run_scores(spark, data_dir):
    return selection.run_scores(_scores(spark, data_dir), PROFILE, RUN, 0.5)


def total_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_scores(spark, data_dir).select(*RUN, "performance_score", "cost_score", "total_score")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ev.classification_metrics(_scores(spark, data_dir), RUN, 0.5)
    return m.orderBy(F.desc("auc_pr"), F.asc("run_id"))


def score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.score_models(_run_scores(spark, data_dir), RUN).orderBy("rank")


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.select_best_model(selection.score_models(_run_scores(spark, data_dir), RUN), PROFILE)


def registry_current_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.registry_current_stages(read_table(spark, data_dir, "model_registry"),
                                             read_table(spark, data_dir, "model_runs"))


def promotion_decision(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       registered_name: str = "fraud_ecommerce") -> DataFrame:
    """Decide whether the best scored run replaces the production model, and record the stage changes.

    The decision row is written, and the registry log with the promotion's new rows
    (the challenger's version to Production, the previous champion archived) is
    written next to it as Parquet.
    """
    board = selection.score_models(_run_scores(spark, data_dir), RUN)
    registry = read_table(spark, data_dir, "model_registry")
    stages = selection.registry_current_stages(registry, read_table(spark, data_dir, "model_runs"))
    decision = selection.promotion_decision(selection.select_best_model(board, PROFILE), board, stages, registered_name,
                                            ev.PROFILES[PROFILE]["margin"])
    folder = out_folder(spark, out_dir, "promotion_decision")
    tables.save(decision, f"{folder}/decision", "parquet")
    written = spark.read.schema(decision.schema).parquet(f"{folder}/decision")
    changes = selection.stage_changes(written, registry, registered_name)
    tables.save(registry.unionByName(changes), f"{folder}/model_registry", "parquet")
    return written


def export_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the prediction frame as CSV, JSON Lines and Parquet and check each copy reads back unchanged.

    One row per format: rows written, rows read back, and rows present more often on
    one side than the other (a full multiset comparison, counted on both sides).
    """
    frame = ev.add_prediction(_scores(spark, data_dir), 0.5)
    folder = out_folder(spark, out_dir, "export_predictions")
    results = []
    for fmt in tables.FORMATS:
        path = tables.save(frame, f"{folder}/predictions.{fmt}", fmt)
        back = tables.load(spark, path, frame.schema, fmt)
        a = frame.groupBy(*frame.columns).agg(F.count(F.lit(1)).alias("_a"))
        b = back.groupBy(*frame.columns).agg(F.count(F.lit(1)).alias("_b"))
        # Null-safe full outer join on every column, so null fields compare equal.
        cond = [a[c].eqNullSafe(b[c]) for c in frame.columns]
        diff = a.join(b, cond, "full").select(
            F.coalesce("_a", F.lit(0)).alias("_a"), F.coalesce("_b", F.lit(0)).alias("_b"))
        results.append(diff.agg(
            F.lit(fmt).alias("format"), F.sum("_a").cast("bigint").alias("rows_written"),
            F.sum("_b").cast("bigint").alias("rows_read_back"),
            F.sum(F.abs(F.col("_a") - F.col("_b"))).cast("bigint").alias("mismatched_rows")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of logged cross-validated searches: fold means and spread, rank, best candidate."""
    return selection.cv_summary(read_table(spark, data_dir, "tuning_scores"))
