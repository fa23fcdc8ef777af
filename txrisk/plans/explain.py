"""Jobs that score cleaned purchases with the fixed tree ensembles and explain the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import explain, features, trees
from ..sources.tables import read_table
from .common import cleaned_purchases

ID = ["purchase_id"]


def _inputs(spark: SparkSession, data_dir: str, only=None):
    clean = cleaned_purchases(spark, data_dir, ["signup_time", "age"])
    rows = features.add_time_features(clean).select("purchase_id", *trees.FEATURES)
    models = trees.load_ensembles(read_table(spark, data_dir, "tree_nodes"))
    if only is not None:
        models = {k: v for k, v in models.items() if k in only}
    return rows, models


def score_with_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw output and fraud probability of every cleaned purchase under both ensembles."""
    rows, models = _inputs(spark, data_dir)
    return trees.score(rows, models, ID)


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, models = _inputs(spark, data_dir)
    return trees.shap_values(rows, models, ID)


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, models = _inputs(spark, data_dir)
    return explain.shap_importance(trees.shap_values(rows, models, ID), 10)


def shap_top_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, models = _inputs(spark, data_dir)
    return explain.top_factors(trees.shap_arrays(rows, models, ID), ID, 10)


def shap_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, models = _inputs(spark, data_dir)
    return explain.waterfall(trees.shap_arrays(rows, models, ID), ID, 10)


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, models = _inputs(spark, data_dir)
    return explain.shap_summary(trees.shap_values(rows, models, ID), 10)


def score_and_explain(spark: SparkSession, data_dir: str, model_name: str = "gbt_small") -> DataFrame:
    """Fraud probability of every cleaned purchase under the boosted ensemble and the feature pushing it most."""
    rows, models = _inputs(spark, data_dir, only={model_name})
    model = models[model_name]
    top = explain.top_feature(trees.shap_arrays(rows, models, ID), ID)
    prob = trees.probability(model, F.col("raw_output"))
    return top.select("purchase_id", prob.alias("fraud_probability"), (prob >= 0.5).cast("int").alias("y_pred"),
                      "top_feature", "top_contribution")
