"""Fitting jobs from raw tables to scores, with few trees and rounds so that they end quickly."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txrisk.operators import preprocessing as pp
from txrisk.plans import common, training
from txrisk.sources import schemas


@pytest.fixture(scope="module")
def prepared(spark, small_dir, tmp_path_factory):
    """The smallest table set, encoded and oversampled once for all jobs of this module."""
    return training._prepared(spark, small_dir, str(tmp_path_factory.mktemp("prepared")))


def _ids(df):
    return sorted(r[0] for r in df.select("purchase_id").collect())


def test_selected_features_keep_values_and_label(spark, small_dir):
    rows = common.enriched_purchases(spark, small_dir)
    chosen = training.select_features(spark, small_dir)
    assert set(chosen.columns) <= set(rows.columns) and "class" in chosen.columns
    assert not {"signup_time", "device_id", "ip_address"} & set(chosen.columns)
    same = rows.select(chosen.columns)
    assert chosen.exceptAll(same).isEmpty() and same.exceptAll(chosen).isEmpty()


def test_feature_pipeline_fits_on_training_rows_alone(spark, small_dir, tmp_path):
    out = training.feature_pipeline(spark, small_dir, str(tmp_path))
    split = spark.read.parquet(str(tmp_path / "split"))
    assert _ids(out) == _ids(split)
    encoder = pp.fit_encoder(split.where("split = 'train'"))
    want = {r["purchase_id"]: r["features"] for r in encoder.transform(split).collect()}
    assert all(r["features"] == want[r["purchase_id"]] for r in out.collect())


def test_out_of_fold_scores_cover_every_purchase_once(spark, small_dir, tmp_path):
    scores = training.oof_predictions(spark, small_dir, str(tmp_path))
    assert _ids(scores) == _ids(spark.read.parquet(str(tmp_path / "encoded")))
    assert scores.select("fold").distinct().count() == 5
    assert scores.where("y_proba is null or y_proba < 0 or y_proba > 1").isEmpty()


def test_only_what_models_use_is_stored_for_training(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    rows = [(i, i % 3, at, at + dt.timedelta(minutes=i), 10.0, f"d{i % 2}", "Ads", "Chrome", "M", 30.0, 5.0, 0) for i in range(9)]
    spark.createDataFrame(rows, schemas.PURCHASES).write.parquet(f"{tmp_path}/purchases.parquet")
    spark.createDataFrame([(0.0, 9.0, "Chile")], schemas.IP_RANGES).write.parquet(f"{tmp_path}/ip_ranges.parquet")
    stored = training._enriched(spark, str(tmp_path), f"{tmp_path}/models")
    assert stored.columns == training.select_features(spark, str(tmp_path)).columns
    assert {(r["country"], r["user_total_transactions"], r["ip_address_count"]) for r in stored.collect()} == {("Chile", 3, 9)}
    assert {"device_id", "user_id"} < set(training._enriched(spark, str(tmp_path), f"{tmp_path}/all", all_columns=True).columns)
