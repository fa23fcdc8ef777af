"""Jobs without a SQL specification, checked by laws and brute force on the smallest table set."""

import math

from pyspark.sql import functions as F

from txrisk.plans import common, reports, scoring, training


def test_export_round_trips_are_exact(spark, small_dir, tmp_path):
    rows = {r["format"]: r for r in scoring.export_predictions(spark, small_dir, str(tmp_path)).collect()}
    n = spark.read.parquet(f"{small_dir}/model_scores.parquet").count()
    assert set(rows) == {"csv", "json", "parquet"}
    for r in rows.values():
        assert (r["rows_written"], r["rows_read_back"], r["mismatched_rows"]) == (n, n, 0)


def test_approximate_quantiles_respect_the_rank_bound(spark, small_dir):
    out = reports.numeric_quantiles_approx(spark, small_dir).collect()
    enriched = common.enriched_purchases(spark, small_dir)
    for col in ("purchase_value", "age", "time_since_signup"):
        vals = sorted(r[0] for r in enriched.select(col).where(F.col(col).isNotNull()).collect())
        n = len(vals)
        for r in (r for r in out if r["column"] == col):
            assert r["n"] == n
            ranks = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
            assert ranks and min(abs(k - r["quantile"] * n) for k in ranks) <= 0.001 * n + 1


def test_split_and_folds_on_enriched_rows(spark, small_dir):
    split = training.stratified_split(spark, small_dir)
    enriched = common.enriched_purchases(spark, small_dir)
    n = enriched.count()
    assert split.count() == n
    assert split.where("split = 'test'").count() == math.ceil(0.2 * n)
    folds = training.stratified_folds(spark, small_dir)
    sizes = {}
    for r in folds.groupBy("class", "fold").count().collect():
        sizes.setdefault(r["class"], []).append(r["count"])
    for s in sizes.values():
        assert max(s) - min(s) <= 1


def test_preprocess_one_hot_law(spark, small_dir):
    enc_rows = training.preprocess(spark, small_dir)
    names = training.sanitize_names(spark, small_dir).orderBy("column_index").collect()
    width = len(names)
    vocab = training.one_hot_rare(spark, small_dir).collect()
    starts = 10
    for r in enc_rows.limit(200).collect():
        assert len(r["features"]) == width
        pos = starts
        for feat in ("source", "browser", "sex", "country"):
            k = sum(1 for v in vocab if v["feature"] == feat)
            assert sum(r["features"][pos:pos + k]) == 1.0
            pos += k


def test_oversampling_balances_training_rows(spark, small_dir, tmp_path):
    out = training.smote(spark, small_dir, str(tmp_path))
    counts = {r["class"]: r["count"] for r in out.groupBy("class").count().collect()}
    assert counts[0] == counts[1]
    shares = spark.read.parquet(str(tmp_path / "class_shares")).collect()
    assert {r["dataset"] for r in shares} == {"before", "after"}


def test_logistic_model_reloads_and_beats_chance(spark, small_dir, tmp_path):
    from txrisk.operators import evaluation as ev

    scores = training.train_logistic(spark, small_dir, str(tmp_path)).withColumn("run_id", F.lit("r"))
    auc = ev.areas(scores, ["run_id"]).collect()[0]["roc_auc"]
    assert auc > 0.5


def test_train_compare_promote_writes_the_registry_change(spark, small_dir, tmp_path, monkeypatch):
    # The four fits are replaced by fixed run rows; ranking, decision and the registry write run as they are.
    runs = spark.createDataFrame(
        [("r1", "random_forest", 0.4, 0.9, 9.0), ("r2", "xgboost", 0.5, 0.8, 1.0)],
        "run_id string, model_name string, threshold double, business_score double, total_score double")
    monkeypatch.setattr(training, "_prepared", lambda *a, **k: {})
    monkeypatch.setattr(training, "_train_all", lambda *a, **k: runs)
    out = training.train_compare_promote(spark, small_dir, str(tmp_path)).collect()
    assert [r["run_id"] for r in out] == ["r1", "r2"] and out[0]["promoted"] is True
    registry = spark.read.parquet(str(tmp_path / "model_registry"))
    original = spark.read.parquet(f"{small_dir}/model_registry.parquet").count()
    new = registry.where(F.col("run_id") == "r1").collect()
    assert registry.count() > original and [r["stage"] for r in new] == ["Production"]
