import pytest
from pyspark.sql import functions as F

from txrisk.operators import evaluation as ev
from txrisk.operators import models


def test_factory_names_and_defaults(spark):
    rf = models.build_estimator("Random_Forest")
    assert (rf.getNumTrees(), rf.getMaxDepth(), rf.getMinInstancesPerNode()) == (400, 12, 30)
    gbt = models.build_estimator("XGBOOST")
    assert (gbt.getMaxIter(), gbt.getMaxDepth(), gbt.getStepSize(), gbt.getSubsamplingRate()) == (500, 6, 0.05, 0.8)
    lgb = models.build_estimator("lightgbm")
    assert (lgb.getMaxIter(), lgb.getFeatureSubsetStrategy()) == (600, "0.8")
    lr = models.build_estimator("logistic_regression", n_rows_weight=100.0)
    assert lr.getMaxIter() == 1000 and lr.getRegParam() == pytest.approx(0.01)
    with pytest.raises(ValueError):
        models.build_estimator("svm")


def test_search_spaces():
    grid = {"n_estimators": [200, 400, 600], "max_depth": [8, 12, None], "min_samples_leaf": [10, 30, 50]}
    assert len(models.grid_candidates(grid)) == 27
    drawn = models.random_candidates(grid, 20, 42)
    assert len(drawn) == 20 and len({tuple(sorted(c.items(), key=str)) for c in drawn}) == 20
    assert drawn == models.random_candidates(grid, 20, 42)
    assert models.forest_params({"max_depth": None})["maxDepth"] == models.UNLIMITED_DEPTH
    with pytest.raises(ValueError):
        models.forest_params({"min_samples_split": 2})


def test_fit_and_score_separable_rows(spark, tmp_path):
    rows = [(i, [float(i % 2) * 3 + 0.1 * (i % 5), float(i % 7)], i % 2) for i in range(60)]
    df = spark.createDataFrame(rows, "purchase_id long, features array<double>, class int")
    for name, params in (("logistic_regression", {}), ("random_forest", {"numTrees": 10, "minInstancesPerNode": 1})):
        model = models.fit(name, df, **params)
        path = str(tmp_path / name)
        model.write().overwrite().save(path)
        again = type(model).load(path)
        a = models.score(model, df).orderBy("purchase_id").collect()
        b = models.score(again, df).orderBy("purchase_id").collect()
        assert a == b
        auc = ev.areas(models.score(model, df).withColumn("run_id", F.lit("r")), ["run_id"]).collect()[0]["roc_auc"]
        assert auc > 0.9


def test_importances_need_a_tree_model(spark):
    rows = [(i, [float(i % 2), float(i % 3)], i % 2) for i in range(30)]
    df = spark.createDataFrame(rows, "purchase_id long, features array<double>, class int")
    lr = models.fit("logistic_regression", df)
    with pytest.raises(RuntimeError):
        models.importance_table(spark, lr, ["a", "b"])
    rf = models.fit("random_forest", df, numTrees=5, minInstancesPerNode=1)
    with pytest.raises(RuntimeError):
        models.importance_table(spark, rf, ["a"])
    top = models.importance_table(spark, rf, ["a", "b"]).collect()
    assert [r["rank"] for r in top] == [1, 2] and abs(sum(r["importance"] for r in top) - 1.0) < 1e-9


def test_grid_search_reports_every_candidate_and_fold(spark, tmp_path):
    from txrisk.plans import training

    rows = [(i, [float(i % 2) * 2 + 0.05 * (i % 9), float(i % 5)], i % 2) for i in range(90)]
    df = spark.createDataFrame(rows, "row_id long, features array<double>, class int")
    grid = {"n_estimators": [3, 5], "max_depth": [2], "min_samples_leaf": [1]}
    table, best, params = training.tune(spark, df, "random_forest", grid, "grid", folder=str(tmp_path))
    got = sorted((r["candidate"], r["fold"]) for r in table.collect())
    assert got == [(c, f) for c in range(2) for f in range(3)]
    assert all(0.0 <= r["test_score"] <= 1.0 and 0.0 <= r["train_score"] <= 1.0 for r in table.collect())
    assert params in models.grid_candidates(grid)
    assert (tmp_path / "best_model").exists()
    with pytest.raises(ValueError):
        training.tune(spark, df, "random_forest", grid, "bayes")


def test_training_input_stores_no_zeros(spark):
    rows = spark.createDataFrame([([1.5] + [0.0] * 99, 1), ([2.0] * 100, 0)], "features array<double>, class int")
    few, many = (r["_vec"] for r in models.training_frame(rows, False).orderBy("_label", ascending=False).collect())
    assert (len(few.values), few.size, many.size) == (1, 100, 100)
    assert list(few.toArray()) == [1.5] + [0.0] * 99
