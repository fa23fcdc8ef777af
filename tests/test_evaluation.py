import pytest
from pyspark.sql import functions as F

from txrisk.operators import evaluation as ev


def _scores(spark, labels, probas, run="r"):
    return spark.createDataFrame([(run, "m", i, y, p) for i, (y, p) in enumerate(zip(labels, probas))],
                                 "run_id string, model_name string, purchase_id long, y_true int, y_proba double")


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_confusion_loss_and_business_score(spark):
    df = _scores(spark, [0, 0, 1, 1], [0.1, 0.9, 0.1, 0.9])
    c = ev.expected_loss(ev.confusion_counts(df, ["run_id"]), 10, 50)
    r = _one(c.select("*", ev.business_score_column(50).alias("b")))
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (1, 1, 1, 1)
    assert r["expected_loss"] == 60.0
    assert r["b"] == pytest.approx(0.7)


def test_empty_input_has_no_rows(spark):
    df = _scores(spark, [], [])
    assert ev.confusion_counts(df, ["run_id"]).count() == 0


def test_metrics_example(spark):
    df = _scores(spark, [0, 1, 1, 0], [0.1, 0.9, 0.4, 0.2])
    r = _one(ev.classification_metrics(df, ["run_id"]))
    assert (r["precision"], r["recall"]) == (1.0, 0.5)
    assert r["f1"] == pytest.approx(2 / 3)
    assert (r["auc_pr"], r["roc_auc"]) == (1.0, 1.0)


def test_areas_with_ties_and_one_class(spark):
    r = _one(ev.areas(_scores(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]), ["run_id"]))
    assert r["auc_pr"] == pytest.approx(0.833333, abs=1e-6)
    assert r["roc_auc"] == pytest.approx(0.75)
    tie = _one(ev.areas(_scores(spark, [0, 1], [0.5, 0.5]), ["run_id"]))
    assert tie["roc_auc"] == pytest.approx(0.5)
    one = _one(ev.areas(_scores(spark, [0, 0, 0], [0.1, 0.2, 0.3]), ["run_id"]))
    assert (one["auc_pr"], one["roc_auc"]) == (0.0, 0.0)


def test_crowded_scores_split_over_buckets(spark):
    """Scores crowded near 0 spread over many buckets, with the same totals as one bucket."""
    probas = [0.9] + [1e-6 * (i * 7 % 101) for i in range(200)]
    df = _scores(spark, [int(i % 3 == 0) for i in range(201)], probas)
    split = ev.score_table(df, ["run_id"], rows_per_bucket=10)
    assert split.select("_qb").distinct().count() >= 8
    totals = ["score", "cum_pos", "cum_neg", "cum_one", "tot_pos", "tot_neg", "n_scores"]
    assert sorted(split.select(totals).collect()) == sorted(ev.score_table(df, ["run_id"]).select(totals).collect())


def test_threshold_search_examples(spark):
    df = _scores(spark, [0, 1, 1, 0], [0.1, 0.9, 0.8, 0.2])
    sweep = ev.threshold_sweep(df, ["run_id"], steps=50, fp_cost=10, fn_cost=50)
    assert sweep.count() == 50
    best = _one(ev.best_threshold_metric(sweep, ["run_id"], "f1"))
    assert best["threshold"] == pytest.approx(0.21) and best["score"] == 1.0
    cost = _one(ev.best_threshold_cost(sweep, ["run_id"]))
    assert cost["threshold"] == pytest.approx(0.21) and cost["expected_loss"] == 0.0
    df2 = _scores(spark, [0, 1], [0.2, 0.9])
    cost2 = _one(ev.best_threshold_cost(ev.threshold_sweep(df2, ["run_id"], 50, 1, 100), ["run_id"]))
    assert cost2["threshold"] == pytest.approx(0.21) and cost2["expected_loss"] == 0.0


def test_grid_matches_evenly_spaced_doubles(spark):
    import numpy as np

    grid = np.linspace(0.01, 0.99, 200)
    got = [r[0] for r in spark.range(200).select(ev.grid_threshold("id")).collect()]
    assert got == list(grid)
    # Scores exactly on grid points are flagged at that point.
    df = _scores(spark, [1] * 5, [float(grid[i]) for i in (0, 1, 57, 198, 199)])
    idx = [r[0] for r in df.select(ev.grid_index("y_proba")).collect()]
    assert idx == [0, 1, 57, 198, 199]


def test_sweep_laws(spark):
    import random

    rnd = random.Random(7)
    df = _scores(spark, [rnd.randint(0, 1) for _ in range(300)], [round(rnd.random(), 2) for _ in range(300)])
    rows = sorted(ev.threshold_sweep(df, ["run_id"]).collect(), key=lambda r: r["i"])
    flagged = [r["tp"] + r["fp"] for r in rows]
    assert all(a >= b for a, b in zip(flagged, flagged[1:]))
    assert all(r["tn"] + r["fp"] + r["fn"] + r["tp"] == 300 for r in rows)


def test_curves_and_report(spark):
    df = _scores(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    pr = sorted(ev.pr_curve(df, ["run_id"]).collect(), key=lambda r: r["point"])
    assert [r["threshold"] for r in pr] == [0.1, 0.35, 0.4, 0.8, None]
    assert (pr[-1]["precision"], pr[-1]["recall"]) == (1.0, 0.0)
    roc = sorted(ev.roc_curve(df, ["run_id"]).collect(), key=lambda r: r["point"])
    assert [(r["fpr"], r["tpr"]) for r in roc] == [(0.0, 0.0), (0.0, 0.5), (0.5, 0.5), (0.5, 1.0), (1.0, 1.0)]
    rep = {r["label"]: r for r in ev.classification_report(ev.confusion_counts(df, ["run_id"]), ["run_id"]).collect()}
    assert rep["accuracy"]["precision"] == 0.75 and rep["accuracy"]["support"] == 4
    assert rep["1"]["recall"] == 0.5 and rep["0"]["recall"] == 1.0


def test_risk_bands_closed_on_the_left(spark):
    df = _scores(spark, [0] * 5, [0.0, 0.4, 0.5, 0.7, 1.0])
    got = [(r["risk_band"], r["high_risk"]) for r in ev.risk_bands(df).orderBy("purchase_id").collect()]
    assert got == [("low", False), ("medium", False), ("medium", True), ("high", True), ("high", True)]
