import pytest
from pyspark.sql import functions as F

from txrisk.operators import preprocessing as pp


def test_median_and_scale(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    med = {r["feature"]: r for r in pp.fit_medians(df, ["x"]).collect()}
    assert med["x"]["median"] == 2.5 and med["x"]["missing"] == 1
    four = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    scale = pp.fit_scales(four, {"x": 2.5}, ["x"]).collect()[0]["scale"]
    assert scale == pytest.approx(1.118034, abs=1e-6)
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert pp.fit_scales(const, {"x": 5.0}, ["x"]).collect()[0]["scale"] == 1.0


def test_all_null_feature_is_dropped(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "a double, b double")
    assert [r["feature"] for r in pp.fit_medians(df, ["a", "b"]).collect()] == ["b"]


def test_mode_prefers_smallest_on_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    r = pp.fit_modes(df, ["c"]).collect()[0]
    assert (r["mode"], r["count"], r["missing"]) == ("a", 2, 1)


def test_one_hot_with_rare_bucket(spark):
    rows = [("a", 0.0)] * 10 + [("b", 0.0)] * 9
    df = spark.createDataFrame(rows, "c string, x double")
    enc = pp.fit_encoder(df, ["x"], ["c"])
    assert enc.column_names() == ["x", "c_a", "c_infrequent"]
    probe = spark.createDataFrame([("a", 0.0), ("b", 0.0), ("z", 0.0)], "c string, x double")
    got = [r["features"][1:] for r in enc.encode(probe).orderBy("c").collect()]
    assert got == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def test_many_rare_values_share_one_column_also_after_reloading(spark, tmp_path):
    rows = [("common", 1.0)] * 10 + [(f"agent {i}", 1.0) for i in range(5000)] + [(None, 1.0)]
    df = spark.createDataFrame(rows, "c string, x double")
    enc = pp.fit_encoder(df, ["x"], ["c"])
    assert enc.column_names() == ["x", "c_common", "c_infrequent"] and len(enc.to_json()) < 1000
    enc.save(spark, str(tmp_path / "enc"))
    for encoder in (enc, pp.Encoder.load(spark, str(tmp_path / "enc"))):
        counts = encoder.encode(df).groupBy("features").count().collect()
        assert {tuple(r["features"]): r["count"] for r in counts} == {(1.0, 1.0, 0.0): 11, (1.0, 0.0, 1.0): 5000}


def test_encoder_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", 1.0)] * 12, "c string, x double")
    enc = pp.fit_encoder(df, ["x"], ["c"])
    enc.save(spark, str(tmp_path / "enc"))
    assert pp.Encoder.load(spark, str(tmp_path / "enc")) == enc


def test_split_quotas_and_repeatability(spark):
    rows = [(i, 1 if i % 10 == 0 else 0) for i in range(1003)]
    df = spark.createDataFrame(rows, "purchase_id long, class int")
    a = pp.stratified_split(df, 0.2, 42)
    counts = {(r["class"], r["split"]): r["n"] for r in a.groupBy("class", "split").agg(F.count("*").alias("n")).collect()}
    total_test = counts[(0, "test")] + counts[(1, "test")]
    assert total_test == 201
    assert pp.class_quotas({0: 902, 1: 101}, 0.2) == {0: counts[(0, "test")], 1: counts[(1, "test")]}
    b = pp.stratified_split(df.repartition(5), 0.2, 42)
    assert sorted(a.collect()) == sorted(b.collect())


def test_folds_are_contiguous_blocks(spark):
    rows = [(i, i % 2) for i in range(23)]
    df = spark.createDataFrame(rows, "purchase_id long, class int")
    out = pp.stratified_folds(df, 5).collect()
    for c in (0, 1):
        ids = sorted((r["purchase_id"], r["fold"]) for r in out if r["class"] == c)
        folds = [f for _, f in ids]
        assert folds == sorted(folds)
        sizes = [folds.count(f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


def test_class_weights_balance(spark):
    df = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "class int")
    w = {r["class"]: r["weight"] for r in pp.class_weights(df).collect()}
    assert w == {0: 10 / 16, 1: 10 / 4}


def test_sanitize_names_reports_clashes(spark):
    out = pp.sanitize_names(spark, ["feature 1", "feature-2", "feature.3", "source_Ads", "source_ads"]).orderBy(
        "column_index").collect()
    assert [r["sanitized_name"] for r in out[:3]] == ["feature_1", "feature_2", "feature_3"]
    assert [r["collides"] for r in out] == [False, False, False, True, True]
