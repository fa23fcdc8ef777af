import datetime as dt
import re

from pyspark.sql import functions as F

from txrisk.functions.time import epoch_micros
from txrisk.operators import features
from txrisk.sources import schemas


def _rows(spark, spec):
    rows = []
    for pid, user, device, t in spec:
        rows.append((pid, user, dt.datetime(2024, 1, 1, 8), t, 10.0, device, "Ads", "Chrome", "M", 30.0, 1.0, 0))
    return spark.createDataFrame(rows, schemas.PURCHASES)


def test_velocity_ties_and_window_edges(spark):
    h = lambda d, hh, mm=0: dt.datetime(2024, 1, d, hh, mm)
    df = _rows(spark, [(1, 1, "d", h(1, 9)), (2, 1, "d", h(1, 9, 30)), (3, 1, "d", h(1, 9, 30)), (4, 1, "d", h(1, 10)),
                       (5, 1, "d", h(2, 9)), (6, 1, "d", None), (7, None, "d", h(1, 9))])
    out = {r["purchase_id"]: r for r in features.add_velocity(df).collect()}
    assert [out[i]["tx_count_user_id_1h"] for i in range(1, 8)] == [1, 2, 3, 3, 1, 0, 0]
    assert [out[i]["tx_count_user_id_24h"] for i in range(1, 8)] == [1, 2, 3, 4, 4, 0, 0]


def test_velocity_is_stable_under_repartitioning(spark):
    base = [(i, i % 3, "d", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=17 * i)) for i in range(200)]
    df = _rows(spark, base)
    a = sorted(features.add_velocity(df.repartition(1)).select("purchase_id", "tx_count_user_id_24h").collect())
    b = sorted(features.add_velocity(df.repartition(7)).select("purchase_id", "tx_count_user_id_24h").collect())
    assert a == b


def test_worked_example(spark):
    t = dt.datetime
    df = _rows(spark, [(1, 1, "d1", t(2024, 1, 1, 9)), (2, 1, "d1", t(2024, 1, 1, 9, 30)),
                       (3, 2, "d2", t(2024, 1, 2, 10)), (4, 1, "d1", t(2024, 1, 2, 9))])
    out = {r["purchase_id"]: r for r in features.add_fraud_features(df).collect()}
    assert [out[i]["device_id_count"] for i in range(1, 5)] == [3, 3, 1, 3]
    assert [out[i]["user_total_transactions"] for i in range(1, 5)] == [3, 3, 1, 3]
    assert [out[i]["time_since_signup"] for i in range(1, 5)] == [3600.0, 5400.0, 93600.0, 90000.0]
    assert [out[i]["hour_of_day"] for i in range(1, 5)] == [9, 9, 10, 9]
    assert [out[i]["day_of_week"] for i in range(1, 5)] == [0, 0, 1, 1]
    assert [out[i]["tx_count_user_id_24h"] for i in range(1, 5)] == [1, 2, 1, 2]


def test_null_keys_give_null_counts(spark):
    df = _rows(spark, [(1, 1, None, None), (2, 1, None, None)])
    out = features.add_identity_counts(df).collect()
    assert all(r["device_id_count"] is None for r in out)
    assert all(r["user_total_transactions"] == 2 for r in out)


def test_velocity_of_a_busy_user_matches_brute_force(spark):
    start = dt.datetime(2024, 1, 1)
    spec = [(i, None if i % 41 == 0 else i % 5 // 4, "d", None if i % 37 == 0 else start + dt.timedelta(minutes=i * i % 4001))
            for i in range(600)]
    out = {r["purchase_id"]: r for r in features.add_velocity(_rows(spark, spec)).collect()}
    for hours in (1, 24):
        for i, user, _, at in spec:
            same = [(t, j) for j, u, _, t in spec if None not in (user, at, t) and u == user]
            want = sum(at - dt.timedelta(hours=hours) < t < at or (t == at and j <= i) for t, j in same)
            assert out[i][f"tx_count_user_id_{hours}h"] == want


def test_stored_rows_are_shuffled_whole_only_once(spark, tmp_path):
    start = dt.datetime(2024, 1, 1)
    spec = [(i, None if i % 41 == 0 else i % 7, None if i % 13 == 0 else f"d{i % 11}",
             None if i % 37 == 0 else start + dt.timedelta(minutes=i * i % 4001)) for i in range(300)]
    _rows(spark, spec).withColumn("n", F.monotonically_increasing_id()).write.parquet(f"{tmp_path}/rows")
    stored = spark.read.parquet(f"{tmp_path}/rows")
    want = features.add_fraud_features(stored).drop("n")
    for most_keys in (0, 1_000_000):
        got = features.add_stored_fraud_features(stored, "n", max_broadcast_keys=most_keys)
        assert sorted(map(str, got.drop("n").collect())) == sorted(map(str, want.collect()))


def test_counting_does_not_shuffle_whole_rows(spark, tmp_path, capsys):
    _rows(spark, [(1, 1, "d", dt.datetime(2024, 1, 1))]).withColumn("n", F.lit(0)).write.parquet(f"{tmp_path}/rows")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        features.add_stored_fraud_features(spark.read.parquet(f"{tmp_path}/rows"), "n", max_broadcast_keys=0).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", capsys.readouterr().out)
    assert len(shuffled) > 3 and sum("browser" in columns for columns in shuffled) == 1


def test_few_moments_are_copied_for_the_next_stretch(spark, monkeypatch):
    start = dt.datetime(2024, 1, 1)
    spec = [(i, i % 2, "d", start + dt.timedelta(hours=5 * i)) for i in range(200)]
    sizes, inline = [], F.inline
    monkeypatch.setattr(features.F, "inline", lambda copies: sizes.append(copies) or inline(copies))
    out = {r["purchase_id"]: r["tx_count_user_id_24h"] for r in features.add_velocity(_rows(spark, spec)).collect()}
    assert [out[i] for i in range(200)] == [min(i // 2 + 1, 3) for i in range(200)]
    moments = _rows(spark, spec).select("user_id", epoch_micros("purchase_time").alias("_at"))
    assert moments.select(F.sum(F.size(sizes[0]))).first()[0] < 1.2 * 200
