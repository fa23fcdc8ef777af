"""Values that must survive unusual settings: other time zones, infinities, line breaks."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import types as T

from txrisk.functions.time import seconds_between
from txrisk.operators.ranking import exact_quantiles
from txrisk.plans import training
from txrisk.sources import tables


def test_time_differences_ignore_the_session_zone(spark):
    rows = [(datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 2, 30)), (datetime(1969, 12, 31, 23, 59, 59, 5), datetime(1970, 1, 1))]
    frame = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz").select(seconds_between("a", "b").alias("s"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r["s"] for r in frame.collect()] == [3600.0, 0.999995]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_quantiles_of_many_values_and_an_infinity(spark):
    values = np.append(np.random.RandomState(5).randn(60_000) * 1e3, np.inf)
    frame = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = {r["quantile"]: r["value"] for r in exact_quantiles(frame, [], "v", [0.0, 0.25, 0.5, 1.0]).collect()}
    assert got[1.0] == np.inf
    for q in (0.0, 0.25, 0.5):
        assert got[q] == pytest.approx(np.quantile(values[:-1], q * 60_000 / 59_999), rel=1e-9)


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_formats_keep_microseconds_and_line_breaks(spark, tmp_path, fmt):
    schema = T.StructType([T.StructField("t", T.TimestampNTZType()), T.StructField("s", T.StringType())])
    rows = [(datetime(2026, 1, 2, 3, 4, 5, 123456), 'two\nlines, "quoted"'), (datetime(2026, 1, 2), "plain")]
    path = tables.save(spark.createDataFrame(rows, schema), f"{tmp_path}/rows", fmt)
    assert sorted(tuple(r) for r in tables.load(spark, path, schema, fmt).collect()) == sorted(rows)


def test_oversampling_keeps_the_encoded_rows(spark, small_dir):
    encoded = {r["purchase_id"]: r["features"] for r in training.preprocess(spark, small_dir).collect()}
    originals = training.smote(spark, small_dir).where("not synthetic").collect()
    assert originals and all(np.allclose(r["features"], encoded[r["row_id"]]) for r in originals)
