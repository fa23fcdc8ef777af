"""Explaining a fitted model and scoring arriving purchases, with few boosting rounds to keep the tests short."""

import math

from txrisk.operators import ranking

FAST = {"maxIter": 4, "maxDepth": 3}


def test_quantiles_leave_nan_out(spark):
    rows = spark.createDataFrame([(1.0,), (float("nan"),), (float("nan"),), (3.0,), (None,)], "x double")
    assert [r["value"] for r in ranking.exact_quantiles(rows, [], "x", [0.5]).collect()] == [2.0]
