import datetime as dt

from pyspark.sql import functions as F

from txrisk.functions.text import parse_decimal, parse_timestamp, strip_ws
from txrisk.operators import cleaning
from txrisk.sources import schemas


def _purchase(pid, user, t, value, device=" d ", source="Ads", ip=1.0):
    return (pid, user, dt.datetime(2026, 1, 1), t, value, device, source, "Chrome", "M", 30.0, ip, 0)


def test_strip_handles_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([("\ta b ",), ("  ",), (None,), ("x",)], "s string")
    got = [r[0] for r in df.select(strip_ws("s")).collect()]
    assert got == ["a b", "", None, "x"]


def test_numbers_parse_strictly(spark):
    vals = ["  42  ", "1e3", "21.00", "abc", "1d", "NaN", "-", "1,234.50", "1.2.3.4", "null", "", None, "-7.5"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_decimal("s")).collect()]
    assert got == [42.0, 1000.0, 21.0, None, None, None, None, None, None, None, None, None, -7.5]


def test_times_parse_strictly(spark):
    vals = ["2026-01-05 10:00:00", "2026-01-05T10:00:00.123456", " 2026-01-05 10:00:00 ", "2026-02-30 10:00:00",
            "2026-13-01 10:00:00", "31/01/2026 10:00", "", "soon", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got[0] == dt.datetime(2026, 1, 5, 10)
    assert got[1] == dt.datetime(2026, 1, 5, 10, 0, 0, 123456)
    assert got[2] == dt.datetime(2026, 1, 5, 10)
    assert got[3:] == [None] * 6


def test_clean_transactions_keeps_smallest_id_per_purchase(spark):
    t = dt.datetime(2026, 3, 1, 9)
    rows = [
        _purchase(5, 1, t, 10.0), _purchase(5, 1, t, 10.0),      # exact copy
        _purchase(3, 1, t, 10.0, device="d2"),                   # re-sent under a new id
        _purchase(7, 1, t, float("nan")), _purchase(8, 1, t, float("nan")),   # NaN values are equal (null)
        _purchase(9, 2, None, 5.0, source=""), _purchase(10, 2, None, 5.0),
    ]
    df = spark.createDataFrame(rows, schemas.PURCHASES)
    out = cleaning.clean_transactions(df).orderBy("purchase_id").collect()
    assert [r["purchase_id"] for r in out] == [3, 7, 9]
    assert out[0]["device_id"] == "d2"
    assert out[1]["purchase_value"] is None
    assert out[2]["source"] is None


def test_exact_duplicates_collapse_with_nan_equal(spark):
    rows = [_purchase(1, 1, None, float("nan")), _purchase(1, 1, None, float("nan")), _purchase(2, 1, None, 1.0)]
    df = spark.createDataFrame(rows, schemas.PURCHASES)
    assert cleaning.drop_exact_duplicates(df).count() == 2


def test_convert_dtype_truncates_and_fills(spark):
    df = spark.createDataFrame([("21.75",), ("abc",), ("1e3",), (None,), ("-3.9",)], "age string")
    got = [r[0] for r in cleaning.convert_dtype(df, ["age"], "bigint", fillna=0).collect()]
    assert got == [21, 0, 1000, 0, -3]


def test_convert_dtype_rejects_absent_columns(spark):
    import pytest

    df = spark.createDataFrame([("1",)], "age string")
    with pytest.raises(ValueError):
        cleaning.convert_dtype(df, ["age", "purchase_value"], "bigint", fillna=0)


def test_strip_is_idempotent(spark):
    df = spark.createDataFrame([(" \tx y \t",)], "device_id string")
    once = cleaning.strip_strings(df)
    twice = cleaning.strip_strings(once)
    assert once.collect() == twice.collect() == [("x y",)]
    assert F is not None


def test_first_row_of_a_key_keeps_its_values(spark):
    rows = spark.createDataFrame([(2, 1, 0.0, "b"), (1, 1, -0.0, "a"), (3, None, None, "c"), (4, None, None, None)],
                                 "id long, user long, value double, name string")
    kept = cleaning.keep_first_per_key(rows, ["user", "value"], "id")
    assert sorted(map(str, kept.collect())) == ["Row(id=1, user=1, value=-0.0, name='a')", "Row(id=3, user=None, value=None, name='c')"]
    whole = cleaning.keep_first_per_key(rows.select("id", "user"), ["user"], "id")
    assert sorted(whole.collect(), key=str) == [(1, 1), (3, None)]
