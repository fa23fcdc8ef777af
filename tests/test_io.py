import pytest

from txrisk.sources import tables


def test_round_trips(spark, tmp_path):
    df = spark.createDataFrame([(1, 4), (2, 5), (3, 6)], "a long, b long")
    for fmt in tables.FORMATS:
        path = tables.save(df, str(tmp_path / f"out.{fmt}"))
        back = tables.load(spark, path, df.schema)
        assert sorted(back.collect()) == sorted(df.collect())
        tables.save(df.limit(1), path)  # writing again replaces the folder
        assert tables.load(spark, path, df.schema).count() == 1


def test_unknown_format_is_an_error(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "a long")
    with pytest.raises(ValueError):
        tables.save(df, str(tmp_path / "out.xlsx"))
    with pytest.raises(ValueError):
        tables.resolve_format("x.bin")


def test_missing_column_fails_before_reading(spark, tmp_path):
    spark.createDataFrame([(1,)], "a long").write.parquet(str(tmp_path / "t.parquet"))
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    with pytest.raises(ValueError):
        tables.load(spark, str(tmp_path / "t.parquet"), schema)
