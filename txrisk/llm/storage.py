"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir


def stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once as Parquet under the shared folder and continue from the files.

    Several later steps can then read the same rows without computing them again, and
    lost executors cost only the tasks they were running.
    """
    path = new_work_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
