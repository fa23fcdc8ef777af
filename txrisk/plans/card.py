"""Jobs over card payments: preparation (split, scaling, oversampling) and model evaluation.

Card payments carry anonymised numeric components only, so preparation is median
filling and scaling of every numeric column, with the same split and oversampling
as purchases. Payments that repeat another payment in every column but the id are
kept once (the smallest id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, preprocessing as pp, sampling
from ..sources.tables import read_table
from .common import out_folder, write_and_read
from .training import _shares, _train_all

NUMERIC = ["elapsed_s", *[f"v{i}" for i in range(1, 29)], "amount"]
# Fraud payments are rare: one neighbour is what even a small table can offer.
NEIGHBOURS = 1


def _prepared(spark: SparkSession, data_dir: str, folder: str, neighbours: int = NEIGHBOURS) -> dict:
    raw = read_table(spark, data_dir, "card_payments")
    rows = write_and_read(spark, cleaning.clean_payments(raw), f"{folder}/payments")
    split = write_and_read(spark, pp.stratified_split(rows, 0.2, 42, key="payment_id"), f"{folder}/split")
    train_rows = split.where(F.col("split") == "train")
    enc = pp.fit_encoder(train_rows, NUMERIC, [])
    enc.save(spark, f"{folder}/encoder")
    train = write_and_read(spark, enc.transform(train_rows, key="payment_id").withColumnRenamed("payment_id", "purchase_id"),
                           f"{folder}/train_original")
    test = write_and_read(spark, enc.transform(split.where(F.col("split") == "test"), key="payment_id")
                          .withColumnRenamed("payment_id", "purchase_id"), f"{folder}/test_original")
    if train.where(F.col("class") == 1).count() <= neighbours:
        raise ValueError(f"oversampling with {neighbours} neighbours needs more fraud payments than that")
    res = sampling.smote(train.select(F.col("purchase_id").alias("row_id"), "features", "class"), neighbours, 42)
    resampled = write_and_read(spark, res, f"{folder}/train_resampled")
    return {"rows": rows, "train": train, "test": test, "resampled": resampled, "encoder": enc}


def card_prepare_datasets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Card payments to scaled training and test tables and an oversampled training table, with class shares."""
    folder = out_folder(spark, out_dir, "card_prepare_datasets")
    p = _prepared(spark, data_dir, folder)
    shares = (_shares(p["train"], "train_original").unionByName(_shares(p["resampled"], "train_resampled"))
              .unionByName(_shares(p["test"], "test_original")))
    return write_and_read(spark, shares, f"{folder}/class_shares")


def card_train_and_evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The four classifiers on card payments under the credit_card profile, thresholds chosen by cost."""
    folder = out_folder(spark, out_dir, "card_train_and_evaluate")
    p = _prepared(spark, data_dir, folder)
    runs = _train_all(spark, p, folder, "credit_card")
    return write_and_read(spark, runs.drop("params"), f"{folder}/runs_table")
