"""Shared inputs of the jobs: cleaned, geolocated and enriched purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, features, geo
from ..session import new_work_dir
from ..sources import tables
from ..sources.tables import read_table

ENRICHED_COLUMNS = [
    "purchase_id", "user_id", "signup_time", "purchase_time", "purchase_value", "device_id", "source", "browser",
    "sex", "age", "ip_address", "class", "ip_int", "country", *features.FEATURE_COLUMNS,
]
ROW = "_row"


def out_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir`` when given, else a fresh folder for this run under the shared folder."""
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, name)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (overwriting) and return the written table.

    Reading the written table back cuts the lineage, so later stages restart from
    stored files instead of recomputing after an executor loss.
    """
    tables.save(df, path, "parquet")
    return spark.read.schema(df.schema).parquet(path)


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table under the shared folder and continue from it.

    Used where several later branches read the same intermediate rows; the stored copy
    is columnar (later scans read only the columns they need) and cuts the lineage, so
    a lost executor does not recompute the stages before it.
    """
    return write_and_read(spark, df, new_work_dir(spark, "stage"))


def cleaned_purchases(spark: SparkSession, data_dir: str, keep=None) -> DataFrame:
    """Purchases after the standard cleaning (only the ``keep`` columns and the key, when given)."""
    return cleaning.clean_transactions(read_table(spark, data_dir, "purchases"), keep=keep)


def clean_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated IP range table."""
    return geo.clean_ip_ranges(read_table(spark, data_dir, "ip_ranges"))


def valid_purchases(spark: SparkSession, data_dir: str, keep) -> DataFrame:
    """The key and ``keep`` columns of the purchases that enrichment keeps, without enriching them."""
    rows = geo.normalize_ip(cleaned_purchases(spark, data_dir, ["ip_address", *keep]))
    return rows.select("purchase_id", *keep)


def geolocated_purchases(spark: SparkSession, data_dir: str, keep=None) -> DataFrame:
    """Cleaned purchases with a valid IPv4 address, its whole-number form and its country.

    The country is looked up with the raw address, fraction included.
    """
    rows = geo.normalize_ip(cleaned_purchases(spark, data_dir, None if keep is None else ["ip_address", *keep]))
    return geo.map_ip_to_country(rows, clean_ranges(spark, data_dir), ip_col="ip_address")


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with a unique ``ROW``. The numbers are fixed only once the rows are stored."""
    return rows.withColumn(ROW, F.monotonically_increasing_id())


def enriched_from_clean(spark: SparkSession, data_dir: str, clean: DataFrame) -> DataFrame:
    """Enrichment of stored, ``numbered`` cleaned purchases: IP filter, country, and the eight behavioural features.

    Countries come last, so that they are not moved between tasks with the rows.
    """
    rows = features.add_stored_fraud_features(geo.normalize_ip(clean), ROW)
    return geo.map_ip_to_country(rows, clean_ranges(spark, data_dir), ip_col="ip_address").select(*ENRICHED_COLUMNS)


def enriched_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocated purchases with the eight behavioural features."""
    return enriched_from_clean(spark, data_dir, materialize(spark, numbered(cleaned_purchases(spark, data_dir))))
