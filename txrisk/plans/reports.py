"""Reporting jobs over purchases: cleaning views, fraud by country, distributions, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, features, geo, history, profiling
from ..sources.schemas import FEED_TEXT_FIELDS
from ..sources.tables import read_table
from .common import (clean_ranges, cleaned_purchases, enriched_purchases, geolocated_purchases, materialize,
                     out_folder, valid_purchases, write_and_read)

NUMERIC_FEED_FIELDS = ["purchase_value", "age", "ip_address"]
FEED_KEY = ["feed_file", "line_no", "received_at"]


# --- cleaning views -------------------------------------------------------------------

def clean_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with white space stripped from the string columns (rows kept as they are)."""
    df = read_table(spark, data_dir, "purchases")
    return cleaning.strip_strings(df, cleaning.PURCHASE_STRING_COLUMNS).select(
        "purchase_id", *cleaning.PURCHASE_STRING_COLUMNS)


def clean_empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing feed with empty text fields turned into nulls."""
    return cleaning.empty_strings_to_null(read_table(spark, data_dir, "purchase_feed"), FEED_TEXT_FIELDS)


def clean_coerce_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's signup and purchase times parsed; unparseable text becomes null."""
    df = cleaning.coerce_datetime(read_table(spark, data_dir, "purchase_feed"), ["signup_time", "purchase_time"])
    return df.select(*FEED_KEY, "signup_time", "purchase_time")


def clean_coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's numeric text parsed as doubles; unparseable text and NaN become null."""
    df = cleaning.coerce_numeric(read_table(spark, data_dir, "purchase_feed"), NUMERIC_FEED_FIELDS)
    return df.select(*FEED_KEY, *NUMERIC_FEED_FIELDS)


def clean_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with exactly repeated rows removed."""
    return cleaning.drop_exact_duplicates(read_table(spark, data_dir, "purchases"))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard cleaning of purchases."""
    return cleaned_purchases(spark, data_dir)


def convert_dtype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed age and purchase value as whole numbers, missing or unparseable values as 0."""
    df = read_table(spark, data_dir, "purchase_feed")
    out = cleaning.convert_dtype(df, ["age", "purchase_value"], dtype="bigint", errors="coerce", fillna=0)
    return out.select(*FEED_KEY, "age", "purchase_value")


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cleaning and IP validation changed, one metric per row.

    All counts come from two aggregates (one per table) and one over the cleaned rows.
    """
    raw = read_table(spark, data_dir, "purchases")
    cols = cleaning.PURCHASE_STRING_COLUMNS
    nums = cleaning.PURCHASE_NUMERIC_COLUMNS
    empty_after_trim = sum(F.count_if(cleaning.strip_ws(c) == "") for c in cols)
    nan_cells = sum(F.count_if(F.isnan(c)) for c in nums)
    raw_stats = raw.agg(F.count(F.lit(1)).alias("rows_in"), empty_after_trim.alias("empty_strings_replaced"),
                        nan_cells.alias("nan_values_replaced"))
    ip = F.col("ip_address")
    clean_stats = cleaned_purchases(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if(ip.isNull() | (ip < 0) | (ip > geo.IPV4_MAX)).alias("invalid_ip_rows"))
    ranges = read_table(spark, data_dir, "ip_ranges")
    lo, hi = F.col(geo.LOWER), F.col(geo.UPPER)
    valid = (lo.isNotNull() & hi.isNotNull() & ~F.isnan(lo) & ~F.isnan(hi) & (lo >= 0) & (lo <= hi) & (hi <= geo.IPV4_MAX))
    range_stats = ranges.agg(F.count(F.lit(1)).alias("ranges_in"), F.count_if(~F.coalesce(valid, F.lit(False))).alias("invalid_ranges"))
    kept_ranges = geo.clean_ip_ranges(ranges).agg(F.count(F.lit(1)).alias("ranges_kept"))
    one = raw_stats.crossJoin(clean_stats).crossJoin(range_stats).crossJoin(kept_ranges)
    one = one.select(
        "rows_in", "empty_strings_replaced", "nan_values_replaced",
        (F.col("rows_in") - F.col("rows_out")).alias("duplicates_removed"), "rows_out", "invalid_ip_rows",
        "ranges_in", "invalid_ranges",
        (F.col("ranges_in") - F.col("invalid_ranges") - F.col("ranges_kept")).alias("duplicate_ranges"))
    return one.select(F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("bigint").alias("value"))
                                         for c in one.columns])))


# --- IP geolocation -----------------------------------------------------------------

def ip_ranges_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated IP range table."""
    return clean_ranges(spark, data_dir)


def ip_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned purchases with a valid IPv4 number and its whole-number form."""
    return geo.normalize_ip(cleaned_purchases(spark, data_dir, ["ip_address"])).select("purchase_id", "ip_address", "ip_int")


def ip_country_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country of every cleaned purchase with a valid address."""
    return geolocated_purchases(spark, data_dir, ["ip_address"]).select("purchase_id", "ip_address", "country")


def ip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of geolocated purchases with a known country."""
    return geo.ip_coverage(geolocated_purchases(spark, data_dir, ["ip_address"]))


# --- fraud by country -----------------------------------------------------------------

def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.country_fraud_stats(geolocated_purchases(spark, data_dir, ["class"]))


def fraud_country_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which countries have the most fraud: purchases, frauds and fraud rate per country.

    Reads purchases and IP ranges with explicit schemas (a missing column fails before
    any job runs), and writes the report table, replacing an earlier one.
    """
    report = country_stats(spark, data_dir)
    written = write_and_read(spark, report, out_folder(spark, out_dir, "fraud_country_report"))
    return written.orderBy(F.desc("fraud_count"), F.asc("country"))


def top_countries_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_by_count(country_stats(spark, data_dir), 15)


def top_countries_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_by_rate(country_stats(spark, data_dir), 100, 15)


def country_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = geolocated_purchases(spark, data_dir, ["class"])
    return profiling.country_overview(rows, profiling.country_fraud_stats(rows), top_n=10, min_transactions=100)


def country_volume_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.country_volume_split(country_stats(spark, data_dir), 20)


# --- distributions ------------------------------------------------------------------

def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_distribution(cleaned_purchases(spark, data_dir, ["class"]))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_summary(cleaned_purchases(spark, data_dir, ["age"]), ["purchase_value", "age"])


def numeric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_histogram(cleaned_purchases(spark, data_dir, ["age"]), ["purchase_value", "age"], 50)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_stats(cleaned_purchases(spark, data_dir, ["class"]), "purchase_value")


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.density_by_class(cleaned_purchases(spark, data_dir, ["class"]), "purchase_value")


def category_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["source", "browser", "sex", "device_id"]
    return profiling.category_top_values(cleaned_purchases(spark, data_dir, cols), cols, 20)


def numeric_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_quantiles(enriched_purchases(spark, data_dir), ["purchase_value", "age", "time_since_signup"])


# --- time features and trends -------------------------------------------------------------

def time_since_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cleaned_purchases(spark, data_dir, ["signup_time"])
    return features.add_time_features(rows).select("purchase_id", "time_since_signup")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cleaned_purchases(spark, data_dir, ["signup_time"])
    return features.add_time_features(rows).select("purchase_id", "hour_of_day", "day_of_week")


def velocity_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    df = features.add_velocity(cleaned_purchases(spark, data_dir, []),
                               {"tx_count_user_id_1h": features.VELOCITY_WINDOWS["tx_count_user_id_1h"]})
    return df.select("purchase_id", "tx_count_user_id_1h")


def velocity_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    df = features.add_velocity(cleaned_purchases(spark, data_dir, []),
                               {"tx_count_user_id_24h": features.VELOCITY_WINDOWS["tx_count_user_id_24h"]})
    return df.select("purchase_id", "tx_count_user_id_24h")


def identity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = materialize(spark, cleaned_purchases(spark, data_dir, ["device_id", "ip_address"]))
    return features.add_identity_counts(rows).select(
        "purchase_id", *features.IDENTITY_COUNTS)


def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = materialize(spark, cleaned_purchases(spark, data_dir, ["signup_time", "device_id", "ip_address"]))
    return features.add_fraud_features(rows).select("purchase_id", *features.FEATURE_COLUMNS)


def fraud_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.fraud_over_time(cleaned_purchases(spark, data_dir, ["class"]))


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = valid_purchases(spark, data_dir, ["purchase_time", "class"])
    return profiling.fraud_by_hour(rows.withColumn("hour_of_day", F.hour("purchase_time")))


def fraud_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = valid_purchases(spark, data_dir, ["purchase_time", "class"])
    return profiling.fraud_by_weekday(rows.withColumn("day_of_week", F.weekday("purchase_time")))


def amount_and_country_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a user had spent, and how much fraud a country had seen, when each purchase was made."""
    return history.amount_and_country_risk(materialize(spark, geolocated_purchases(spark, data_dir)))


# --- card payments --------------------------------------------------------------------

def card_clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card payments with NaN as null; of payments equal in all but the id, the smallest id stays."""
    return cleaning.clean_payments(read_table(spark, data_dir, "card_payments"))


def card_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_distribution(read_table(spark, data_dir, "card_payments"))


def card_amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_stats(read_table(spark, data_dir, "card_payments"), "amount")


# --- file formats ---------------------------------------------------------------------

def _round_trip(spark: SparkSession, data_dir: str, fmt: str, out_dir: str | None) -> DataFrame:
    """Write purchases in ``fmt`` under the job folder and read them back with the declared schema."""
    from ..sources import schemas, tables

    folder = out_folder(spark, out_dir, f"purchases_{fmt}")
    path = tables.save(read_table(spark, data_dir, "purchases"), f"{folder}/purchases.{fmt}", fmt)
    return tables.load(spark, path, schemas.PURCHASES, fmt)


def scan_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purchases written as CSV with a header line and read back (empty text reads back as null)."""
    return _round_trip(spark, data_dir, "csv", out_dir)


def scan_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purchases written as JSON Lines and read back."""
    return _round_trip(spark, data_dir, "json", out_dir)


def scan_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purchases written as Parquet and read back."""
    return _round_trip(spark, data_dir, "parquet", out_dir)


def _sink(spark: SparkSession, data_dir: str, fmt: str, out_dir: str | None) -> DataFrame:
    from ..sources import schemas, tables

    folder = out_folder(spark, out_dir, f"purchases_{fmt}")
    rows = read_table(spark, data_dir, "purchases")
    path = tables.save(rows, f"{folder}/purchases.{fmt}", fmt)
    written = tables.load(spark, path, schemas.PURCHASES, fmt)
    return written.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(fmt).alias("format"), "rows_written")


def sink_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write purchases as CSV with a header line (replacing the folder); one row with the rows written."""
    return _sink(spark, data_dir, "csv", out_dir)


def sink_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write purchases as JSON Lines (replacing the folder); one row with the rows written."""
    return _sink(spark, data_dir, "json", out_dir)


def sink_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write purchases as Parquet (replacing the folder); one row with the rows written."""
    return _sink(spark, data_dir, "parquet", out_dir)


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_features(spark, data_dir).select("purchase_id", "hour_of_day")


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_features(spark, data_dir).select("purchase_id", "day_of_week")


def _one_count(spark, data_dir, name):
    key = features.IDENTITY_COUNTS[name]
    rows = cleaned_purchases(spark, data_dir, [key])
    return features.add_identity_counts(rows, {name: key}).select("purchase_id", name)


def device_id_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_count(spark, data_dir, "device_id_count")


def ip_address_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_count(spark, data_dir, "ip_address_count")


def user_total_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_count(spark, data_dir, "user_total_transactions")


def country_fraud_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, frauds and fraud rate per country (the report's rows, not written)."""
    return country_stats(spark, data_dir)
