"""IP geolocation: validate the range table, normalise addresses, and look up countries.

The lookup is an as-of join: each address takes the range with the greatest lower
bound at or below it, and that range's country only when the address is also at or
below its upper bound. Spark plans a ``BETWEEN`` join as a nested loop, so the lookup
is rewritten as an equi-join on 2^16-address buckets: every range is clipped at the
next range's lower bound (making ranges disjoint) and exploded into the buckets it
touches, which adds at most 65,536 rows however many ranges there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import nan_to_null, strip_ws
from .sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small

IPV4_MAX = 4294967295.0
BUCKET_BITS = 16
_BUCKET = float(1 << BUCKET_BITS)
LOWER, UPPER, COUNTRY = "lower_bound_ip_address", "upper_bound_ip_address", "country"
UNKNOWN = "Unknown"


def clean_ip_ranges(ranges: DataFrame) -> DataFrame:
    """Validated ranges: numeric bounds with ``0 <= lower <= upper <= 2^32 - 1``.

    Rows with a null or NaN bound are dropped; country is stripped of white space and
    null, empty or ``'nan'`` become ``'Unknown'``; repeated ranges collapse to one.
    """
    lo, hi = nan_to_null(LOWER), nan_to_null(UPPER)
    country = strip_ws(COUNTRY)
    country = F.when(country.isNull() | country.isin("", "nan"), F.lit(UNKNOWN)).otherwise(country)
    valid = ranges.select(lo.alias(LOWER), hi.alias(UPPER), country.alias(COUNTRY)).where(
        F.col(LOWER).isNotNull() & F.col(UPPER).isNotNull()
        & (F.col(LOWER) >= 0) & (F.col(LOWER) <= F.col(UPPER)) & (F.col(UPPER) <= IPV4_MAX)
    )
    return valid.distinct()


def normalize_ip(df: DataFrame, ip_col: str = "ip_address", out_col: str = "ip_int") -> DataFrame:
    """Keep rows whose address is a number in ``[0, 2^32 - 1]`` and add it truncated to a whole number."""
    ip = F.col(ip_col)
    valid = ip.isNotNull() & ~F.isnan(ip) & (ip >= 0) & (ip <= IPV4_MAX)
    return df.where(valid).withColumn(out_col, ip.cast("bigint"))


def _lookup_table(clean_ranges: DataFrame) -> DataFrame:
    """Disjoint ranges exploded to (bucket, lower, upper, next_lower, country)."""
    # One range per lower bound: the greatest upper bound, then the smallest country.
    one = clean_ranges.groupBy(LOWER).agg(
        F.min_by(F.struct(UPPER, COUNTRY), F.struct((-F.col(UPPER)).alias("u"), F.col(COUNTRY))).alias("r")
    ).select(LOWER, "r.*")
    one = one.withColumn("_b", F.floor(F.col(LOWER) / _BUCKET))
    # Next lower bound: within the bucket by a window per bucket, else the first lower
    # bound of the next non-empty bucket (at most 65,536 bucket rows).
    in_bucket = Window.partitionBy("_b").orderBy(LOWER)
    firsts = one.groupBy("_b").agg(F.min(LOWER).alias("_first"))
    firsts = firsts.withColumn("_next_first", F.lead("_first").over(Window.orderBy("_b"))).select("_b", "_next_first")
    with_next = (one.withColumn("_lead", F.lead(LOWER).over(in_bucket))
                 .join(F.broadcast(firsts), "_b")
                 .withColumn("next_lower", F.coalesce("_lead", "_next_first")))
    end = F.least(F.col(UPPER), F.coalesce(F.col("next_lower"), F.col(UPPER)))
    return with_next.select(
        F.explode(F.sequence(F.col("_b"), F.floor(end / _BUCKET))).alias("_bucket"),
        F.col(LOWER).alias("_lo"), F.col(UPPER).alias("_hi"), "next_lower", F.col(COUNTRY).alias("_country"),
    )


def map_ip_to_country(df: DataFrame, clean_ranges: DataFrame, ip_col: str = "ip_address",
                      out_col: str = COUNTRY, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``out_col``: the country of the range holding ``ip_col``, else ``'Unknown'``.

    Exactly one output row per input row; an existing ``out_col`` is replaced. The
    bucketed range table is broadcast when its measured size is within
    ``max_broadcast_rows``, otherwise joined by a shuffle on the bucket.
    """
    lookup = broadcast_if_small(_lookup_table(clean_ranges), max_broadcast_rows)
    ip = F.col(ip_col)
    base = df.drop(out_col) if out_col in df.columns else df
    keyed = base.withColumn("_bucket", F.floor(ip / _BUCKET))
    cond = ((keyed["_bucket"] == lookup["_bucket"]) & (lookup["_lo"] <= ip) & (ip <= lookup["_hi"])
            & (lookup["next_lower"].isNull() | (ip < lookup["next_lower"])))
    joined = keyed.join(lookup, cond, "left")
    return joined.select(*[keyed[c] for c in base.columns],
                         F.coalesce(lookup["_country"], F.lit(UNKNOWN)).alias(out_col))


def ip_coverage(df: DataFrame, country_col: str = COUNTRY) -> DataFrame:
    """One row: rows, rows with a known country, and the known share in percent."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(country_col) != UNKNOWN).alias("known_rows"),
    ).withColumn("coverage_pct", F.try_divide(100.0 * F.col("known_rows"), F.col("total_rows")))
