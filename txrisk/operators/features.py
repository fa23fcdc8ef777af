"""Behavioural features of purchases: time since signup, calendar, velocity, shared identities.

Velocity counts a user's purchases in a trailing window. Rows of one user and moment are
counted first, and only these counts meet in a window: a heavy user (one account can hold
a large share of all rows) brings no more of them to a task than nine days have moments.
The rows themselves are joined with the result, which adaptive execution splits by size.

Counts of rows sharing a device, IP or user are a grouped count joined back: the
count is combined map-side; small count tables are broadcast after a size estimate,
and on shuffle joins adaptive execution splits a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros, seconds_between, weekday_monday0

VELOCITY_WINDOWS = {"tx_count_user_id_1h": MICROS_PER_HOUR, "tx_count_user_id_24h": MICROS_PER_DAY}
STRETCH = 8
NO_MOMENT = 1 << 62  # microseconds before 1970 that no timestamp reaches
IDENTITY_COUNTS = {"device_id_count": "device_id", "ip_address_count": "ip_address", "user_total_transactions": "user_id"}


def add_time_features(df: DataFrame, signup_col: str = "signup_time", purchase_col: str = "purchase_time") -> DataFrame:
    """Add ``time_since_signup`` (seconds), ``hour_of_day`` (0-23) and ``day_of_week`` (Monday = 0)."""
    return df.select(
        "*",
        seconds_between(signup_col, purchase_col).alias("time_since_signup"),
        F.hour(purchase_col).alias("hour_of_day"),
        weekday_monday0(purchase_col).alias("day_of_week"),
    )


def add_velocity(df: DataFrame, windows: dict | None = None, user_col: str = "user_id",
                 time_col: str = "purchase_time", id_col: str = "purchase_id") -> DataFrame:
    """Add per-user purchase counts over trailing windows (name -> width in microseconds).

    A row at time t counts the user's rows in ``(t - width, t)`` plus the rows at
    exactly t whose ``id_col`` is not greater than its own. Rows without a user or
    time get 0 and are never counted. ``id_col`` must be unique.

    Counts per moment are partitioned by user and stretches of ``STRETCH`` times the longest
    window. Those of a stretch's last window are also copied into the next stretch, so that no
    window reaches beyond its partition.
    """
    windows = windows or VELOCITY_WINDOWS
    width = max(windows.values())
    valid = F.col(user_col).isNotNull() & F.col(time_col).isNotNull()
    nowhere = F.pmod(F.xxhash64(id_col), F.lit(4096)) - NO_MOMENT  # spreads the rows that count for nothing
    rows = df.withColumn("_at", F.when(valid, epoch_micros(time_col)).otherwise(nowhere))
    stretch, reached = (F.floor((F.col("_at") + ahead) / (STRETCH * width)) for ahead in (0, width))
    own = F.struct(stretch.alias("_part"), F.lit(False).alias("_copy"))
    copies = F.when(stretch == reached, F.array(own)).otherwise(F.array(own, F.struct(reached.alias("_part"), F.lit(True).alias("_copy"))))
    moments = rows.where(valid).groupBy(user_col, "_at").agg(F.count(id_col).alias("_n")).select("*", F.inline(copies))
    # Rows in (t - w, t] as the difference of two running counts: both frames start at the
    # partition's first row and only grow, so each is one incremental pass, whatever the
    # number of rows inside a window.
    order = Window.partitionBy(user_col, "_part").orderBy("_at")
    upto = {end: F.coalesce(F.sum("_n").over(order.rangeBetween(Window.unboundedPreceding, end)), F.lit(0))
            for end in (0, *[-w for w in windows.values()])}
    trailing = moments.select(user_col, "_at", "_n", "_copy", *[(upto[0] - upto[-w]).alias(name) for name, w in windows.items()])
    later_ties = F.col("_n") - F.row_number().over(Window.partitionBy(user_col, "_at").orderBy(id_col))
    return rows.join(trailing.where(~F.col("_copy")), [user_col, "_at"], "left").select(
        *df.columns, *[F.coalesce(F.col(name) - later_ties, F.lit(0)).cast("bigint").alias(name) for name in windows])


def add_identity_counts(df: DataFrame, counts: dict | None = None, max_broadcast_keys: int = 1_000_000) -> DataFrame:
    """Add, per name -> key column, the number of rows sharing the row's key (null key: null).

    Counts cover the whole input, rows without a purchase time included. The number of
    distinct keys is estimated first (one pass for all keys); a count table whose
    estimate, with a 20% margin, stays within ``max_broadcast_keys`` is broadcast, so the
    input is not shuffled for it. Larger ones are joined by a shuffle, where adaptive
    execution splits a hot key.
    """
    counts = counts or IDENTITY_COUNTS
    out = df
    for name, (per_key, small) in _counts_per_key(df, counts, max_broadcast_keys).items():
        out = out.join(F.broadcast(per_key) if small else per_key, on=counts[name], how="left")
    return out.select(*df.columns, *counts.keys())


def _counts_per_key(df: DataFrame, counts: dict, max_broadcast_keys: int) -> dict:
    """Per name: the number of rows of every key, and whether that table is small enough to broadcast."""
    est = df.agg(*[F.approx_count_distinct(key, 0.05).alias(name) for name, key in counts.items()]).first()
    return {name: (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name)),
                   est[name] * 1.2 <= max_broadcast_keys) for name, key in counts.items()}


def add_fraud_features(df: DataFrame) -> DataFrame:
    """All eight behavioural features, one output row per input row."""
    return add_identity_counts(add_velocity(add_time_features(df)))


def add_stored_fraud_features(df: DataFrame, row_col: str, max_broadcast_keys: int = 1_000_000) -> DataFrame:
    """The features of ``add_fraud_features`` for stored rows that ``row_col`` numbers uniquely.

    Counting moves only the columns that it needs, each under its row number. The whole rows
    are shuffled once, to meet all their counts, however many keys are counted. Rows that
    share nothing with another are not sent a count: theirs is known.
    """
    velocity = add_velocity(df.select(row_col, "purchase_id", "user_id", "purchase_time"))
    found = [velocity.where(F.greatest(*VELOCITY_WINDOWS) > 1).select(row_col, *VELOCITY_WINDOWS)]
    timed = F.col("user_id").isNotNull() & F.col("purchase_time").isNotNull()
    alone = {name: F.when(timed, 1).otherwise(0) for name in VELOCITY_WINDOWS}
    small = []
    for name, (per_key, is_small) in _counts_per_key(df, IDENTITY_COUNTS, max_broadcast_keys).items():
        key = IDENTITY_COUNTS[name]
        if is_small:
            small.append((F.broadcast(per_key), key))
        else:
            found.append(df.select(row_col, key).join(per_key.where(F.col(name) > 1), key).select(row_col, name))
            alone[name] = F.when(F.col(key).isNotNull(), 1)
    out = df.select("*", *[count.cast("bigint").alias(f"_alone_{name}") for name, count in alone.items()])
    for part in found:
        out = out.join(part, row_col, "left")
    for per_key, key in small:
        out = out.join(per_key, key, "left")
    counts = [F.coalesce(name, f"_alone_{name}").alias(name) if name in alone else F.col(name) for name in (*VELOCITY_WINDOWS, *IDENTITY_COUNTS)]
    times = [c for c in FEATURE_COLUMNS if c not in VELOCITY_WINDOWS and c not in IDENTITY_COUNTS]
    return add_time_features(out).select(*df.columns, *times, *counts)


FEATURE_COLUMNS = [
    "time_since_signup", "hour_of_day", "day_of_week", "tx_count_user_id_1h", "tx_count_user_id_24h",
    "device_id_count", "ip_address_count", "user_total_transactions",
]
