"""Time expressions over TIMESTAMP_NTZ columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    minutes = (F.unix_date(F.to_date(c)).cast("long") * 24 + F.hour(c)) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds with microsecond fraction; null if either is null."""
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / 1e6


def weekday_monday0(c) -> Column:
    """Day of week with Monday = 0 through Sunday = 6."""
    c = F.col(c) if isinstance(c, str) else c
    return F.weekday(c)
