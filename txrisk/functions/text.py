"""String cleaning and parsing expressions.

Spark's ``trim`` only removes ASCII spaces, and a plain cast accepts text such as
``'1d'`` or ``'NaN'``; these helpers give the stricter rules the cleaning steps need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of any Unicode white space (tab and U+00A0 included).
_EDGE_WS = r"^(?U)\s+|(?U)\s+$"
# A plain decimal: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# 'yyyy-MM-dd HH:mm:ss', 'T' allowed for the space, optional fraction of seconds.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
# A whole number with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def empty_to_null(c) -> Column:
    """The empty string becomes null; every other value is kept."""
    return F.nullif(_col(c), F.lit(""))


def nan_to_null(c) -> Column:
    """NaN becomes null, so that comparisons and aggregates skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_decimal(c) -> Column:
    """Trimmed text parsed as a plain decimal double, else null (never NaN)."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_timestamp(c) -> Column:
    """Trimmed text parsed as a valid calendar time without time zone, else null."""
    s = strip_ws(c)
    return F.when(s.rlike(TIMESTAMP_PATTERN), s.try_cast("timestamp_ntz"))


def parse_long(c) -> Column:
    """Trimmed text parsed as a whole number, else null."""
    s = strip_ws(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))
