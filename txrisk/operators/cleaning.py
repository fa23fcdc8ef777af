"""Cleaning of raw purchase records.

The standard cleaning strips white space from string columns, turns empty strings
and NaN into nulls, then collapses rows that describe the same purchase. Nothing is
imputed here; missing values are filled later by the fitted preprocessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import empty_to_null, nan_to_null, parse_decimal, parse_timestamp, strip_ws
from ..sources.tables import require_columns

PURCHASE_STRING_COLUMNS = ["device_id", "source", "browser", "sex"]
PURCHASE_NUMERIC_COLUMNS = ["purchase_value", "age", "ip_address"]
PURCHASE_KEY = ["user_id", "purchase_time", "purchase_value"]


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _replace(df: DataFrame, exprs: dict) -> DataFrame:
    """One projection that replaces the named columns, keeping column order."""
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def strip_strings(df: DataFrame, columns=None, protected=()) -> DataFrame:
    """Strip leading and trailing white space from string columns that are not protected."""
    cols = [c for c in (columns or _string_columns(df)) if c not in set(protected)]
    return _replace(df, {c: strip_ws(c) for c in cols})


def empty_strings_to_null(df: DataFrame, columns=None) -> DataFrame:
    """The empty string becomes null in the given (default: all) string columns."""
    cols = columns or _string_columns(df)
    return _replace(df, {c: empty_to_null(c) for c in cols})


def coerce_datetime(df: DataFrame, columns) -> DataFrame:
    """Parse text columns as calendar times; unparseable values become null.

    Columns that are absent are skipped.
    """
    return _replace(df, {c: parse_timestamp(c) for c in columns if c in df.columns})


def coerce_numeric(df: DataFrame, columns) -> DataFrame:
    """Parse text columns as plain decimals; unparseable values and NaN become null.

    Columns that are absent are skipped.
    """
    return _replace(df, {c: parse_decimal(c) for c in columns if c in df.columns})


def nan_to_nulls(df: DataFrame, columns) -> DataFrame:
    """NaN becomes null in the given double columns."""
    return _replace(df, {c: nan_to_null(c) for c in columns if c in df.columns})


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row; nulls equal nulls and NaN equals NaN.

    A hash aggregate with map-side combine, so a hot group of copies is reduced in
    every task before the shuffle instead of landing whole in one task.
    """
    return df.distinct()


def keep_first_per_key(df: DataFrame, key, order_col: str) -> DataFrame:
    """Keep, for each key (nulls equal), the row with the smallest ``order_col``.

    Written as ``min_by`` over a struct of the other columns: a partial aggregate, so a key
    holding a large share of the rows is combined per task before it is shuffled. What the
    aggregate carries anyway is not copied into the struct, except for fractional numbers:
    as part of a key, -0.0 becomes 0.0. ``order_col`` must not be null.
    """
    carried = [c for c, kind in df.dtypes if c in (*key, order_col) and kind not in ("double", "float")]
    others = [c for c in df.columns if c not in carried]
    kept = df.groupBy(*key).agg(F.min(order_col).alias(order_col), F.min_by(F.struct(*others), F.col(order_col)).alias("_row"))
    return kept.select(*[F.col(c if c in carried else f"_row.{c}").alias(c) for c in df.columns])


def clean_transactions(df: DataFrame, string_columns=PURCHASE_STRING_COLUMNS,
                       numeric_columns=PURCHASE_NUMERIC_COLUMNS, key=PURCHASE_KEY,
                       order_col: str = "purchase_id", keep=None) -> DataFrame:
    """The standard cleaning of purchases.

    Strip white space from ``string_columns``, turn empty strings into nulls, NaN in
    ``numeric_columns`` into nulls, then keep one row per ``key`` (nulls counting as
    equal): the one with the smallest ``order_col``. With ``keep``, only those columns
    (plus the key and ``order_col``) are carried, so the scan reads no other column.
    """
    require_columns(df.schema, [*string_columns, *numeric_columns, *key, order_col], "purchases")
    if keep is not None:
        wanted = set([order_col, *key, *keep])
        df = df.select(*[c for c in df.columns if c in wanted])
    exprs = {c: empty_to_null(strip_ws(c)) for c in string_columns if c in df.columns}
    exprs.update({c: nan_to_null(c) for c in numeric_columns if c in df.columns})
    return keep_first_per_key(_replace(df, exprs), key, order_col)


def convert_dtype(df: DataFrame, columns, dtype: str = "bigint", errors: str = "coerce",
                  fillna=None, dropna: bool = False) -> DataFrame:
    """Convert columns to a numeric type: parse, fill, optionally drop, then cast.

    ``errors='coerce'`` turns unparseable text (and NaN) into missing values before
    ``fillna`` is applied; ``errors='raise'`` fails on the first unparseable value.
    Integer targets truncate toward zero; values outside the target's range count as
    unparseable. A column that is absent is an error before any row is read.
    """
    if errors not in ("coerce", "raise"):
        raise ValueError(f"errors must be 'coerce' or 'raise', not {errors!r}")
    require_columns(df.schema, columns, "table")
    integral = dtype in ("bigint", "long", "int", "integer", "smallint", "tinyint")
    exprs = {}
    for c in columns:
        field = df.schema[c].dataType
        num = parse_decimal(c) if isinstance(field, T.StringType) else nan_to_null(F.col(c).cast("double"))
        if integral:
            num = F.when(F.abs(num) < 9.2e18, num)
        if errors == "raise":
            num = F.when(F.col(c).isNull() | num.isNotNull(), num).otherwise(
                F.raise_error(F.concat(F.lit(f"unparseable value in {c}: "), F.col(c).cast("string"))))
        if fillna is not None:
            num = F.coalesce(num, F.lit(float(fillna)))
        exprs[c] = num
    out = _replace(df, exprs)
    if dropna:
        out = out.dropna(subset=list(columns))
    return _replace(out, {c: F.col(c).cast(dtype) for c in columns})


def clean_payments(payments: DataFrame, key: str = "payment_id") -> DataFrame:
    """Payments with NaN as null, each once: of rows equal in all columns but ``key`` the smallest ``key`` stays.

    Nulls are equal to each other, and -0.0 to 0.0. Nothing is imputed.
    """
    doubles = [f.name for f in payments.schema.fields if isinstance(f.dataType, T.DoubleType)]
    rows = _replace(payments, {c: nan_to_null(c) for c in doubles})
    return keep_first_per_key(rows, [c for c in rows.columns if c != key], key)
