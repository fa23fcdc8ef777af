"""Reading and writing tables: Parquet, CSV and JSON Lines.

Readers always take an explicit schema. Writers overwrite the target folder and
never add an index column. The format is the caller's override or the path's
suffix; an unknown format is an error raised before any job starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import schemas

FORMATS = ("parquet", "csv", "json")
# CSV settings for exact round trips: header line, quoted fields keep their edge white space.
# Times keep their microseconds, and quoted text may hold line breaks.
_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
_CSV = _TIMES | {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
                 "multiLine": True}
# Quoted line breaks keep a CSV file from being split, so one task reads each file: files stay small.
CSV_ROWS_PER_FILE = 1_000_000
_SUFFIXES = {".parquet": "parquet", ".pq": "parquet", ".csv": "csv", ".json": "json", ".jsonl": "json"}


def resolve_format(path: str, fmt: str | None = None) -> str:
    """The storage format: ``fmt`` when given, else derived from the path's suffix."""
    if fmt is None:
        fmt = _SUFFIXES.get(os.path.splitext(path.rstrip("/"))[1].lower())
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r} for {path!r}; use one of {FORMATS}")
    return fmt


def require_columns(schema: T.StructType, required, what: str = "table") -> None:
    """Raise ``ValueError`` when any required column is missing from ``schema``."""
    have = set(schema.fieldNames())
    missing = [c for c in required if c not in have]
    if missing:
        raise ValueError(f"{what} is missing required columns: {missing}")


def load(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None,
         check_columns: bool = True) -> DataFrame:
    """Read a table with an explicit schema.

    For Parquet the file footers are checked first, so a missing column fails before
    any data is read instead of silently becoming nulls.
    """
    fmt = resolve_format(path, fmt)
    if fmt == "parquet":
        if check_columns:
            require_columns(spark.read.parquet(path).schema, schema.fieldNames(), path)
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (spark.read.schema(schema).options(**_CSV).option("mode", "FAILFAST").csv(path))
    return spark.read.schema(schema).options(**_TIMES).option("mode", "FAILFAST").json(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<data_dir>/<name>.parquet``) with its declared schema."""
    return load(spark, f"{data_dir.rstrip('/')}/{name}.parquet", schemas.BY_NAME[name], "parquet")


def save(df: DataFrame, path: str, fmt: str | None = None, csv_rows_per_file: int = CSV_ROWS_PER_FILE) -> str:
    """Write ``df`` to the folder ``path``, replacing what is there; returns the path.

    CSV gets a header line per file and at most ``csv_rows_per_file`` rows in each; JSON is JSON Lines (one record per line) so that it splits
    on read; no index column is added. Parent folders are created by the writer.
    """
    fmt = resolve_format(path, fmt)
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**_CSV).option("maxRecordsPerFile", csv_rows_per_file).csv(path)
    else:
        writer.options(**_TIMES).json(path)
    return path
