"""Telling rows that may repeat from the many that surely don't, without moving any.

The hashes of all repeated keys are marked in a bitmap of fixed size, which every task
receives. A row whose bit is not set needs no shuffle. Where a bit is set by chance, an
exact join later costs one row more; results never depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICES = 1024  # of 32,768 bits each: 4 MB in all, however many keys repeat
_SLICE, _BITS = "__slice", "__bits"


def _slice_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLICES))


def _bit_of(key: Column) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(key), 10), F.lit(32768))


def repeat_candidates(rows: DataFrame, key: Column, repeated: DataFrame, repeated_key: Column) -> tuple[DataFrame, Column]:
    """``rows`` with helper columns, and the condition that ``key`` may be among ``repeated``.

    The condition holds for all keys of ``repeated`` and for few others. Drop the helper
    columns by selecting the ones needed.
    """
    bits = repeated.groupBy(_slice_of(repeated_key).alias(_SLICE)).agg(F.bitmap_construct_agg(_bit_of(repeated_key)).alias(_BITS))
    byte = F.conv(F.hex(F.substring(F.col(_BITS), (_bit_of(key) / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("getbit", byte, (_bit_of(key) % 8).cast("int")) == 1
    return rows.join(F.broadcast(bits), _slice_of(key) == F.col(_SLICE), "left"), F.coalesce(is_set, F.lit(False))
