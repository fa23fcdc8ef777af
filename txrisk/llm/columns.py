"""Column helpers shared by the operators that use DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = "\\x20\\x09-\\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used inside a lambda would otherwise be evaluated again for every
    element the lambda visits.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space (null: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{WHITE_SPACE}]+"), "")


def has_word(text: Column) -> Column:
    return text.rlike(f"[^{WHITE_SPACE}]")
