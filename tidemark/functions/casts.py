"""Lenient numeric casts for dirty landing columns.

Landing data carries numbers as text with junk (``41_``, ``n/a``, ``_``). The
cleaning rules need casts that turn junk into NULL instead of failing, and an
integer cast that drops the fraction of a decimal text (``23.7`` gives 23),
whatever the session's ANSI setting is. Every function here accepts both text
and numeric input; the caller passes the column's current type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
_DECIMAL_PARTS_PATTERN = r"^([+-]?)([0-9]*)"


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _type_name(dtype: DataType | str) -> str:
    if isinstance(dtype, str):
        return dtype
    return dtype.simpleString()


def lenient_cast(col: Column | str, to: DataType | str, source: DataType | None = None) -> Column:
    """Cast to ``int`` or ``double``; junk gives NULL and an int cast truncates.

    ``source`` is the input column's type. Text goes through a validated path;
    numeric input uses an error-free cast (values out of range give NULL).
    """
    c = _as_col(col)
    target = _type_name(to)
    if source is not None and isinstance(source, NumericType):
        if target == "int" and isinstance(source, (DoubleType, FloatType)):
            return F.when(~F.isnan(c), c.try_cast(target))
        return c.try_cast(target)
    text = c if isinstance(source, StringType) else c.cast("string")
    if target != "int":
        # A type suffix as in "1.5d" is no part of a number.
        return F.when(~text.rlike(r"[0-9.][dDfF]\s*\z"), text.try_cast(target))
    trimmed = F.trim(text)
    sign = F.regexp_extract(trimmed, _DECIMAL_PARTS_PATTERN, 1)
    digits = F.regexp_extract(trimmed, _DECIMAL_PARTS_PATTERN, 2)
    whole = F.concat(sign, F.lit("0"), digits)
    return F.when(trimmed.rlike(DECIMAL_TEXT_PATTERN), whole.try_cast("int"))


def strip_and_cast(
    col: Column | str, to: DataType | str, source: DataType | None = None, junk: str = "_"
) -> Column:
    """Delete every occurrence of ``junk`` from the text form, then cast leniently."""
    c = _as_col(col)
    if source is not None and isinstance(source, NumericType):
        return lenient_cast(c, to, source)
    text = c if isinstance(source, StringType) else c.cast("string")
    return lenient_cast(F.replace(text, F.lit(junk), F.lit("")), to, StringType())
