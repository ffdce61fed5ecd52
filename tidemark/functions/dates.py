"""Date parsing for dirty snapshot texts.

Landing files spell dates in several ways. The rule used across the library:
``year-month-day`` with a 1- or 2-digit month and day, optionally followed by a
space or ``T`` and a time, gives that date; ``year-month`` gives the first day
of the month; everything else (slashes, the empty string, impossible dates
such as February 30th, NULL) gives NULL. Columns that are already dates or
timestamps are converted without text parsing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType, TimestampType

# Accepted shapes: yyyy-m[m], or yyyy-m[m]-d[d] optionally followed by " " or "T" and a time with or without a zone.
_TIME = r"[0-9]{1,2}(:[0-9]{1,2}){0,2}(\.[0-9]*)?( ?(Z|UTC|[+-][0-9]{1,2}(:?[0-9]{2})?))?"
DATE_TEXT_PATTERN = rf"^[0-9]{{4}}-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T]({_TIME})?)?)?\z"


# What the parts of a declared date format match; two-digit years lie in 2000 to 2099.
_PARTS = {"yyyy": "([0-9]{4})", "yy": "([0-9]{2})", "M": "([0-9]{1,2})", "MM": "([0-9]{2})", "d": "([0-9]{1,2})", "dd": "([0-9]{2})"}


def parse_date_as(text: Column, date_format: str) -> Column:
    """Read dates written in one declared format, such as ``M/d/yy``; all other texts give NULL."""
    parts = re.findall(r"y+|M+|d+|[^yMd]+", date_format)
    fields = [p for p in parts if p[0] in "yMd"]
    if sorted(p[0] for p in fields) != ["M", "d", "y"] or not set(fields) <= set(_PARTS):
        raise ValueError(f"a date format needs one year, month and day of {sorted(_PARTS)}: {date_format!r}")
    pattern = "^" + "".join(_PARTS.get(p) or re.escape(p) for p in parts) + r"\z"
    at = {p[0]: F.regexp_extract(text, pattern, i + 1) for i, p in enumerate(fields)}
    year = F.concat(F.lit("20"), at["y"]) if "yy" in fields else at["y"]
    return F.when(text.rlike(pattern), F.concat_ws("-", year, at["M"], at["d"]).try_cast("date"))


def parse_date(col: Column | str, dtype: DataType | None = None, date_format: str | None = None) -> Column:
    """Turn a date-like column into a ``date``; unparsable values become NULL.

    With a ``date_format``, texts are read by :func:`parse_date_as` instead.

    ``dtype`` is the column's current type when known; text is validated against
    :data:`DATE_TEXT_PATTERN` before an error-free cast, so the result never
    depends on the session's ANSI setting.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, DateType):
        return c
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.to_date(c)
    text = c if isinstance(dtype, StringType) else c.cast("string")
    if date_format:
        return parse_date_as(text, date_format)
    return F.when(text.rlike(DATE_TEXT_PATTERN), text.try_cast("date"))


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of a date column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")
