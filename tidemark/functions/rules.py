"""Column-level repair, feature and label expressions.

All functions return built-in Spark expressions, so they run inside whole-stage
code generation. NULL inputs pass through replacement rules unchanged unless a
function says otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fill_nulls(col: Column | str, value) -> Column:
    """Replace NULL by a constant; NaN is left alone (unlike ``DataFrame.fillna``)."""
    return F.coalesce(_as_col(col), F.lit(value))


def null_outside_range(col: Column | str, low, high) -> Column:
    """NULL when the value lies outside the inclusive range ``[low, high]``."""
    c = _as_col(col)
    return F.when(c.between(low, high), c)


def cap_upper(col: Column | str, limit) -> Column:
    """Values above ``limit`` become ``limit``; NULL stays NULL and NaN is capped."""
    c = _as_col(col)
    return F.when(c > limit, F.lit(limit)).otherwise(c)


def replace_above(col: Column | str, limit, value) -> Column:
    """Values above ``limit`` become ``value`` (an outlier swapped for a typical value)."""
    c = _as_col(col)
    return F.when(c > limit, F.lit(value)).otherwise(c)


def replace_sentinel(col: Column | str, sentinel: str, value: str = "Unknown") -> Column:
    """Map exactly one placeholder text to ``value``; other values, NULL included, pass."""
    c = _as_col(col)
    return F.when(c == sentinel, F.lit(value)).otherwise(c)


def replace_matching(col: Column | str, pattern: str, value: str = "Unknown") -> Column:
    """Map values matching a regular expression to ``value``; NULL stays NULL."""
    c = _as_col(col)
    return F.when(c.rlike(pattern), F.lit(value)).otherwise(c)


def pattern_flag(col: Column | str, pattern: str) -> Column:
    """1 if the value matches ``pattern``, else 0; NULL gives 0."""
    return F.when(_as_col(col).rlike(pattern), F.lit(1)).otherwise(F.lit(0))


def duration_to_months(col: Column | str) -> Column:
    """``N Years and M Months`` style text to ``12 * N + M``; both parts are required.

    The first ``<digits> Years`` and the first ``<digits> Months`` anywhere in the
    text are used. A missing part, a number out of the int range or an overflow
    gives NULL.
    """
    c = _as_col(col)
    years = F.regexp_extract(c, r"(\d+) Years", 1)
    months = F.regexp_extract(c, r"(\d+) Months", 1)
    y = F.when(years != "", years.try_cast("int"))
    m = F.when(months != "", months.try_cast("int"))
    return F.try_add(F.try_multiply(y, F.lit(12)), m)


def guarded_ratio(num: Column | str, den: Column | str, scale: float | int = 1) -> Column:
    """``num * scale / den`` when the denominator is above 0, else 0.0.

    A NULL, zero or negative denominator gives 0.0; a NULL numerator over a
    positive denominator gives NULL. The product is formed before the division.
    """
    n, d = _as_col(num), _as_col(den)
    value = (n * F.lit(scale) if scale != 1 else n) / d
    return F.when(d > 0, value.cast("double")).otherwise(F.lit(0.0))


def any_rule_flag(*predicates: Column) -> Column:
    """1 if any predicate is true, else 0; an unknown (NULL) predicate counts as false."""
    either = reduce(lambda a, b: a | b, predicates)
    return F.when(either, F.lit(1)).otherwise(F.lit(0))


def count_where(predicate: Column) -> Column:
    """Aggregate: number of rows in the group meeting ``predicate``, as a bigint."""
    return F.count_if(predicate)


LARGEST_EXACT = 1e20


def exact_sum(value: Column | str) -> Column:
    """Aggregate: the sum of doubles, the same to the last bit in whatever order the rows come.

    Values are added as decimals with ten digits after the point, so sums of money
    carry no rounding error. A group with a NaN, an infinity or a value from 1e20 on
    is added as doubles. NULLs are ignored; without a value the sum is NULL.
    """
    c = (F.col(value) if isinstance(value, str) else value).cast("double")
    fits = F.abs(c) < LARGEST_EXACT
    decimal = F.sum(F.when(fits, c).cast("decimal(30,10)")).cast("double")
    return F.when(F.count_if(~fits) > 0, F.sum(c)).otherwise(decimal)
