"""Column functions: date parsing, lenient casts, repair rules, ratios and flags."""

from tidemark.functions.casts import lenient_cast, strip_and_cast
from tidemark.functions.dates import DATE_TEXT_PATTERN, month_start, parse_date
from tidemark.functions.rules import (
    any_rule_flag,
    cap_upper,
    count_where,
    duration_to_months,
    exact_sum,
    fill_nulls,
    guarded_ratio,
    null_outside_range,
    pattern_flag,
    replace_above,
    replace_matching,
    replace_sentinel,
)

__all__ = [
    "DATE_TEXT_PATTERN",
    "any_rule_flag",
    "cap_upper",
    "count_where",
    "duration_to_months",
    "exact_sum",
    "fill_nulls",
    "guarded_ratio",
    "lenient_cast",
    "month_start",
    "null_outside_range",
    "parse_date",
    "pattern_flag",
    "replace_above",
    "replace_matching",
    "replace_sentinel",
    "strip_and_cast",
]
