"""Rule-set cleaning: one repeatable deduplication, then one projection.

A :class:`RuleSet` describes how a raw snapshot table becomes a clean one:
its key, the date columns to parse, per-column repair rules, appended columns
and dropped columns. :func:`apply_rule_set` turns it into a single
deduplication followed by a single ``select``, so Catalyst sees one projection
per table no matter how many rules there are. Rules receive the column's
current type, so the same rule set works whether a landing file typed a
column as text or as a number.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tidemark.functions.dates import parse_date
from tidemark.operators.dedup import dedup_by_key

ColumnRule = Callable[[Column, DataType], Column]


@dataclass(frozen=True)
class RuleSet:
    """Cleaning rules of one table.

    ``rules`` maps a column to a function of (column, current type). A column
    named in ``optional`` is skipped when absent; any other missing rule column
    is an error. ``appended`` columns are computed from the raw (deduplicated)
    columns and added at the end, in order; ``dropped`` columns are removed.
    ``prefix_fills`` zero-fills every column whose name starts with a prefix,
    keeping each column's type.
    """

    name: str
    keys: tuple[str, ...]
    dates: tuple[str, ...] = ()
    rules: Mapping[str, ColumnRule] = field(default_factory=dict)
    optional: frozenset[str] = frozenset()
    appended: Mapping[str, Callable[[DataFrame], Column]] = field(default_factory=dict)
    dropped: tuple[str, ...] = ()
    prefix_fills: Mapping[str, object] = field(default_factory=dict)


def fill_nulls_by_prefix(df: DataFrame, prefix: str, value) -> DataFrame:
    """Replace NULL by ``value`` in every column whose name starts with ``prefix``
    (case-sensitive), keeping each column's type."""
    fills = {
        f.name: F.coalesce(F.col(f.name), F.lit(value).cast(f.dataType))
        for f in df.schema.fields
        if f.name.startswith(prefix)
    }
    return df.withColumns(fills) if fills else df


def rule_expressions(df: DataFrame, rules: RuleSet, date_format: str | None = None) -> list[Column]:
    """The projection that applies ``rules`` to an already deduplicated frame; a
    ``date_format`` replaces the usual date rule."""
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in rules.rules if c not in types and c not in rules.optional]
    missing += [c for c in rules.dates if c not in types]
    if missing:
        raise ValueError(f"{rules.name}: missing columns {missing}")
    out: list[Column] = []
    for name in df.columns:
        if name in rules.dropped:
            continue
        c = F.col(name)
        if name in rules.dates:
            c = parse_date(c, types[name], date_format)
        elif name in rules.rules:
            c = rules.rules[name](c, types[name])
        else:
            for prefix, value in rules.prefix_fills.items():
                if name.startswith(prefix):
                    c = F.coalesce(c, F.lit(value).cast(types[name]))
                    break
        out.append(c.alias(name))
    for name, make in rules.appended.items():
        out.append(make(df).alias(name))
    return out


def apply_rule_set(df: DataFrame, rules: RuleSet, date_format: str | None = None) -> DataFrame:
    """Deduplicate on the rule set's key (survivor: first in table order of the
    other raw columns, ascending, NULLs last), then apply every rule in one
    projection."""
    deduped = dedup_by_key(df, rules.keys)
    return deduped.select(*rule_expressions(deduped, rules, date_format))


def apply_rule_set_by_date(df: DataFrame, rules: RuleSet, date: str, date_format: str | None = None) -> DataFrame:
    """:func:`apply_rule_set` with the rows in ranges of ``date``, a date that is part of the
    rule set's key; every partition is sorted by it.

    Rows move once, for both ends: the parsed date follows from the key, so rows with one
    key meet in one range. Days with many rows are spread by the rest of the key.
    """
    day = "_day"
    others = [k for k in rules.keys if k != date]
    ranged = df.withColumn(day, parse_date(F.col(date), df.schema[date].dataType, date_format)).repartitionByRange(day, *others)
    deduped = dedup_by_key(ranged, [*rules.keys, day]).drop(day)
    return deduped.select(*rule_expressions(deduped, rules, date_format)).sortWithinPartitions(date)


def clean_by_name(
    df: DataFrame, table: str, rule_sets: Mapping[str, RuleSet], date_format: str | None = None
) -> DataFrame:
    """Apply the rule set registered for ``table``; an unknown name returns ``df``."""
    rules = rule_sets.get(table)
    return df if rules is None else apply_rule_set(df, rules, date_format)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose ``column`` equals ``value``; NULL fails."""
    return df.where(F.col(column) == F.lit(value))
