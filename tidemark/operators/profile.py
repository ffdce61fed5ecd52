"""Table profiling operators: duplicates, null/range profiles, value counts, quantiles.

Every operator is one or two aggregations with partial (map-side)
aggregation, so hot keys or repeated rows are combined before the shuffle; the
per-column results are produced by one aggregation pass and then unpivoted
from a single row, never by one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unpivot_row(agg_row: DataFrame, entries: Sequence[tuple[str, dict[str, Column]]], name: str) -> DataFrame:
    """Turn a one-row aggregate into one row per entry.

    ``entries`` holds (label, {field: expression over the aggregate row}); the
    output has column ``name`` with the label, then the fields.
    """
    structs = [
        F.struct(F.lit(label).alias(name), *[expr.alias(field) for field, expr in fields.items()])
        for label, fields in entries
    ]
    return agg_row.select(F.inline(F.array(*structs)))


def duplicate_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, distinct_keys, repeated_keys, exact_repeats, conflicting_keys.

    Keys compare as exact values with NULL equal to NULL; whole rows compare
    with NULL equal to NULL and NaN equal to NaN. Whole-row repeats are counted
    first (a block of identical rows becomes one row with a count), then keys.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*keys).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_versions")), F.lit(0)).cast("bigint").alias("exact_repeats"),
        F.count_if(F.col("_versions") > 1).alias("conflicting_keys"),
    )


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: non_null, nulls, and min, max and mean of non-NULL values as doubles."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"nn{i}"),
            F.count_if(F.col(c).isNull()).alias(f"nu{i}"),
            F.min(c).cast("double").alias(f"mi{i}"),
            F.max(c).cast("double").alias(f"ma{i}"),
            F.avg(c).cast("double").alias(f"me{i}"),
        ]
    row = df.agg(*aggs)
    entries = [
        (c, {"non_null": F.col(f"nn{i}"), "nulls": F.col(f"nu{i}"), "min_value": F.col(f"mi{i}"),
             "max_value": F.col(f"ma{i}"), "mean_value": F.col(f"me{i}")})
        for i, c in enumerate(columns)
    ]
    return unpivot_row(row, entries, "column")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, rows) for every exact value of each column; NULL is one value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(pairs)).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """(feature, p, value): approximate percentiles of each column, NULLs ignored.

    ``value`` is one of the column's values whose rank is within ``1/accuracy``
    of the exact rank (Greenwald-Khanna sketch, merged across partitions). A
    column without non-NULL values gives NULL.
    """
    ps = [float(p) for p in probabilities]
    row = df.agg(*[F.percentile_approx(c, ps, accuracy).alias(f"q{i}") for i, c in enumerate(columns)])
    entries = []
    for i, c in enumerate(columns):
        for j, p in enumerate(ps):
            entries.append((c, {"p": F.lit(p), "value": F.element_at(F.col(f"q{i}"), j + 1).cast("double")}))
    return unpivot_row(row, entries, "feature")


def parse_audit(df: DataFrame, column: str, parsed: Column) -> DataFrame:
    """One row: rows, null_values (raw NULL), bad_values (non-NULL that parses to
    NULL), min_date and max_date of the parsed values."""
    raw = F.col(column)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(raw.isNull()).alias("null_values"),
        F.count_if(raw.isNotNull() & parsed.isNull()).alias("bad_values"),
        F.min(parsed).alias("min_date"),
        F.max(parsed).alias("max_date"),
    )


def stability_index(
    df: DataFrame,
    columns: Sequence[str],
    period: Column,
    reference: Column,
    bins: int = 10,
    floor: float = 1e-4,
    accuracy: int = 10000,
) -> DataFrame:
    """Population stability index of each column per period against a reference.

    Bin edges are the approximate ``1/bins`` quantiles of the reference rows
    (one aggregation; the edges, at most ``len(columns) * (bins - 1)`` numbers,
    are the only values brought to the driver). NULL is a bin of its own. For
    every (period, column): ``sum((p - q) * ln(p / q))`` over the bins, where p
    and q are the period's and the reference's shares and empty shares count
    as ``floor``. Only bins that occur are joined; the bins a period lacks add
    a per-column constant, so no period x bin grid is built.

    Output: period, feature, rows, psi.
    """
    probs = [i / bins for i in range(1, bins)]
    ref = df.where(reference)
    edges_row = ref.agg(
        *[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"e{i}") for i, c in enumerate(columns)]
    ).first()
    entries = []
    for i, c in enumerate(columns):
        edges = sorted(set(edges_row[f"e{i}"] or []))
        value = F.col(c).cast("double")
        index = sum((F.when(value > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
        entries.append(F.struct(F.lit(c).alias("feature"), F.when(value.isNull(), -1).otherwise(index).alias("bin")))
    long = df.select(period.alias("period"), reference.alias("_ref"), F.inline(F.array(*entries)))
    counts = long.groupBy("period", "_ref", "feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    ref_counts = counts.where("_ref").groupBy("feature", "bin").agg(F.sum("n").alias("n"))
    ref_shares = ref_counts.withColumn(
        "q", F.col("n") / F.sum("n").over(Window.partitionBy("feature"))
    ).select("feature", "bin", "q")
    lacking = ref_shares.groupBy("feature").agg(
        F.sum((F.lit(floor) - F.col("q")) * F.log(F.lit(floor) / F.col("q"))).alias("_all_missing")
    )
    per = counts.groupBy("period", "feature", "bin").agg(F.sum("n").alias("n"))
    per = per.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy("period", "feature")))
    joined = per.join(ref_shares, ["feature", "bin"], "left").select(
        "*", F.col("q").isNotNull().alias("_in_ref"), F.coalesce("q", F.lit(floor)).alias("_q")
    )
    term = (F.col("p") - F.col("_q")) * F.log(F.col("p") / F.col("_q"))
    absent = F.when(F.col("_in_ref"), (F.lit(floor) - F.col("_q")) * F.log(F.lit(floor) / F.col("_q")))
    psi = joined.groupBy("period", "feature").agg(
        F.sum("n").alias("rows"), F.sum(term).alias("_observed"), F.sum(F.coalesce(absent, F.lit(0.0))).alias("_seen")
    )
    return psi.join(lacking, "feature", "left").select(
        "period", "feature", "rows",
        (F.col("_observed") + F.coalesce(F.col("_all_missing"), F.lit(0.0)) - F.col("_seen")).alias("psi"),
    )
