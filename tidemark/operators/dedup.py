"""Repeatable deduplication and top-1-per-key selection.

Both operators keep, per key, the row that comes first in an explicit total
order, so results do not depend on partitioning or arrival order. They are
written as one ``groupBy(...).agg(min(struct))``: Spark runs a partial
aggregation in every map task before the shuffle, so a key that holds a large
share of the rows (for example a block of exact repeats) is reduced to one row
per map task before it crosses the network, and never gathers in one task as a
window over the whole group would.

The order struct holds, for each ordering column, a NULL marker followed by the
value, which gives ascending order with NULLs last; descending columns are
negated (numbers, dates) or wrapped so that a later value sorts first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegralType, NumericType, TimestampNTZType, TimestampType

_ORDER = "_order"
_FAR_NTZ = "9999-12-31 00:00:00"


def _descending_value(df: DataFrame, name: str) -> Column:
    """An expression that sorts ascending in the opposite order of ``name``."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, DateType):
        return -F.unix_date(c)
    if isinstance(dtype, TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, TimestampNTZType):
        # Microseconds from the value to a fixed far instant: zone-free and strictly decreasing.
        return F.timestamp_diff("MICROSECOND", c, F.lit(_FAR_NTZ).cast("timestamp_ntz"))
    if isinstance(dtype, IntegralType):
        return F.bitwise_not(c)
    if isinstance(dtype, DecimalType):
        return -c
    if isinstance(dtype, NumericType):
        return -c.cast("double")
    raise TypeError(f"cannot order column {name!r} of type {dtype} descending")


def order_struct(
    df: DataFrame, ascending: Sequence[str], descending: Sequence[str] = ()
) -> Column:
    """Struct whose natural order is: ``descending`` columns latest first, then
    ``ascending`` columns in the given order, each with NULLs last.

    The struct also carries every column of ``df`` not used as a key, so that
    taking its minimum yields the whole chosen row.
    """
    fields: list[Column] = []
    for i, name in enumerate(descending):
        fields.append(F.col(name).isNull().alias(f"d{i}_null"))
        fields.append(_descending_value(df, name).alias(f"d{i}_key"))
    for i, name in enumerate(ascending):
        fields.append(F.col(name).isNull().alias(f"a{i}_null"))
        fields.append(F.col(name).alias(f"a{i}"))
    return F.struct(*fields)


def _first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    ascending: Sequence[str],
    descending: Sequence[str] = (),
) -> DataFrame:
    keys = list(keys)
    carried = [c for c in df.columns if c not in keys]
    missing = [c for c in carried if c not in ascending and c not in descending]
    ascending = list(ascending) + missing
    grouped = df.groupBy(*keys).agg(F.min(order_struct(df, ascending, descending)).alias(_ORDER))
    where = {name: f"a{i}" for i, name in enumerate(ascending)}
    desc_only = [c for c in descending if c not in where]
    if desc_only:
        raise ValueError(f"descending columns must also be listed as carried: {desc_only}")
    return grouped.select(
        *[F.col(c) if c in keys else F.col(f"{_ORDER}.{where[c]}").alias(c) for c in df.columns]
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    ascending: Sequence[str] = (),
    descending: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys`` value: the first when ``descending`` columns are sorted
    latest first, then ``ascending`` columns and the remaining columns in table
    order ascending, all with NULLs last. Output columns equal the input's."""
    asc = list(descending) + [c for c in ascending if c not in descending]
    return _first_per_key(df, keys, asc, descending)


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` value, NULL keys comparing equal.

    The survivor is the row that comes first when the other columns are sorted
    in table order (or in ``order_by`` order, then table order), ascending,
    NULLs last. Output columns and their order equal the input's.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = list(order_by or []) + [c for c in others if c not in (order_by or [])]
    return _first_per_key(df, keys, ordering)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreak: Sequence[str] | None = None,
    drop_null_time: bool = True,
) -> DataFrame:
    """Top-1 row per key by the latest ``time``.

    Ties on ``time`` go to the row that comes first when ``tiebreak`` (default:
    all other columns in table order) is sorted ascending, NULLs last. Rows with
    a NULL ``time`` are ignored unless ``drop_null_time`` is false, in which case
    they lose to every dated row.
    """
    if drop_null_time:
        df = df.where(F.col(time).isNotNull())
    others = [c for c in df.columns if c not in keys and c != time]
    ordering = list(tiebreak) if tiebreak is not None else others
    ordering = [time] + ordering + [c for c in others if c not in ordering]
    return _first_per_key(df, keys, ordering, descending=[time])


def repeat_rows(df: DataFrame, count: str, chunk: int = 100_000) -> DataFrame:
    """Emit each row ``count`` times (rows with a count of 0 or less disappear).

    Large counts are cut into chunks of at most ``chunk`` copies, and the chunks
    are spread over the cluster before they are expanded, so a row that stands
    for millions of identical rows never expands inside a single task or a
    single array.
    """
    n = F.col(count).cast("long")
    pieces = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long")))
    )
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk)
    spread = pieces.repartition(*[F.col(c) for c in df.columns if c != count], F.col("_chunk"))
    return spread.select(
        *[c for c in df.columns if c != count],
        F.explode(F.array_repeat(F.lit(0), size.cast("int"))).alias("_copy"),
    ).drop("_copy")
