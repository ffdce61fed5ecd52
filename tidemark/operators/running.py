"""Running totals and latest values over a sorted table without bringing it into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import written

_PART = "_part"


def totals_before(
    df: DataFrame, sums: Sequence[str], order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Append ``<name>_before`` for every column in ``sums``: its total over the
    earlier rows of the same ``by`` group, 0 for the first.

    ``order`` must tell the rows of a group apart, and ``by`` holds no NULLs. The
    table is spread by range, so each task adds up its own stretch; only one row
    per stretch and group is needed to tell what came before it.
    """
    spread = written(df.repartitionByRange(*by, *order).withColumn(_PART, F.spark_partition_id()), "running")
    stretch = [*by, _PART]
    inside = Window.partitionBy(*stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = spread.groupBy(*stretch).agg(*[F.sum(c).alias(f"_sum_{c}") for c in sums]).select(
        *stretch, *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_offset_{c}") for c in sums]
    )
    placed = spread.select("*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_inside_{c}") for c in sums])
    return placed.join(offsets, stretch).select(
        *df.columns, *[(F.col(f"_offset_{c}") + F.col(f"_inside_{c}")).alias(f"{c}_before") for c in sums]
    )


def latest_before(df: DataFrame, value: str, order: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Append ``<value>_before``: the latest ``value`` that is not NULL in the earlier
    rows of the same ``by`` group, NULL if there is none.

    The table is spread as in :func:`totals_before`. Only groups that lie in several
    stretches hand a value on, fewer than there are stretches, so that join is a broadcast.
    """
    spread = written(df.repartitionByRange(*by, *order).withColumn(_PART, F.spark_partition_id()), "running")
    stretch = [*by, _PART]
    inside = Window.partitionBy(*stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    ends = spread.groupBy(*stretch).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_end"))
    carried = ends.select(*stretch, F.last("_end", ignorenulls=True).over(earlier).alias("_carried")).where("_carried IS NOT NULL")
    placed = spread.withColumn("_inside", F.last(value, ignorenulls=True).over(inside))
    return placed.join(F.broadcast(carried), stretch, "left").select(
        *df.columns, F.coalesce("_inside", "_carried").alias(f"{value}_before")
    )
