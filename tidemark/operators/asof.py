"""Point-in-time (as-of) joins.

For each spine row (an entity and a lookup date), an as-of join takes the
latest snapshot of the same entity dated on or before the lookup date. The
same-day snapshot counts, there is no age limit, and the chosen row is taken
whole. Ties on the snapshot date go to the snapshot that comes first when its
other columns are sorted ascending, NULLs last.

Plan, designed so that no task ever holds all the rows of one entity and few
rows ever move whole:

1. The distinct (entity, date) keys of the spine and of every source, read
   without the other columns, are unioned and scanned once by a window partitioned
   by entity and ordered by date, which carries forward the latest snapshot date of
   each source. A partition holds one row per distinct date of an entity, which is
   bounded by the calendar however many rows the entity has. The chosen dates are
   written down, since every source needs them.
2. Only rows at a chosen (entity, date) are fetched: a semi-join drops the rest of
   the history before anything else is done to it, so a history moves at most once
   with all its columns, and not at all while the chosen dates are small enough for
   Spark to broadcast.
3. The rows left are reduced to one per (entity, date) with the tie-break order
   (partial aggregation before the shuffle, see :mod:`tidemark.operators.dedup`) and
   joined to the spine.

Compared with pairing every snapshot with every application of the entity and
ranking the pairs, the intermediate size is snapshots plus applications rather
than their product.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.dedup import dedup_by_key
from tidemark.sources.tables import written

_KIND_SNAPSHOT = 0
_KIND_SPINE = 1


def _as_list(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


@dataclass(frozen=True)
class AsofSource:
    """One snapshot table taking part in an as-of join.

    ``columns`` selects the snapshot columns to output (default: every column
    except the entity keys and ``time``); ``tiebreak`` orders snapshots tied on
    the date (default: every other column in table order). ``time_alias``, when
    set, also outputs the chosen snapshot date under that name. ``at``, when set,
    returns the rows of ``df`` at given (entity, ``time``) keys: a source that is
    cleaned on the way drops the other rows before it cleans them.
    """

    name: str
    df: DataFrame
    time: str = "snapshot_date"
    columns: Sequence[str] | None = None
    tiebreak: Sequence[str] | None = None
    time_alias: str | None = None
    at: Callable[[DataFrame], DataFrame] | None = None


def filter_not_after(df: DataFrame, time: str, cutoff: str) -> DataFrame:
    """Leakage guard: keep rows whose ``time`` is on or before ``cutoff``."""
    return df.where(F.col(time) <= F.col(cutoff))


def _dated(snapshots: DataFrame, by: Sequence[str], time: str) -> DataFrame:
    """Rows with an entity and a date."""
    return snapshots.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in [*by, time]]))


def one_snapshot_per_date(
    snapshots: DataFrame, by: Sequence[str], time: str, tiebreak: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a NULL key or date and keep one row per (entity, date)."""
    return dedup_by_key(_dated(snapshots, by, time), [*by, time], order_by=tiebreak)


def latest_snapshot_dates(
    spine_keys: DataFrame,
    sources: dict[str, DataFrame],
    by: str | Sequence[str],
    spine_time: str,
    source_time: dict[str, str] | str = "snapshot_date",
) -> DataFrame:
    """For each (entity, ``spine_time``) row, the latest snapshot date of every
    source on or before it (NULL when there is none), in one window pass.

    ``spine_keys`` should be distinct on (entity, ``spine_time``) and free of
    NULL keys; the result has its key columns plus one date column per source,
    named after the source.
    """
    by = _as_list(by)
    times = source_time if isinstance(source_time, dict) else {n: source_time for n in sources}
    names = list(sources)
    src_cols = [F.lit(None).cast("date").alias(f"_s_{n}") for n in names]
    parts = [
        spine_keys.select(
            *[F.col(b) for b in by],
            F.col(spine_time).alias("_t"),
            F.lit(_KIND_SPINE).alias("_kind"),
            *src_cols,
        )
    ]
    for n in names:
        t = times[n]
        parts.append(
            sources[n].select(
                *[F.col(b) for b in by],
                F.col(t).alias("_t"),
                F.lit(_KIND_SNAPSHOT).alias("_kind"),
                *[
                    (F.col(t) if m == n else F.lit(None).cast("date")).alias(f"_s_{m}")
                    for m in names
                ],
            )
        )
    events = reduce(DataFrame.unionByName, parts)
    running = (
        Window.partitionBy(*by)
        .orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return events.select(
        *by,
        F.col("_t").alias(spine_time),
        F.col("_kind"),
        *[F.max(f"_s_{n}").over(running).alias(n) for n in names],
    ).where(F.col("_kind") == _KIND_SPINE).drop("_kind")


def asof_join_many(
    spine: DataFrame,
    sources: Sequence[AsofSource],
    by: str | Sequence[str],
    spine_time: str,
    how: str = "inner",
    spine_unique: bool = False,
) -> DataFrame:
    """As-of join of a spine with several snapshot tables at once.

    ``how="inner"`` drops spine rows that lack a snapshot in any source;
    ``how="left"`` keeps them with NULLs. Spine rows with a NULL key or date never
    match. Set ``spine_unique`` when the spine is already distinct on
    (entity, ``spine_time``) to skip the key reduction.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    by = _as_list(by)
    valid = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in by + [spine_time]])
    spine_valid = spine.where(valid) if how == "inner" else spine

    keys = spine_valid.where(valid).select(*by, spine_time)
    if not spine_unique:
        keys = keys.distinct()
    dated = {s.name: _dated(s.df, by, s.time) for s in sources}
    dates = latest_snapshot_dates(
        keys, {s.name: dated[s.name].select(*by, s.time).distinct() for s in sources},
        by, spine_time, {s.name: s.time for s in sources},
    )
    if how == "inner":
        dates = dates.where(reduce(lambda a, b: a & b, [F.col(s.name).isNotNull() for s in sources]))

    result = dates = written(dates, "asof_dates")
    for s in sources:
        chosen = f"_chosen_{s.name}"
        wanted = dates.select(*by, F.col(s.name).alias(s.time)).distinct()
        rows = s.at(wanted) if s.at else dated[s.name].join(wanted, [*by, s.time], "left_semi")
        p = one_snapshot_per_date(rows, by, s.time, s.tiebreak)
        take = list(s.columns) if s.columns is not None else [
            c for c in p.columns if c not in by and c != s.time
        ]
        right = p.select(*by, F.col(s.time).alias(chosen), *take)
        result = result.withColumnRenamed(s.name, chosen).join(right, by + [chosen], how)
        if s.time_alias:
            result = result.withColumnRenamed(chosen, s.time_alias)
        else:
            result = result.drop(chosen)

    extra = [c for c in spine.columns if c not in by and c != spine_time]
    if spine_unique and not extra and how == "inner":
        return result
    base = spine.select(*by, spine_time, *extra)
    out = base.join(result, by + [spine_time], how)
    return out.select(*by, spine_time, *extra, *[c for c in result.columns if c not in by + [spine_time]])


def asof_join(
    spine: DataFrame,
    snapshots: DataFrame,
    by: str | Sequence[str],
    spine_time: str,
    snapshot_time: str = "snapshot_date",
    columns: Sequence[str] | None = None,
    tiebreak: Sequence[str] | None = None,
    how: str = "inner",
    time_alias: str | None = None,
    spine_unique: bool = False,
    at: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Backward, inclusive as-of join of ``spine`` with one snapshot table.

    Output: the spine's columns, then the chosen snapshot's ``columns`` (default:
    all but the entity keys and ``snapshot_time``). ``at`` is that of :class:`AsofSource`.
    """
    src = AsofSource("snap", snapshots, snapshot_time, columns, tiebreak, time_alias, at)
    return asof_join_many(spine, [src], by, spine_time, how=how, spine_unique=spine_unique)
