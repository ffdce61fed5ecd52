"""The as-of join against its brute-force definition (pair, filter, rank)."""

import contextlib
import datetime as dt
import io
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import normalize
from tidemark.operators.asof import asof_join, filter_not_after, latest_snapshot_dates
from tidemark.operators.dedup import latest_per_key
from tidemark.plans import features
from tidemark.plans.features import applications_of
from tidemark.plans.silver import clean_financials, clean_loans
from tidemark.sources import tables


def join_on_entity(snapshots, spine, key):
    """Every snapshot paired with every spine row of the same entity (test sizes only)."""
    return snapshots.join(spine, [key], "inner")


def brute_force(spine, snaps, key, spine_time, snap_time, columns):
    """Every snapshot paired with every spine row of its entity, future ones
    dropped, the latest kept (ties: other columns ascending, NULLs last)."""
    others = [c for c in snaps.columns if c not in (key, snap_time)]
    pairs = filter_not_after(join_on_entity(snaps.where(F.col(snap_time).isNotNull()), spine, key),
                             snap_time, spine_time)
    order = [F.col(snap_time).desc()] + [F.col(c).asc_nulls_last() for c in others]
    w = Window.partitionBy(key, spine_time).orderBy(*order)
    ranked = pairs.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return ranked.select(key, spine_time, *columns)


def _random_case(spark, seed):
    rnd = random.Random(seed)
    day0 = dt.date(2023, 1, 1)
    snaps = []
    for _ in range(300):
        cust = rnd.choice(["A", "B", "C", "D", None])
        day = None if rnd.random() < 0.05 else day0 + dt.timedelta(days=rnd.randrange(0, 40))
        snaps.append((cust, day, rnd.choice([None, 1, 2, 3]), rnd.choice([None, "x", "y"])))
    spine = {(rnd.choice(["A", "B", "C", "E"]), day0 + dt.timedelta(days=rnd.randrange(-5, 45))) for _ in range(60)}
    snap_df = spark.createDataFrame(snaps, "k string, snapshot_date date, v int, w string")
    spine_df = spark.createDataFrame(sorted(spine), "k string, app_date date")
    return spine_df, snap_df


def test_asof_matches_brute_force_on_random_rows(spark):
    for seed in range(3):
        spine, snaps = _random_case(spark, seed)
        got = asof_join(spine, snaps, "k", "app_date", columns=["v", "w"], spine_unique=True)
        want = brute_force(spine, snaps, "k", "app_date", "snapshot_date", ["v", "w"])
        assert normalize(got.collect()) == normalize(want.collect())


def test_asof_with_repeated_spine_rows_keeps_every_row(spark):
    spine, snaps = _random_case(spark, 7)
    doubled = spine.unionAll(spine).withColumn("tag", F.lit(1))
    got = asof_join(doubled, snaps, "k", "app_date", columns=["v"])
    want = brute_force(spine, snaps, "k", "app_date", "snapshot_date", ["v"])
    assert got.count() == 2 * want.count()


def test_future_snapshots_change_nothing(spark):
    spine, snaps = _random_case(spark, 3)
    future = spine.select("k", F.date_add("app_date", 1000).alias("snapshot_date"),
                          F.lit(99).alias("v"), F.lit("z").alias("w"))
    before = asof_join(spine, snaps, "k", "app_date", columns=["v", "w"], spine_unique=True)
    after = asof_join(spine, snaps.unionByName(future), "k", "app_date", columns=["v", "w"], spine_unique=True)
    assert normalize(before.collect()) == normalize(after.collect())


def test_asof_on_real_tables(spark, sf001):
    loans = clean_loans(tables.raw_loans(spark, sf001))
    spine = applications_of(loans).where(F.col("application_date").isNotNull())
    fin = clean_financials(tables.raw_financials(spark, sf001))
    cols = ["Annual_Income", "Num_Credit_Card", "Credit_Mix"]
    got = asof_join(spine, fin, "Customer_ID", "application_date", columns=cols, spine_unique=True)
    want = brute_force(spine, fin, "Customer_ID", "application_date", "snapshot_date", cols)
    assert normalize(got.collect()) == normalize(want.collect())
    # The chosen dates of a left lookup agree with the inner join.
    dates = latest_snapshot_dates(spine, {"fin": fin.select("Customer_ID", "snapshot_date")},
                                  "Customer_ID", "application_date")
    assert dates.where(F.col("fin").isNotNull()).count() == got.count()


def test_latest_per_key_breaks_ties_by_other_columns(spark):
    df = spark.createDataFrame(
        [("a", dt.date(2023, 1, 2), 5), ("a", dt.date(2023, 1, 2), None), ("a", dt.date(2023, 1, 2), 3),
         ("a", dt.date(2023, 1, 1), 1), ("b", None, 1)],
        "k string, d date, v int",
    )
    got = {tuple(r) for r in latest_per_key(df, ["k"], "d").collect()}
    assert got == {("a", dt.date(2023, 1, 2), 3)}


def test_history_moves_whole_at_most_once(spark, sf001):
    """Without broadcasts, only the semi-join reads all rows of a history with all their columns."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            features.financial_features(spark, sf001).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = plan.getvalue().splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "Monthly_Balance" in line)
    # Going up from the only wide scan, the first shuffle leads to the semi-join.
    above = [line for line in lines[:scan][::-1] if "Exchange" in line or "LeftSemi" in line]
    assert "Exchange" in above[0] and "LeftSemi" in above[1]
    assert sum("FileScan" in line and "Monthly_Balance" in line for line in lines) == 1
