"""Queries without an exact SQL answer: checked against exact values or held-out accuracy."""

import math
from pyspark.sql import functions as F

from tidemark.functions.dates import month_start
from tidemark.plans import layers, reports
from tidemark.plans.features import RATIOS, feature_store_frame
from tidemark.plans.silver import clean_loans
from tidemark.sources import tables


def test_approx_customers_within_five_percent(spark, sf001):
    est = {r.month: r.customers_est for r in reports.approx_customers_per_month(spark, sf001).collect()}
    loans = clean_loans(tables.raw_loans(spark, sf001)).where(F.col("snapshot_date").isNotNull())
    exact = {r.month: r.n for r in loans.groupBy(month_start("snapshot_date").alias("month"))
             .agg(F.countDistinct("Customer_ID").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_feature_quantiles_rank_within_one_percent(spark, sf001):
    got = {(r.feature, r.p): r.value for r in reports.feature_quantiles(spark, sf001).collect()}
    store = feature_store_frame(spark, sf001)
    for feature in RATIOS:
        values = sorted(r[0] for r in store.select(feature).where(F.col(feature).isNotNull()).collect())
        n = len(values)
        for p in reports.RATIO_PERCENTILES:
            v = got[(feature, p)]
            assert v in values
            target = math.ceil(p * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_table_stats_counts(spark, sf001):
    stats = {(r.layer, r.table): r for r in layers.table_stats(spark, sf001).collect()}
    for name, raw in tables.RAW_TABLES.items():
        assert stats[("bronze", name)].rows == tables.raw_table(spark, sf001, raw).count()
    assert stats[("gold", "feature_store")].features == 47
    assert stats[("gold", "ml_ready_dataset")].rows >= stats[("gold", "feature_store")].rows
