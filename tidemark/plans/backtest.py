"""Walk-forward test of the default model: each month's applications scored with the knowledge of the day before.

A label needs months of ledger rows to show. A model that is trained today on
labels of today looks better than it could have been at the time. So every month
gets its own scorecard, learnt on the labels that the ledger gave before the month
began. Features need no such care: they are as of the application date already.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import month_start
from tidemark.plans.features import feature_store_frame, ml_ready_of
from tidemark.plans.labels import SUMMARY_KEYS, create_loan_labels, default_flag
from tidemark.plans.model import KEYS, TARGET
from tidemark.plans.scorecard import MODEL, learn, score
from tidemark.plans.silver import clean_loans
from tidemark.sources import tables

# July 2023 to June 2024
MONTHS = tuple(dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(6, 18))


def labels_known_before(silver_loans: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """(month, Customer_ID, loan_start_date, default_flag): the label store of each month's past.

    For each of the consecutive ``months`` only ledger rows dated before it count, and only
    applications that started before it and whose opening row (installment 0) is among them.
    The ledger is summed up once for each loan and month; the sums of earlier months are then
    combined.
    """
    first, last = F.lit(months[0]), F.lit(months[-1])
    counts_from = F.greatest(F.add_months(month_start("snapshot_date"), 1), first)
    parts = silver_loans.where(F.col("snapshot_date").isNotNull() & (F.col("snapshot_date") < last)).groupBy(
        *SUMMARY_KEYS, counts_from.alias("counts_from")
    ).agg(
        F.max("overdue_amt").alias("worst"), F.count_if(F.col("overdue_amt") > 0).alias("late"),
        F.count_if(F.col("installment_num") == 0).alias("openings"),
    )
    months_after = F.explode(F.sequence("counts_from", last, F.expr("INTERVAL 1 MONTH")))
    known = parts.withColumn("month", months_after).where("loan_start_date < month").groupBy("month", *SUMMARY_KEYS).agg(
        F.max("worst").alias("worst"), F.sum("late").alias("late"), F.sum("openings").alias("openings")
    )
    opened = known.where("openings > 0").select("month", *KEYS).distinct()
    flags = known.select("month", *KEYS, default_flag(F.col("worst"), F.col("loan_amt"), F.col("late")).alias(TARGET))
    return flags.join(opened, ["month", *KEYS], "left_semi")


def default_model_backtest(spark: SparkSession, folder: str, out: str | None = None, months: Sequence[dt.date] = MONTHS) -> DataFrame:
    """Score the applications of each of the consecutive ``months`` with a scorecard of its own.

    Returns (month, Customer_ID, loan_start_date, default_flag, score), one row per row of the
    training table; the flag is today's, for comparison only. Without earlier applications to
    learn from, scores are NULL. The scorecards are saved under ``out``.
    """
    root = out or tables.run_folder(spark, "backtest")
    loans = tables.written(clean_loans(tables.raw_loans(spark, folder)), "backtest_loans")
    features = tables.written(feature_store_frame(spark, folder, loans=loans), "backtest_features")
    past = ml_ready_of(features, labels_known_before(loans, months).withColumnRenamed("month", MODEL))
    card, base = learn(tables.written(past, "backtest_training"), root)
    today = ml_ready_of(features, create_loan_labels(loans)).withColumn(MODEL, month_start("loan_start_date"))
    return score(today.where(F.col(MODEL).between(F.lit(months[0]), F.lit(months[-1]))), card, base).select(
        F.col(MODEL).alias("month"), *KEYS, F.col(TARGET).cast("int").alias(TARGET), "score"
    )
