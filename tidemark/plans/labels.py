"""Default labels of the loan book.

A loan defaults when its worst arrears exceed a tenth of its principal, or
when at least three of its ledger snapshots are overdue. The whole ledger
counts (no observation window). Groups are per (loan_id, Customer_ID,
loan_start_date, loan_amt), so a loan whose principal is restated, or
sometimes NULL, forms several groups; ``loan_id`` is not part of the label
store, so one (customer, start date) may carry several labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.rules import any_rule_flag, count_where, exact_sum
from tidemark.plans import sqltext
from tidemark.plans.silver import _write, clean_loans
from tidemark.sources import tables

SUMMARY_KEYS = ("loan_id", "Customer_ID", "loan_start_date", "loan_amt")
# Default rule: arrears above this share of the principal, or at least this many overdue rows.
AMOUNT_SHARE = 0.1
OVERDUE_ROWS = 3


def amount_test(max_overdue: Column, loan_amt: Column) -> Column:
    """Worst arrears strictly above a tenth of the principal (NULL principal: unknown)."""
    return max_overdue > loan_amt * F.lit(AMOUNT_SHARE)


def count_test(num_overdue: Column) -> Column:
    return num_overdue >= OVERDUE_ROWS


def default_flag(max_overdue: Column, loan_amt: Column, num_overdue: Column) -> Column:
    """1 if either default test holds, else 0."""
    return any_rule_flag(amount_test(max_overdue, loan_amt), count_test(num_overdue))


def summarize_loans(silver: DataFrame) -> DataFrame:
    """Per-loan overdue summary: worst and total arrears, last installment and
    the number of overdue rows (rows, not distinct installments)."""
    return silver.groupBy(*SUMMARY_KEYS).agg(
        F.max("overdue_amt").alias("max_overdue"),
        exact_sum("overdue_amt").alias("total_overdue"),
        F.max("installment_num").alias("max_installment"),
        count_where(F.col("overdue_amt") > 0).alias("num_overdue_payments"),
    )


def labels_from_summary(summary: DataFrame) -> DataFrame:
    """Label store rows from loan summaries."""
    return summary.select(
        "Customer_ID",
        "loan_start_date",
        default_flag(F.col("max_overdue"), F.col("loan_amt"), F.col("num_overdue_payments")).alias(
            "default_flag"
        ),
    )


def create_loan_labels(silver: DataFrame) -> DataFrame:
    """Label store of a cleaned ledger: Customer_ID, loan_start_date, default_flag."""
    return labels_from_summary(summarize_loans(silver))


def loan_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-loan overdue summary of the raw ledger in ``folder``."""
    return summarize_loans(clean_loans(tables.raw_loans(spark, folder)))


def label_store(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build and write the label store from the raw ledger in ``folder``."""
    labels = create_loan_labels(clean_loans(tables.raw_loans(spark, folder)))
    return _write(spark, labels, "gold", "label_store", out)


# SQL statement (DuckDB) of the loan summary and the label store over the raw ledger.
LOAN_SUMMARY_SQL = (
    f"WITH {sqltext.SILVER_LOANS_CTE}, {sqltext.LABEL_STORE_CTE} SELECT * FROM loan_summary"
)
LABEL_STORE_SQL = f"WITH {sqltext.SILVER_LOANS_CTE}, {sqltext.LABEL_STORE_CTE} SELECT * FROM label_store"
