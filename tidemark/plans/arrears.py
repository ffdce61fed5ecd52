"""Arrears jobs: the collections queue, reconciliation of the ledger, spells of arrears, and time to default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.asof import one_snapshot_per_date
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.running import totals_before
from tidemark.plans import reports, sqltext
from tidemark.plans.features import KEY
from tidemark.plans.silver import _write, clean_loans
from tidemark.sources import tables
from tidemark.streaming.jobs import first_alerts

# Differences up to half a cent are rounding.
TOLERANCE = 0.005
PROFILE = (
    "attr_date", "Age", "Occupation", "SSN_valid", "fin_date", "Annual_Income", "Outstanding_Debt", "Credit_Mix",
    "debt_to_income_ratio",
)


def worklist_of(silver_loans: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every loan whose latest snapshot is in arrears, ranked by arrears relative to principal.

    Loans without a usable principal come last; ties go to the larger arrears,
    then to the smaller loan_id. ``profiles`` has one row per customer; a loan
    whose customer has none keeps its place with NULLs.
    """
    owed, principal = F.col("overdue_amt"), F.col("loan_amt")
    queue = reports.latest_loan_status_of(silver_loans).where((owed > 0) & ~F.isnan(owed)).select(
        "loan_id", KEY, "snapshot_date", "loan_amt", "overdue_amt", "balance",
        F.when((principal > 0) & ~F.isnan(principal), owed / principal).alias("overdue_share"), F.lit(1).alias("n"),
    )
    ranked = totals_before(queue, ["n"], [F.col("overdue_share").desc_nulls_last(), owed.desc(), F.col("loan_id")])
    return ranked.join(profiles, KEY, "left").select(
        (F.col("n_before") + 1).alias("rank"), *[c for c in queue.columns if c != "n"], *PROFILE
    )


def collections_worklist(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build and write the collections queue with each borrower's latest profile."""
    loans = clean_loans(tables.raw_loans(spark, folder))
    return _write(spark, worklist_of(loans, reports.latest_customer_profile(spark, folder)), "collections", "worklist", out)


def unexplained_arrears(silver_loans: DataFrame) -> DataFrame:
    """Installments whose arrears are not the previous arrears plus the amount due less the payment.

    The latest snapshot of an installment counts; installments whose predecessor
    is missing from the ledger are skipped. Windows are per loan, whose rows are
    bounded by its term.
    """
    rows = latest_per_key(silver_loans.where("installment_num IS NOT NULL"), ["loan_id", "installment_num"], "snapshot_date")
    by_loan = Window.partitionBy("loan_id").orderBy("installment_num")
    difference = F.col("closing") - (F.col("opening") + F.col("due_amt") - F.col("paid_amt"))
    return (
        rows.withColumn("opening", F.lag("overdue_amt").over(by_loan))
        .withColumn("previous", F.lag("installment_num").over(by_loan))
        .where("previous = installment_num - 1").withColumnRenamed("overdue_amt", "closing")
        .select("loan_id", "installment_num", "snapshot_date", "opening", "due_amt", "paid_amt", "closing",
                difference.alias("difference"))
        .where(F.abs("difference") > TOLERANCE)
    )


def arrears_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger check: months whose arrears do not follow from the month before."""
    return unexplained_arrears(clean_loans(tables.raw_loans(spark, folder)))


# ---- SQL statements (DuckDB) over the raw tables --------------------------------------------

def episodes_of(silver_loans: DataFrame) -> DataFrame:
    """Every spell of arrears of every loan: (loan_id, start_date, last_date, snapshots, peak_overdue, cured_date).

    A spell is a longest run of overdue snapshots with no other snapshot of the loan
    between them; a missing month doesn't end it. ``cured_date`` is the loan's next
    snapshot, NULL while the spell is open. Of several rows of a loan and date the
    first counts, by the other columns in table order.
    """
    dated = one_snapshot_per_date(silver_loans, ["loan_id"], "snapshot_date").select("loan_id", "snapshot_date", "overdue_amt")
    overdue = F.coalesce((F.col("overdue_amt") > 0) & ~F.isnan("overdue_amt"), F.lit(False))
    by_date = Window.partitionBy("loan_id").orderBy("snapshot_date")
    runs = dated.select(
        "*", overdue.alias("overdue"), F.lead("snapshot_date").over(by_date).alias("next_date"),
        F.count_if(~overdue).over(by_date.rowsBetween(Window.unboundedPreceding, 0)).alias("sound_before"),
    )
    return runs.where("overdue").groupBy("loan_id", "sound_before").agg(
        F.min("snapshot_date").alias("start_date"), F.max("snapshot_date").alias("last_date"), F.count(F.lit(1)).alias("snapshots"),
        F.max("overdue_amt").alias("peak_overdue"), F.max_by("next_date", "snapshot_date").alias("cured_date"),
    ).drop("sound_before")


def arrears_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """When each loan fell into arrears, how long and how high, and when it was cured."""
    return episodes_of(clean_loans(tables.raw_loans(spark, folder)))


def survival_of(silver_loans: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of loans free of default: (month, at_risk, defaults, censored, survival).

    A loan counts from its start to the month of its first default alert or, without
    one, to its latest snapshot, after which nothing is known of it. Loans without
    a start or an end, or that end before they start, are left out. The running
    figures go over one row for each month that occurs.
    """
    spans = silver_loans.groupBy("loan_id").agg(F.min("loan_start_date").alias("start"), F.max("snapshot_date").alias("seen"))
    ended = spans.join(first_alerts(silver_loans), "loan_id").withColumn("end", F.coalesce("alert_date", "seen"))
    months = (F.year("end") - F.year("start")) * 12 + F.month("end") - F.month("start")
    counts = ended.select(months.alias("month"), F.col("alert_date").isNotNull().alias("default")).where("month >= 0").groupBy("month").agg(
        F.count_if("default").alias("defaults"), F.count_if(~F.col("default")).alias("censored")
    )
    later = Window.orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, 0)
    risk = counts.withColumn("at_risk", F.sum(F.col("defaults") + F.col("censored")).over(later))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return risk.select("month", "at_risk", "defaults", "censored", F.product(1 - F.col("defaults") / F.col("at_risk")).over(so_far).alias("survival"))


def time_to_default_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of loans still free of default by months since their start."""
    return survival_of(tables.checkpointed(clean_loans(tables.raw_loans(spark, folder))))


COLLECTIONS_WORKLIST_SQL = (
    f"WITH profiles AS ({reports.LATEST_CUSTOMER_PROFILE_SQL}), latest AS ({reports.LATEST_LOAN_STATUS_SQL}), "
    "q AS (SELECT *, CASE WHEN loan_amt > 0 AND NOT isnan(loan_amt) THEN overdue_amt / loan_amt END AS overdue_share "
    "FROM latest WHERE overdue_amt > 0 AND NOT isnan(overdue_amt)) "
    "SELECT row_number() OVER (ORDER BY overdue_share DESC NULLS LAST, overdue_amt DESC, loan_id) AS rank, "
    "q.loan_id, q.Customer_ID, q.snapshot_date, q.loan_amt, q.overdue_amt, q.balance, q.overdue_share, "
    + ", ".join(f"p.{c}" for c in PROFILE)
    + " FROM q LEFT JOIN profiles p ON q.Customer_ID = p.Customer_ID"
)

ARREARS_RECONCILIATION_SQL = (
    f"WITH {sqltext.SILVER_LOANS_CTE}, one AS (SELECT * FROM silver_loans WHERE snapshot_date IS NOT NULL "
    "AND installment_num IS NOT NULL QUALIFY row_number() OVER (PARTITION BY loan_id, installment_num "
    "ORDER BY snapshot_date DESC, Customer_ID, loan_start_date NULLS LAST, tenure NULLS LAST, loan_amt NULLS LAST, "
    "due_amt, paid_amt, overdue_amt, balance, load_ts) = 1) "
    "SELECT * FROM (SELECT b.loan_id, b.installment_num, b.snapshot_date, a.overdue_amt AS opening, b.due_amt, b.paid_amt, "
    "b.overdue_amt AS closing, b.overdue_amt - (a.overdue_amt + b.due_amt - b.paid_amt) AS difference "
    "FROM one a JOIN one b ON a.loan_id = b.loan_id AND a.installment_num = b.installment_num - 1) "
    "WHERE abs(difference) > 0.005"
)

_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in sqltext.LOAN_RAW if c not in ("loan_id", "snapshot_date"))
ARREARS_EPISODES_SQL = (
    f"WITH {sqltext.SILVER_LOANS_CTE}, one AS (SELECT * FROM silver_loans WHERE snapshot_date IS NOT NULL "
    f"QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY {_ORDER}) = 1), "
    "r AS (SELECT loan_id, snapshot_date, overdue_amt, coalesce(overdue_amt > 0 AND NOT isnan(overdue_amt), false) AS overdue, "
    "lead(snapshot_date) OVER w AS next_date, row_number() OVER w AS n FROM one WINDOW w AS (PARTITION BY loan_id ORDER BY snapshot_date)), "
    "o AS (SELECT *, n - row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS run FROM r WHERE overdue) "
    "SELECT loan_id, min(snapshot_date) AS start_date, max(snapshot_date) AS last_date, count(*) AS snapshots, "
    "max(overdue_amt) AS peak_overdue, arg_max_null(next_date, snapshot_date) AS cured_date FROM o GROUP BY loan_id, run"
)
TIME_TO_DEFAULT_CURVE_SQL = (
    f"WITH {sqltext.SILVER_LOANS_CTE}, p AS (SELECT loan_id, snapshot_date AS d, count_if(overdue_amt > 0) AS n, "
    "bool_or(coalesce(overdue_amt > loan_amt * CAST(0.1 AS DOUBLE), false)) AS amount "
    "FROM silver_loans WHERE snapshot_date IS NOT NULL GROUP BY 1, 2), "
    "s AS (SELECT loan_id, d, amount OR sum(n) OVER (PARTITION BY loan_id ORDER BY d) >= 3 AS hit FROM p), "
    "a AS (SELECT loan_id, min(d) AS alert FROM s WHERE hit GROUP BY 1), "
    "l AS (SELECT loan_id, min(loan_start_date) AS b, max(snapshot_date) AS seen FROM silver_loans GROUP BY 1), "
    "e AS (SELECT datediff('month', b, coalesce(alert, seen)) AS month, alert IS NOT NULL AS bad FROM l LEFT JOIN a USING (loan_id)), "
    "c AS (SELECT CAST(month AS INTEGER) AS month, count_if(bad) AS defaults, count_if(NOT bad) AS censored FROM e WHERE month >= 0 GROUP BY 1), "
    "k AS (SELECT *, sum(defaults + censored) OVER (ORDER BY month DESC) AS at_risk FROM c) "
    "SELECT month, at_risk, defaults, censored, product(1 - defaults / at_risk) OVER (ORDER BY month) AS survival FROM k"
)
