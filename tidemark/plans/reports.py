"""Portfolio and model-monitoring reports over the cleaned ledger and the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import month_start
from tidemark.functions.rules import exact_sum, guarded_ratio
from tidemark.operators.asof import asof_join
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.profile import approx_quantiles, numeric_profile, stability_index
from tidemark.plans.features import KEY, RATIOS, feature_store_frame, training_frame
from tidemark.plans.labels import (
    amount_test,
    count_test,
    create_loan_labels,
    default_flag,
    labels_from_summary,
    summarize_loans,
)
from tidemark.plans import sqltext
from tidemark.plans.silver import clean_attributes, clean_financials, clean_loans
from tidemark.sources import tables

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Percentiles reported for the affordability ratios, and the sketch accuracy.
RATIO_PERCENTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
QUANTILE_ACCURACY = 10000
TOP_CUSTOMERS = 20


def _loans(spark: SparkSession, folder: str) -> DataFrame:
    return clean_loans(tables.raw_loans(spark, folder))


def _dated_loans(spark: SparkSession, folder: str) -> DataFrame:
    return _loans(spark, folder).where(F.col("snapshot_date").isNotNull())


def _rate(df: DataFrame, group: str) -> DataFrame:
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("default_flag") == 1).alias("defaults"),
    ).withColumn("default_rate", F.col("defaults") / F.col("rows"))


def approx_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct borrowers per snapshot month (HyperLogLog++, 1% RSD)."""
    return _dated_loans(spark, folder).groupBy(month_start("snapshot_date").alias("month")).agg(
        F.approx_count_distinct(KEY, DISTINCT_RSD).cast("double").alias("customers_est")
    )


def portfolio_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot month: active loans, customers, balance, arrears and loans in arrears."""
    return _dated_loans(spark, folder).groupBy(month_start("snapshot_date").alias("month")).agg(
        F.countDistinct("loan_id").alias("loans"),
        F.countDistinct(KEY).alias("customers"),
        exact_sum("balance").alias("balance_total"),
        exact_sum("overdue_amt").alias("overdue_total"),
        F.countDistinct(F.when(F.col("overdue_amt") > 0, F.col("loan_id"))).alias("overdue_loans"),
    )


def vintage_overdue_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of loans in arrears by start-month cohort and installment number."""
    rows = _loans(spark, folder).where(
        F.col("loan_start_date").isNotNull() & F.col("installment_num").isNotNull()
    )
    return rows.groupBy(month_start("loan_start_date").alias("cohort"), "installment_num").agg(
        F.countDistinct("loan_id").alias("loans"),
        F.countDistinct(F.when(F.col("overdue_amt") > 0, F.col("loan_id"))).alias("overdue_loans"),
    ).withColumn("overdue_share", F.col("overdue_loans") / F.col("loans"))


def default_rate_by_start_month(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate of label-store rows by loan start month."""
    labels = create_loan_labels(_loans(spark, folder)).where(F.col("loan_start_date").isNotNull())
    return _rate(labels.withColumn("month", month_start("loan_start_date")), "month")


def _training(spark: SparkSession, folder: str) -> DataFrame:
    return training_frame(spark, folder)


def default_rate_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate of the training table by occupation at application time."""
    return _rate(_training(spark, folder), "Occupation")


def default_rate_by_credit_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate of the training table by credit mix at application time."""
    return _rate(_training(spark, folder), "Credit_Mix")


def default_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Loan summary groups by which default test they pass: both, amount, count or none."""
    summary = summarize_loans(_loans(spark, folder))
    amount = F.coalesce(amount_test(F.col("max_overdue"), F.col("loan_amt")), F.lit(False))
    count = count_test(F.col("num_overdue_payments"))
    reason = (
        F.when(amount & count, "both").when(amount, "amount").when(count, "count").otherwise("none")
    )
    return summary.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("groups"), F.countDistinct(KEY).alias("customers")
    )


def latest_loan_status_of(silver_loans: DataFrame) -> DataFrame:
    """Most recent dated snapshot of every loan (ties: other columns ascending, NULLs last)."""
    return latest_per_key(silver_loans, ["loan_id"], "snapshot_date")


def latest_loan_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every loan: its latest cleaned ledger snapshot."""
    return latest_loan_status_of(_loans(spark, folder))


def customer_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: loans, label groups, defaulted groups, worst arrears and the
    outstanding balance of its loans' latest snapshots."""
    loans = tables.checkpointed(_loans(spark, folder))
    summary = summarize_loans(loans)
    flagged = summary.withColumn(
        "default_flag", default_flag(F.col("max_overdue"), F.col("loan_amt"), F.col("num_overdue_payments"))
    )
    per_customer = flagged.groupBy(KEY).agg(
        F.countDistinct("loan_id").alias("loans"),
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("default_flag") == 1).alias("defaulted_groups"),
        F.max("max_overdue").alias("max_overdue"),
    )
    latest = latest_loan_status_of(loans).select("loan_id", "balance")
    owned = summary.select(KEY, "loan_id").distinct()
    balance = owned.join(latest, "loan_id", "inner").groupBy(KEY).agg(
        exact_sum("balance").alias("outstanding_balance")
    )
    return per_customer.join(balance, KEY, "left")


def top_customers_by_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty customer IDs with the most raw ledger rows, and their share of all rows."""
    raw = tables.raw_loans(spark, folder)
    total = raw.agg(F.count(F.lit(1))).scalar()
    counts = raw.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col(KEY).asc()).limit(TOP_CUSTOMERS)
    # The window has no partition key, but it only sees the twenty rows left by the limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col(KEY).asc())))
    return ranked.select(F.col("rank").cast("int"), KEY, "rows", (F.col("rows") / total).alias("share"))


def latest_customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Current profile of every customer from its latest attribute and financial snapshots."""
    attr = latest_per_key(clean_attributes(tables.raw_attributes(spark, folder)), [KEY], "snapshot_date")
    fin = latest_per_key(clean_financials(tables.raw_financials(spark, folder)), [KEY], "snapshot_date")
    a = attr.select(KEY, F.col("snapshot_date").alias("attr_date"), "Age", "Occupation", "SSN_valid")
    num, scale, den = RATIOS["debt_to_income_ratio"]
    f = fin.select(
        KEY,
        F.col("snapshot_date").alias("fin_date"),
        "Annual_Income",
        "Outstanding_Debt",
        "Credit_Mix",
        guarded_ratio(num, den, scale).alias("debt_to_income_ratio"),
    )
    return a.join(f, KEY, "full_outer").select(
        KEY, "attr_date", "Age", "Occupation", "SSN_valid",
        "fin_date", "Annual_Income", "Outstanding_Debt", "Credit_Mix", "debt_to_income_ratio",
    )


def ledger_asof_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated ledger snapshot with the borrower's financials known on that date.

    Ledger rows are reduced to distinct (customer, date) keys before the as-of
    step, so a borrower with a huge ledger does not load one task. The cleaned
    ledger feeds both the key reduction and the final join, so it is
    materialized once instead of being deduplicated twice.
    """
    ledger = tables.checkpointed(
        _dated_loans(spark, folder).select("loan_id", "snapshot_date", KEY, "overdue_amt")
    )
    fin = clean_financials(tables.raw_financials(spark, folder))
    num, scale, den = RATIOS["debt_to_income_ratio"]
    joined = asof_join(ledger, fin, KEY, "snapshot_date",
                       columns=["Annual_Income", "Outstanding_Debt"], time_alias="fin_date")
    return joined.select(
        "loan_id", "snapshot_date", KEY, "overdue_amt", "fin_date", "Annual_Income", "Outstanding_Debt",
        guarded_ratio(num, den, scale).alias("debt_to_income_ratio"),
    )


def numeric_feature_columns(df: DataFrame) -> list[str]:
    keys = (KEY, "loan_start_date")
    return [f.name for f in df.schema.fields
            if f.name not in keys and f.dataType.typeName() in ("integer", "double", "long")]


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every numeric feature-store column."""
    fs = feature_store_frame(spark, folder)
    return numeric_profile(fs, numeric_feature_columns(fs))


def feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of the five affordability ratios in the feature store."""
    fs = feature_store_frame(spark, folder)
    return approx_quantiles(fs, list(RATIOS), RATIO_PERCENTILES, QUANTILE_ACCURACY)


__all__ = [
    "approx_customers_per_month",
    "customer_exposure",
    "default_rate_by_credit_mix",
    "default_rate_by_occupation",
    "default_rate_by_start_month",
    "default_reason_breakdown",
    "feature_profile",
    "feature_quantiles",
    "latest_customer_profile",
    "latest_loan_status",
    "ledger_asof_financials",
    "portfolio_monthly_summary",
    "top_customers_by_rows",
    "vintage_overdue_curve",
]


# ---- SQL statements (DuckDB) over the raw tables --------------------------------------------

def _month(col: str) -> str:
    return f"CAST(date_trunc('month', {col}) AS DATE)"


_LOANS = sqltext.SILVER_LOANS_CTE
_GOLD = f"{sqltext.SILVER_ALL_CTE}, {sqltext.APPLICATIONS_CTE}, {sqltext.LABEL_STORE_CTE}, {sqltext.FEATURE_STORE_CTE}"
_TRAINING = (
    "training AS (SELECT f.*, l.default_flag FROM feature_store f JOIN label_store l "
    "ON f.Customer_ID = l.Customer_ID AND f.loan_start_date = l.loan_start_date)"
)

PORTFOLIO_MONTHLY_SUMMARY_SQL = (
    f"WITH {_LOANS} SELECT {_month('snapshot_date')} AS month, count(DISTINCT loan_id) AS loans, "
    "count(DISTINCT Customer_ID) AS customers, sum(balance) AS balance_total, sum(overdue_amt) AS overdue_total, "
    "count(DISTINCT CASE WHEN overdue_amt > 0 THEN loan_id END) AS overdue_loans "
    "FROM silver_loans WHERE snapshot_date IS NOT NULL GROUP BY 1"
)

VINTAGE_OVERDUE_CURVE_SQL = (
    f"WITH {_LOANS} SELECT *, overdue_loans / loans AS overdue_share FROM (SELECT "
    f"{_month('loan_start_date')} AS cohort, installment_num, count(DISTINCT loan_id) AS loans, "
    "count(DISTINCT CASE WHEN overdue_amt > 0 THEN loan_id END) AS overdue_loans FROM silver_loans "
    "WHERE loan_start_date IS NOT NULL AND installment_num IS NOT NULL GROUP BY 1, 2)"
)

DEFAULT_RATE_BY_START_MONTH_SQL = (
    f"WITH {_LOANS}, {sqltext.LABEL_STORE_CTE} SELECT *, defaults / rows AS default_rate FROM ("
    f"SELECT {_month('loan_start_date')} AS month, count(*) AS rows, count_if(default_flag = 1) AS defaults "
    "FROM label_store WHERE loan_start_date IS NOT NULL GROUP BY 1)"
)


def _rate_sql(column: str) -> str:
    return (
        f"WITH {_GOLD}, {_TRAINING} SELECT *, defaults / rows AS default_rate FROM ("
        f"SELECT {column}, count(*) AS rows, count_if(default_flag = 1) AS defaults FROM training GROUP BY 1)"
    )


DEFAULT_RATE_BY_OCCUPATION_SQL = _rate_sql("Occupation")
DEFAULT_RATE_BY_CREDIT_MIX_SQL = _rate_sql("Credit_Mix")

DEFAULT_REASON_BREAKDOWN_SQL = (
    f"WITH {_LOANS}, {sqltext.LABEL_STORE_CTE}, r AS (SELECT Customer_ID, "
    "coalesce(max_overdue > loan_amt * CAST(0.1 AS DOUBLE), false) AS a, num_overdue_payments >= 3 AS c "
    "FROM loan_summary) SELECT CASE WHEN a AND c THEN 'both' WHEN a THEN 'amount' WHEN c THEN 'count' "
    "ELSE 'none' END AS reason, count(*) AS groups, count(DISTINCT Customer_ID) AS customers FROM r GROUP BY 1"
)

_LOAN_SILVER = [
    "loan_id", "Customer_ID", "loan_start_date", "tenure", "installment_num", "loan_amt", "due_amt",
    "paid_amt", "overdue_amt", "balance", "snapshot_date", "load_ts",
]
_LATEST_LOANS_CTE = (
    "latest_loans AS (SELECT * EXCLUDE (rn__) FROM (SELECT *, row_number() OVER (PARTITION BY loan_id "
    "ORDER BY snapshot_date DESC, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in _LOAN_SILVER if c not in ("loan_id", "snapshot_date"))
    + ") AS rn__ FROM silver_loans WHERE snapshot_date IS NOT NULL) WHERE rn__ = 1)"
)
LATEST_LOAN_STATUS_SQL = f"WITH {_LOANS}, {_LATEST_LOANS_CTE} SELECT * FROM latest_loans"

CUSTOMER_EXPOSURE_SQL = (
    f"WITH {_LOANS}, {sqltext.LABEL_STORE_CTE}, {_LATEST_LOANS_CTE}, "
    "flagged AS (SELECT *, CASE WHEN max_overdue > loan_amt * CAST(0.1 AS DOUBLE) OR num_overdue_payments >= 3 "
    "THEN 1 ELSE 0 END AS default_flag FROM loan_summary), "
    "per AS (SELECT Customer_ID, count(DISTINCT loan_id) AS loans, count(*) AS groups, "
    "count_if(default_flag = 1) AS defaulted_groups, max(max_overdue) AS max_overdue FROM flagged GROUP BY 1), "
    "bal AS (SELECT o.Customer_ID, sum(l.balance) AS outstanding_balance FROM "
    "(SELECT DISTINCT Customer_ID, loan_id FROM loan_summary) o JOIN latest_loans l ON o.loan_id = l.loan_id "
    "GROUP BY 1) SELECT per.*, bal.outstanding_balance FROM per LEFT JOIN bal ON per.Customer_ID = bal.Customer_ID"
)

TOP_CUSTOMERS_BY_ROWS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY rows DESC, Customer_ID ASC) AS INTEGER) AS rank, Customer_ID, rows, "
    "rows / (SELECT count(*) FROM lms_loan_daily) AS share FROM (SELECT Customer_ID, count(*) AS rows "
    "FROM lms_loan_daily GROUP BY 1 ORDER BY rows DESC, Customer_ID ASC LIMIT 20)"
)


def _latest_sql(silver: str, cols: list[str], alias: str) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in cols if c not in ("Customer_ID", "snapshot_date"))
    return (
        f"{alias} AS (SELECT * EXCLUDE (rn__) FROM (SELECT *, row_number() OVER (PARTITION BY Customer_ID "
        f"ORDER BY snapshot_date DESC, {order}) AS rn__ FROM {silver} WHERE snapshot_date IS NOT NULL) "
        "WHERE rn__ = 1)"
    )


LATEST_CUSTOMER_PROFILE_SQL = (
    f"WITH {sqltext.SILVER_ATTRIBUTES_CTE}, {sqltext.SILVER_FINANCIALS_CTE}, "
    f"{_latest_sql('silver_attributes', sqltext.ATTR_SILVER, 'la')}, "
    f"{_latest_sql('silver_financials', sqltext.FIN_SILVER, 'lf')} "
    "SELECT coalesce(la.Customer_ID, lf.Customer_ID) AS Customer_ID, la.snapshot_date AS attr_date, la.Age, "
    "la.Occupation, la.SSN_valid, lf.snapshot_date AS fin_date, lf.Annual_Income, lf.Outstanding_Debt, "
    "lf.Credit_Mix, CASE WHEN lf.Customer_ID IS NULL THEN NULL WHEN lf.Annual_Income > 0 "
    "THEN lf.Outstanding_Debt / lf.Annual_Income ELSE 0.0 END "
    "AS debt_to_income_ratio FROM la FULL OUTER JOIN lf ON la.Customer_ID = lf.Customer_ID"
)

LEDGER_ASOF_FINANCIALS_SQL = (
    f"WITH {_LOANS}, {sqltext.SILVER_FINANCIALS_CTE}, "
    f"{sqltext.one_per_date_sql('silver_financials', sqltext.FIN_SILVER, 'fin_one')} "
    "SELECT l.loan_id, l.snapshot_date, l.Customer_ID, l.overdue_amt, f.snapshot_date AS fin_date, "
    "f.Annual_Income, f.Outstanding_Debt, CASE WHEN f.Annual_Income > 0 THEN f.Outstanding_Debt / f.Annual_Income "
    "ELSE 0.0 END AS debt_to_income_ratio FROM (SELECT * FROM silver_loans WHERE snapshot_date IS NOT NULL) l "
    "ASOF JOIN fin_one f ON l.Customer_ID = f.Customer_ID AND l.snapshot_date >= f.snapshot_date"
)

_NUMERIC_FEATURES = (
    [f"fe_{i}" for i in range(1, 21)]
    + ["Age", "SSN_valid"]
    + [c for c in sqltext.FIN_FEATURES if c not in ("Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour")]
    + list(RATIOS)
)
FEATURE_PROFILE_SQL = f"WITH {_GOLD} " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS non_null, count_if({c} IS NULL) AS nulls, "
    f"CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, "
    f"CAST(avg({c}) AS DOUBLE) AS mean_value FROM feature_store"
    for c in _NUMERIC_FEATURES
)


# Applications starting before this date form the reference population of the drift report.
DRIFT_REFERENCE_END = "2024-01-01"


def feature_drift_of(store: DataFrame, reference_end: str = DRIFT_REFERENCE_END) -> DataFrame:
    """Population stability index of every numeric feature per application month,
    against the applications that started before ``reference_end``."""
    return stability_index(
        store,
        numeric_feature_columns(store),
        month_start("loan_start_date"),
        F.col("loan_start_date") < F.lit(reference_end).cast("date"),
    ).withColumnRenamed("period", "month")


def feature_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Feature drift report: PSI of each numeric feature per application month."""
    return feature_drift_of(tables.checkpointed(feature_store_frame(spark, folder)))


# ---- arrears roll rates and windowed labels ------------------------------------------------

# Arrears states: consecutive overdue snapshots of a loan, capped at this many ("3+").
ROLL_STATES = 3
# Observation window of the windowed labels, in months after the loan start.
LABEL_WINDOW_MONTHS = 12


def arrears_states(silver_loans: DataFrame) -> DataFrame:
    """Per loan and dated snapshot: the arrears state (consecutive overdue
    snapshots ending there, capped at 3) and the state at the loan's next
    snapshot. Several rows of one loan and date count as one overdue snapshot
    if any of them is overdue. Windows are per loan, whose rows are bounded by
    its term."""
    per_date = silver_loans.where(F.col("snapshot_date").isNotNull()).groupBy("loan_id", "snapshot_date").agg(
        F.max((F.col("overdue_amt") > 0).cast("int")).alias("overdue")
    )
    by_loan = Window.partitionBy("loan_id").orderBy("snapshot_date")
    so_far = by_loan.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = per_date.withColumn("_run", F.sum(1 - F.col("overdue")).over(so_far))
    streak = F.sum("overdue").over(
        Window.partitionBy("loan_id", "_run").orderBy("snapshot_date").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )
    states = runs.withColumn("state", F.least(streak, F.lit(ROLL_STATES)).cast("int"))
    return states.select(
        "loan_id", "snapshot_date", "state", F.lead("state").over(by_loan).alias("next_state")
    )


def roll_rate_matrix_of(silver_loans: DataFrame) -> DataFrame:
    """Transitions between arrears states from one snapshot of a loan to its next:
    (from_state, to_state, transitions, loans, share of the from_state's transitions)."""
    moves = arrears_states(silver_loans).where(F.col("next_state").isNotNull())
    counts = moves.groupBy(F.col("state").alias("from_state"), F.col("next_state").alias("to_state")).agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("loan_id").alias("loans")
    )
    totals = counts.groupBy("from_state").agg(F.sum("transitions").alias("_from_total"))
    return counts.join(totals, "from_state").select(
        "from_state", "to_state", "transitions", "loans",
        (F.col("transitions") / F.col("_from_total")).alias("share"),
    )


def roll_rate_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Arrears roll rates of the cleaned ledger: how delinquency moves from one snapshot to the next."""
    return roll_rate_matrix_of(_loans(spark, folder))


def windowed_labels_of(silver_loans: DataFrame, months: int = LABEL_WINDOW_MONTHS) -> DataFrame:
    """Default labels counting only snapshots within ``months`` of the loan start.

    Same groups and rule as the label store, over rows dated on or after the
    start and before the start plus ``months``; groups with no such row are
    left out. This keeps young loans from being labelled as non-defaults just
    because their later months have not happened yet.
    """
    start = F.col("loan_start_date")
    inside = silver_loans.where(
        (F.col("snapshot_date") >= start) & (F.col("snapshot_date") < F.add_months(start, months))
    )
    return labels_from_summary(summarize_loans(inside))


def windowed_label_store(spark: SparkSession, folder: str) -> DataFrame:
    """Default labels measured within twelve months of each loan's start."""
    return windowed_labels_of(_loans(spark, folder))


ROLL_RATE_MATRIX_SQL = (
    f"WITH {_LOANS}, d AS (SELECT loan_id, snapshot_date, max(CASE WHEN overdue_amt > 0 THEN 1 ELSE 0 END) AS o "
    "FROM silver_loans WHERE snapshot_date IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, sum(1 - o) OVER (PARTITION BY loan_id ORDER BY snapshot_date "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM d), "
    "s AS (SELECT loan_id, snapshot_date, CAST(least(sum(o) OVER (PARTITION BY loan_id, run ORDER BY snapshot_date "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 3) AS INTEGER) AS state FROM r), "
    "t AS (SELECT loan_id, state, lead(state) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS next_state FROM s), "
    "c AS (SELECT state AS from_state, next_state AS to_state, count(*) AS transitions, "
    "count(DISTINCT loan_id) AS loans FROM t WHERE next_state IS NOT NULL GROUP BY 1, 2) "
    "SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_state) AS share FROM c"
)

WINDOWED_LABEL_STORE_SQL = (
    f"WITH {_LOANS}, inside AS (SELECT * FROM silver_loans WHERE snapshot_date >= loan_start_date "
    "AND snapshot_date < loan_start_date + INTERVAL 12 MONTH), "
    "g AS (SELECT loan_id, Customer_ID, loan_start_date, loan_amt, max(overdue_amt) AS max_overdue, "
    "count_if(overdue_amt > 0) AS n FROM inside GROUP BY ALL) "
    "SELECT Customer_ID, loan_start_date, CASE WHEN max_overdue > loan_amt * CAST(0.1 AS DOUBLE) OR n >= 3 "
    "THEN 1 ELSE 0 END AS default_flag FROM g"
)
