"""What was known about a customer over time: earlier loans, behaviour trends, attribute periods.

All features look back from an application's date, so ledger rows and snapshots
that arrive for later dates never change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.asof import one_snapshot_per_date
from tidemark.operators.dedup import order_struct
from tidemark.plans import features, sqltext
from tidemark.plans.features import KEY
from tidemark.plans.silver import _write, clean_attributes, clean_clickstream, clean_loans
from tidemark.sources import tables

# Balances are added up as decimals, so that a repaid loan leaves exactly nothing.
MONEY = "decimal(38,10)"
TREND_MONTHS = 12
ATTRIBUTES = ("Name", "Age", "SSN", "Occupation", "SSN_valid")


def _ledger_by_day(silver_loans: DataFrame) -> DataFrame:
    """Per customer and date: loans seen for the first time, overdue rows, worst arrears, change of the open balance."""
    dated = silver_loans.where("snapshot_date IS NOT NULL")
    others = [c for c in dated.columns if c not in (KEY, "loan_id", "snapshot_date")]
    late = F.col("overdue_amt") > 0
    by_loan = Window.partitionBy(KEY, "loan_id").orderBy("snapshot_date")
    per_loan = dated.groupBy(KEY, "loan_id", "snapshot_date").agg(
        F.count_if(late).alias("overdue_rows"), F.max("overdue_amt").alias("max_overdue"),
        F.min(order_struct(dated, others))[f"a{others.index('balance')}"].try_cast(MONEY).alias("balance"),
    ).withColumn("before", F.lag("balance").over(by_loan)).withColumn("new", F.row_number().over(by_loan) == 1)
    return per_loan.groupBy(KEY, "snapshot_date").agg(
        F.count_if("new").alias("prior_loans"), F.sum("overdue_rows").alias("overdue_rows"),
        F.max("max_overdue").alias("max_overdue"),
        F.sum(F.coalesce("balance", F.lit(0)) - F.coalesce("before", F.lit(0))).cast(MONEY).alias("open_balance"),
    )


def prior_loans_of(applications: DataFrame, silver_loans: DataFrame) -> DataFrame:
    """Repayment history of each application's customer before its date (the same day does not count).

    The ledger is first reduced to one row per customer and date, so the running
    totals of a customer cover at most one row per day of the calendar, however
    many loans it has. An application without history has zeros.
    """
    days = _ledger_by_day(silver_loans)
    measures = [c for c in days.columns if c not in (KEY, "snapshot_date")]
    asked = applications.where("application_date IS NOT NULL").select(
        KEY, F.col("application_date").alias("snapshot_date"), F.lit(0).alias("kind")
    )
    events = asked.unionByName(days.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    before = Window.partitionBy(KEY).orderBy("snapshot_date", "kind").rowsBetween(Window.unboundedPreceding, -1)
    total = {c: F.max(c) if c == "max_overdue" else F.sum(c) for c in measures}
    last = F.max(F.when(F.col("overdue_rows") > 0, F.col("snapshot_date"))).over(before)
    return events.select(
        KEY, "kind", F.col("snapshot_date").alias("application_date"), last.alias("last"),
        *[F.coalesce(total[c].over(before), F.lit(0)).alias(c) for c in measures],
    ).where("kind = 0").select(
        KEY, "application_date", "prior_loans", "overdue_rows", "max_overdue",
        F.datediff("application_date", "last").alias("days_since_overdue"), F.col("open_balance").cast("double"),
    )


def prior_loan_features(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier loans, arrears and open balance of every applicant before the application date."""
    loans = tables.written(clean_loans(tables.raw_loans(spark, folder)), "silver")
    return prior_loans_of(features.applications_of(loans), loans)


def clickstream_trend_of(applications: DataFrame, silver_click: DataFrame) -> DataFrame:
    """Average and change of every counter over the twelve months up to each application.

    Applications look snapshots up by calendar month, so a customer's
    applications are never paired with snapshots outside their own year.
    """
    counters = [c for c in silver_click.columns if c.startswith("fe_")]
    clicks = one_snapshot_per_date(silver_click, [KEY], "snapshot_date").select(
        KEY, F.trunc("snapshot_date", "month").alias("month"), "snapshot_date", *counters
    )
    since = F.add_months("application_date", -TREND_MONTHS)
    months = F.sequence(F.trunc(since, "month"), F.trunc("application_date", "month"), F.expr("INTERVAL 1 MONTH"))
    asked = applications.where("application_date IS NOT NULL").select(KEY, "application_date", F.explode(months).alias("month"))
    seen = asked.join(clicks, [KEY, "month"]).where(
        (F.col("snapshot_date") <= F.col("application_date")) & (F.col("snapshot_date") > since)
    )
    row = F.struct("snapshot_date", *counters)
    return seen.groupBy(KEY, "application_date").agg(
        F.count(F.lit(1)).alias("snapshots"), F.min(row).alias("first"), F.max(row).alias("last"),
        *[F.avg(c).alias(f"{c}_mean") for c in counters],
    ).select(KEY, "application_date", "snapshots", *[
        x for c in counters for x in (
            F.col(f"{c}_mean"), (F.col("last")[c].cast("long") - F.col("first")[c].cast("long")).alias(f"{c}_change")
        )
    ])


def clickstream_trend_features(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour of every applicant over the year before the application."""
    click = clean_clickstream(tables.raw_clickstream(spark, folder))
    return clickstream_trend_of(features.loan_applications(spark, folder), click)


def attribute_periods_of(silver_attributes: DataFrame) -> DataFrame:
    """Periods in which a customer's recorded attributes stayed the same.

    ``valid_to`` is exclusive and NULL for the current period. Windows are per
    customer over one row a date.
    """
    by_customer = Window.partitionBy(KEY).orderBy("snapshot_date")
    now = F.struct(*ATTRIBUTES)
    changes = one_snapshot_per_date(silver_attributes, [KEY], "snapshot_date").withColumn(
        "changed", ~now.eqNullSafe(F.lag(now).over(by_customer))
    ).where("changed")
    return changes.select(
        KEY, F.col("snapshot_date").alias("valid_from"), F.lead("snapshot_date").over(by_customer).alias("valid_to"), *ATTRIBUTES
    )


def customer_attribute_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build and write the customer dimension with validity periods."""
    periods = attribute_periods_of(clean_attributes(tables.raw_attributes(spark, folder)))
    return _write(spark, periods, "silver", "attribute_history", out)


# ---- SQL statements (DuckDB) over the raw tables --------------------------------------------

_APPLICATIONS = f"{sqltext.APPLICATIONS_CTE}, a AS (SELECT * FROM applications WHERE application_date IS NOT NULL)"

PRIOR_LOAN_FEATURES_SQL = (
    f"WITH {sqltext.SILVER_LOANS_CTE}, {_APPLICATIONS}, "
    "h AS (SELECT a.application_date, s.* FROM a JOIN silver_loans s ON s.Customer_ID = a.Customer_ID "
    "AND s.snapshot_date < a.application_date), "
    "b AS (SELECT Customer_ID, application_date, sum(balance) AS open_balance FROM (SELECT * FROM h QUALIFY row_number() OVER "
    "(PARTITION BY Customer_ID, application_date, loan_id ORDER BY snapshot_date DESC, loan_start_date NULLS LAST, "
    "tenure NULLS LAST, installment_num NULLS LAST, loan_amt NULLS LAST, due_amt, paid_amt, overdue_amt, balance) = 1) GROUP BY ALL), "
    "g AS (SELECT Customer_ID, application_date, count(DISTINCT loan_id) AS prior_loans, count_if(overdue_amt > 0) AS overdue_rows, "
    "max(overdue_amt) AS max_overdue, application_date - max(CASE WHEN overdue_amt > 0 THEN snapshot_date END) AS days "
    "FROM h GROUP BY Customer_ID, application_date) "
    "SELECT a.Customer_ID, a.application_date, coalesce(prior_loans, 0) AS prior_loans, coalesce(overdue_rows, 0) AS overdue_rows, "
    "coalesce(max_overdue, 0) AS max_overdue, days AS days_since_overdue, coalesce(open_balance, 0) AS open_balance "
    "FROM a LEFT JOIN g USING (Customer_ID, application_date) LEFT JOIN b USING (Customer_ID, application_date)"
)

CLICKSTREAM_TREND_FEATURES_SQL = (
    f"WITH {sqltext.SILVER_LOANS_CTE}, {sqltext.SILVER_CLICKSTREAM_CTE}, {_APPLICATIONS}, "
    f"{sqltext.one_per_date_sql('silver_clickstream', sqltext.CLICK_SILVER, 'c')} "
    "SELECT a.Customer_ID, a.application_date, count(*) AS snapshots, "
    + ", ".join(
        f"avg(fe_{i}) AS fe_{i}_mean, arg_max(fe_{i}, snapshot_date)::BIGINT - arg_min(fe_{i}, snapshot_date) AS fe_{i}_change"
        for i in range(1, 21)
    )
    + " FROM a JOIN c ON a.Customer_ID = c.Customer_ID AND c.snapshot_date <= a.application_date "
    "AND c.snapshot_date > a.application_date - INTERVAL 12 MONTH GROUP BY ALL"
)

CUSTOMER_ATTRIBUTE_HISTORY_SQL = (
    f"WITH {sqltext.SILVER_ATTRIBUTES_CTE}, {sqltext.one_per_date_sql('silver_attributes', sqltext.ATTR_SILVER, 't')}, "
    "n AS (SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY snapshot_date) AS place FROM t), "
    "p AS (SELECT n.* FROM n LEFT JOIN n o ON n.Customer_ID = o.Customer_ID AND n.place = o.place + 1 WHERE o.place IS NULL OR "
    + " OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in ATTRIBUTES)
    + ") SELECT Customer_ID, snapshot_date AS valid_from, lead(snapshot_date) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date) "
    f"AS valid_to, {', '.join(ATTRIBUTES)} FROM p"
)
