"""Early warning: which loans that are up to date will fall into arrears soon.

Every ledger row without arrears is an observation. Its label says whether the
same loan is in arrears within the next three months; its inputs come from ledger
and financial rows dated on or before it. Trees learn from all observations of
an earlier period and score those of a later one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.asof import asof_join
from tidemark.plans.features import KEY
from tidemark.plans.model import fitted
from tidemark.plans.silver import clean_financials, clean_loans
from tidemark.sources import tables

HORIZON_MONTHS = 3
TRAIN_BEFORE = dt.date(2023, 10, 1)
SCORED = (dt.date(2024, 1, 1), dt.date(2024, 9, 30))
MISSING = -1.0e9
FINANCIAL = ("Annual_Income", "Monthly_Inhand_Salary", "Interest_Rate", "Num_of_Loan", "Delay_from_due_date",
             "Num_of_Delayed_Payment", "Num_Credit_Inquiries", "Outstanding_Debt", "Total_EMI_per_month", "Monthly_Balance")
MIXES = ("Good", "Standard", "Bad")


def observations_of(silver_loans: DataFrame) -> DataFrame:
    """Rows without arrears with ``overdue_soon`` and, as ``x_`` columns, the loan's history up to their date.

    Windows are per loan, whose rows are bounded by its term.
    """
    day, late = F.unix_date("snapshot_date"), F.col("overdue_amt") > 0
    by_loan = Window.partitionBy("loan_id").orderBy(day)
    past, later = by_loan.rangeBetween(Window.unboundedPreceding, 0), by_loan.rangeBetween(1, Window.unboundedFollowing)
    late_date = F.when(late, F.col("snapshot_date"))
    soon = F.min(late_date).over(later) <= F.add_months("snapshot_date", HORIZON_MONTHS)
    return silver_loans.where("snapshot_date IS NOT NULL").select(
        "loan_id", KEY, "snapshot_date", "overdue_amt", F.coalesce(soon.cast("int"), F.lit(0)).alias("overdue_soon"),
        F.col("installment_num").alias("x_installment"), F.col("tenure").alias("x_tenure"), F.col("loan_amt").alias("x_principal"),
        F.when(F.col("loan_amt") > 0, F.col("balance") / F.col("loan_amt")).alias("x_open_share"),
        F.when(F.col("due_amt") > 0, F.col("paid_amt") / F.col("due_amt")).alias("x_paid_share"),
        F.count_if(late).over(past).cast("double").alias("x_late_rows"),
        F.datediff("snapshot_date", F.max(late_date).over(past)).cast("double").alias("x_days_since_late"),
    ).where("overdue_amt = 0")


def with_financials(observations: DataFrame, silver_financials: DataFrame) -> DataFrame:
    """Add the customer's financial snapshot known on the observation's date."""
    known = asof_join(observations.select(KEY, "snapshot_date").distinct(), silver_financials, KEY, "snapshot_date",
                      columns=[*FINANCIAL, "Credit_Mix"], spine_unique=True)
    debt = F.when(F.col("Annual_Income") > 0, F.col("Outstanding_Debt") / F.col("Annual_Income"))
    inputs = known.select(
        KEY, "snapshot_date", debt.alias("x_debt_share"), *[F.col(c).cast("double").alias(f"x_{c}") for c in FINANCIAL],
        *[(F.col("Credit_Mix") == m).cast("double").alias(f"x_mix_{m}") for m in MIXES],
    )
    return observations.join(inputs, [KEY, "snapshot_date"], "left")


def train_and_score(observations: DataFrame, model_path: str) -> DataFrame:
    """Fit on the earlier period, save the model and score the later one; missing numbers are a value of their own."""
    names = [c for c in observations.columns if c.startswith("x_")]
    filled = observations.select(
        "loan_id", "snapshot_date", "overdue_soon",
        *[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(MISSING)), F.lit(MISSING)).alias(c) for c in names],
    )
    data = VectorAssembler(inputCols=names, outputCol="features").transform(filled)
    trees = RandomForestClassifier(labelCol="overdue_soon", numTrees=60, maxDepth=7, minInstancesPerNode=20, seed=42)
    model = fitted(trees, data.where(F.col("snapshot_date") < F.lit(TRAIN_BEFORE)), model_path)
    return model.transform(data.where(F.col("snapshot_date").between(*map(F.lit, SCORED)))).select(
        "loan_id", "snapshot_date", "overdue_soon", vector_to_array("probability")[1].alias("score")
    )


def early_warning_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train on the ledger and financial snapshots in ``folder`` and score the later observations."""
    root = out or tables.run_folder(spark, "early_warning")
    seen = tables.written(observations_of(clean_loans(tables.raw_loans(spark, folder))), "observations")
    ready = with_financials(seen, clean_financials(tables.raw_financials(spark, folder)))
    return train_and_score(tables.written(ready, "observations"), f"{root}/model")
