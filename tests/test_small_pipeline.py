"""A small end-to-end case with known output: labels, spine, feature store, training table."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans.features import applications_of, feature_store_of, ml_ready_of
from tidemark.plans.labels import create_loan_labels
from tidemark.plans.silver import clean_attributes, clean_clickstream, clean_financials, clean_loans
from test_functions import FIN_COLUMNS, _fin_row

START = "2023-03-01"
LOAN_SCHEMA = (
    "loan_id string, Customer_ID string, loan_start_date string, tenure int, installment_num int, "
    "loan_amt double, due_amt double, paid_amt double, overdue_amt double, balance double, "
    "snapshot_date string, load_ts timestamp"
)


def _ledger(spark):
    # Made-up loans, all starting on the same day, one snapshot per installment.
    loans = {
        "L1": ("C1", 1000.0, [0, 100, 0]),
        "L2": ("C2", 1000.0, [0, 100.01]),
        "L3": ("C3", 1000.0, [0, 1, 1, 1]),
        "L4": ("C4", None, [0, 500, 500]),
        "L5": ("C1", 1000.0, [0, 200]),
    }
    rows = []
    for loan, (cust, amt, overdue) in loans.items():
        for i, o in enumerate(overdue):
            snap = (dt.date(2023, 3, 1) + dt.timedelta(days=31 * i)).isoformat()
            rows.append((loan, cust, START, 6, i, amt, 10.0, 10.0, float(o), 900.0, snap, dt.datetime(2023, 6, 1)))
    rows.append(("L6", "C5", START, 6, 1, 1000.0, 10.0, 10.0, None, 900.0, "2023-04-01", dt.datetime(2023, 6, 1)))
    return spark.createDataFrame(rows, LOAN_SCHEMA)


def _sources(spark):
    click_schema = "Customer_ID string, snapshot_date string, fe_1 int, load_ts timestamp"
    ts = dt.datetime(2023, 6, 1)
    click = spark.createDataFrame(
        [("C1", "2023-02-01", 1, ts), ("C1", "2023-03-01", None, ts), ("C1", "2023-04-01", 9, ts),
         ("C2", "2020-01-01", 2, ts), ("C3", "2023-03-02", 3, ts), ("C4", "2023-03-01", 4, ts),
         ("C5", "2023-03-01", 5, ts)],
        click_schema,
    )
    # Made-up attribute and financial snapshots.
    attr = spark.createDataFrame(
        [(c, "Name", "30", "900-12-3456", "Writer", "2023-01-01") for c in ("C1", "C2", "C3", "C5")],
        "Customer_ID string, Name string, Age string, SSN string, Occupation string, snapshot_date string",
    )
    fin = spark.createDataFrame(
        [_fin_row(c, Annual_Income="1000", Outstanding_Debt="10", snapshot_date="2023-01-01")
         for c in ("C1", "C2", "C3", "C5")],
        ", ".join(f"{c} {t}" for c, t in FIN_COLUMNS),
    )
    return click, attr, fin


def test_small_end_to_end(spark):
    loans = clean_loans(_ledger(spark))
    labels = create_loan_labels(loans)
    got_labels = sorted((r.Customer_ID, r.default_flag) for r in labels.collect())
    assert got_labels == sorted([("C1", 0), ("C2", 1), ("C3", 1), ("C4", 0), ("C1", 1), ("C5", 0)])

    spine = applications_of(loans)
    assert sorted(r.Customer_ID for r in spine.collect()) == ["C1", "C2", "C3", "C4"]

    click, attr, fin = _sources(spark)
    store = feature_store_of(
        spine.where(F.col("application_date").isNotNull()),
        clean_clickstream(click), clean_attributes(attr), clean_financials(fin),
    )
    rows = {r.Customer_ID: r for r in store.collect()}
    assert set(rows) == {"C1", "C2"}
    assert rows["C1"].fe_1 == 0 and rows["C2"].fe_1 == 2
    assert rows["C1"].debt_to_income_ratio == 0.01
    assert len(store.columns) - 2 == 1 + 3 + 19 + 5

    training = ml_ready_of(store, labels)
    assert sorted((r.Customer_ID, r.default_flag) for r in training.collect()) == [("C1", 0), ("C1", 1), ("C2", 1)]
