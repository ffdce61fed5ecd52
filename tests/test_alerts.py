"""Default alerts and running labels on made-up ledger rows, against a plain Python statement of the rule."""

import datetime as dt

from tidemark.streaming.jobs import first_alerts, label_groups

SCHEMA = (
    "loan_id string, Customer_ID string, loan_start_date date, loan_amt double, overdue_amt double, "
    "snapshot_date date, installment_num double"
)


def _rows():
    # Made-up loans: amount rule, count rule on the third overdue date, both on one date, never, NULL amount.
    def d(m):
        return dt.date(2024, m, 1)

    return [
        ("A", "C1", d(1), 1000.0, 0.0, d(1)), ("A", "C1", d(1), 1000.0, 150.0, d(2)), ("A", "C1", d(1), 1000.0, 0.0, d(3)),
        ("B", "C2", d(1), 1000.0, 10.0, d(2)), ("B", "C2", d(1), 1000.0, 10.0, d(3)), ("B", "C2", d(1), 1000.0, 10.0, d(4)),
        ("C", "C3", d(1), 100.0, 5.0, d(2)), ("C", "C3", d(1), 100.0, 5.0, d(2)), ("C", "C3", d(1), 100.0, 50.0, d(2)),
        ("D", "C4", d(1), 1000.0, 0.0, d(2)), ("D", "C4", d(1), 1000.0, 0.0, None),
        ("E", "C5", d(1), None, 900.0, d(2)), ("E", "C5", d(1), None, 900.0, d(3)), ("E", "C5", d(1), None, 900.0, d(5)),
    ]


def _expected(rows):
    out = {}
    for loan in sorted({r[0] for r in rows}):
        mine = [r for r in rows if r[0] == loan and r[5] is not None]
        for day in sorted({r[5] for r in mine}):
            amount = any(r[4] is not None and r[3] is not None and r[4] > r[3] * 0.1 for r in mine if r[5] == day)
            count = sum(1 for r in mine if r[5] <= day and r[4] is not None and r[4] > 0) >= 3
            if amount or count:
                out[loan] = (day, "both" if amount and count else "amount" if amount else "count")
                break
    return out


def _with_installments(rows):
    return [(*r, float(i)) for i, r in enumerate(rows)]


def test_first_alerts_match_rule(spark):
    rows = _with_installments(_rows())
    got = {r.loan_id: (r.alert_date, r.trigger) for r in first_alerts(spark.createDataFrame(rows, SCHEMA)).collect()
           if r.alert_date is not None}
    assert got == _expected(rows)


def test_label_groups(spark):
    got = {r.loan_id: (r.num_overdue_payments, r.default_flag)
           for r in label_groups(spark.createDataFrame(_with_installments(_rows()), SCHEMA)).collect()}
    assert got == {"A": (1, 1), "B": (3, 1), "C": (3, 1), "D": (0, 0), "E": (3, 1)}
