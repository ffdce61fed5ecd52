"""Physical plan checks: no Python evaluation, no pair explosion, pruned scans."""

import contextlib
import io

from tidemark.operators import asof
from tidemark.plans import features, quality, reports
from tidemark.sources.tables import written

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _windows(plan):
    return sum(1 for line in plan.splitlines() if line.lstrip(" :+-*()0123456789").startswith("Window ["))


def test_feature_store_plan(spark, sf001, monkeypatch):
    dates = []
    monkeypatch.setattr(asof, "written", lambda df, job: dates.append(_plan(df)) or written(df, job))
    plan = _plan(features.feature_store_frame(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan and node not in dates[0]
    # The three sources are resolved by a single window pass, whose dates are written once.
    assert len(dates) == 1 and _windows(dates[0]) == 1 and _windows(plan) == 0


def test_reports_prune_columns(spark, sf001):
    plan = _plan(quality.late_rows_report(spark, sf001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("balance" not in line and "loan_amt" not in line for line in scan)


def test_no_python_in_reports(spark, sf001):
    for df in (reports.customer_exposure(spark, sf001), quality.silver_loans_rejects(spark, sf001)):
        plan = _plan(df)
        for node in FORBIDDEN:
            assert node not in plan
