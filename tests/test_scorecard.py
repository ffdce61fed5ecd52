"""Scorecards: points by value alone, averages, unseen values, and the knowledge behind each month's model."""

import datetime as dt
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidemark.plans import backtest, scorecard
from tidemark.plans.features import applications_of
from tidemark.plans.labels import create_loan_labels
from tidemark.plans.silver import clean_loans
from tidemark.sources import tables

SCHEMA = "model string, Customer_ID string, loan_start_date date, income double, job string, noise int, default_flag int"


def test_points_of_made_up_applications(spark, tmp_path):
    # In model a low incomes and writers default; in model b nobody does.
    day, rows = dt.date(2023, 1, 1), []
    for i in range(400):
        income, job = [None, float("nan"), 0.0, *range(1, 38)][i % 40], ("Writer", "writer", None, "Cook")[i // 40 % 4]
        late = int(income is not None and income < 10) if i % 3 else int(job == "Writer")
        rows += [("a", f"C{i}", day, income and float(income), job, i * 7 % 5, late), ("b", f"C{i}", day, income and float(income), job, 1, 0)]
    training = spark.createDataFrame(rows, SCHEMA)
    card, base = scorecard.learn(training, str(tmp_path))
    later = [("a", "X", day, 5.0, "Pilot", 99, 0), ("b", "X", day, None, None, None, 0), ("c", "X", day, 5.0, "Cook", 1, 0)]
    scored = scorecard.score(training.unionByName(spark.createDataFrame(later, SCHEMA)), card, base).collect()
    assert len(scored) == 803

    points = defaultdict(set)
    for r in scored:
        for c in ("income", "job", "noise"):
            value = None if r[c] is None or r[c] != r[c] else r[c]
            points[r.model, c, value].add(r[f"{c}_points"])
        total = sum(r[f"{c}_points"] for c in ("income", "job", "noise"))
        assert r.score is None if r.model == "c" else math.isclose(r.score, 1 / (1 + math.exp(-r.base - total)))
    assert all(len(p) == 1 for p in points.values())
    assert points["a", "job", "Pilot"] == {0.0}
    assert min(points["a", "job", "Writer"]) > max(points["a", "job", "writer"])
    assert min(points["a", "income", 3.0]) > 0 > max(points["a", "income", 30.0])
    for model in "ab":
        for c in ("income", "job", "noise"):
            assert abs(sum(r[f"{c}_points"] for r in scored if r.model == model and r.Customer_ID != "X")) < 1e-9


def test_numbers_are_counted_without_a_row_for_each(spark):
    values = [None, float("nan"), float("-inf"), -0.0, *range(40)] * 3
    rows = [("a", f"C{i}", dt.date(2023, 1, 1), v if v is None else float(v), None, i % 3 // 2) for i, v in enumerate(values)]
    counts = scorecard.value_counts_of(spark.createDataFrame(rows, "model string, Customer_ID string, loan_start_date date, income double, never double, default_flag int"))
    assert "Generate" not in counts._jdf.queryExecution().toString()
    found = counts.collect()
    assert sum(r.n for r in found) == 2 * len(rows) and sum(r.bad for r in found) == 2 * sum(r[-1] for r in rows)
    for r in found:
        missing = r.above is None
        held = [late for *_, v, never, late in rows for x in [v if r.feature == "income" else never]
                if (x is None or x != x if missing else x is not None and (r.above < x <= r.up_to or x == r.above == float("-inf")))]
        assert (r.n, r.bad) == (len(held), sum(held))


def test_main_reasons(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 1.0, 0.5), (0.0, -1.0, 3.0, 0.0), (0.0, 0.0, -1.0, 0.0)], "a_points double, b_points double, c_points double, d_points double")
    assert [tuple(r) for r in rows.select(*scorecard.main_reasons("abcd")).collect()] == [("b", "a", "c"), ("c", None, None), (None,) * 3]


def test_labels_known_before_equal_those_of_a_shortened_ledger(spark, odd):
    loans = clean_loans(tables.raw_loans(spark, odd)).cache()
    months = [dt.date(2023, m, 1) for m in range(7, 11)]
    known = backtest.labels_known_before(loans, months)
    want = Counter()
    for month in months:
        past = loans.where(F.col("snapshot_date") < F.lit(month))
        opened = applications_of(past).withColumnRenamed("application_date", "loan_start_date")
        labels = create_loan_labels(past).join(opened, ["Customer_ID", "loan_start_date"]).where(F.col("loan_start_date") < F.lit(month))
        want += Counter((month, *r) for r in labels.collect())
    assert Counter(map(tuple, known.collect())) == want and len(want) > 100


def test_scores_beat_chance(spark, sf001, tmp_path):
    scored = scorecard.credit_scorecard(spark, sf001, str(tmp_path)).select("score", "default_flag").collect()
    bad, good = ([r.score for r in scored if r.default_flag == flag] for flag in (1, 0))
    assert sum((b > g) + (b == g) / 2 for b in bad for g in good) / len(bad) / len(good) >= 0.6
