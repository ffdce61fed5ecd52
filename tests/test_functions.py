"""Value-level cases of the column rules, with ANSI mode on and off.

All inputs are made-up dirty texts written for these tests (junk numbers, placeholder
strings, malformed dates and identity numbers); none comes from real records.
"""

import datetime as dt
import decimal
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tidemark.functions import (
    duration_to_months,
    exact_sum,
    guarded_ratio,
    lenient_cast,
    parse_date,
    strip_and_cast,
)
from tidemark.plans import rules
from tidemark.plans.silver import clean_attributes, clean_financials


def _one_col(spark, values, dtype=StringType()):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("x", dtype)]))


def _apply(spark, values, fn, dtype=StringType()):
    df = _one_col(spark, values, dtype)
    return [r[0] for r in df.select(fn(F.col("x"), dtype)).collect()]


def test_parse_date(spark, ansi):
    values = ["2023-01-05", "2023-1-5", "2023-01-05 10:00:00", "2023-01", "1/5/23", "2023/01/05",
              "2023-02-30", "", None, "2023", " 2023-01-05"]
    got = _apply(spark, values, parse_date)
    d = dt.date(2023, 1, 5)
    assert got == [d, d, d, dt.date(2023, 1, 1), None, None, None, None, None, None, None]


def test_int_cast_truncates_and_rejects_junk(spark, ansi):
    values = ["23", "23.7", "-5.9", ".5", "5.", "+3", "abc", "1e3", "", "99999999999", None, " 41.0 "]
    got = _apply(spark, values, lambda c, t: lenient_cast(c, "int", t))
    assert got == [23, 23, -5, 0, 5, 3, None, None, None, None, None, 41]


def test_strip_and_cast(spark, ansi):
    assert _apply(spark, ["52312.68_", "1_000", "1,000", "__10000__", "_"],
                  lambda c, t: strip_and_cast(c, "double", t)) == [52312.68, 1000.0, None, 10000.0, None]
    assert _apply(spark, ["4_", "-100", "8_"], lambda c, t: strip_and_cast(c, "int", t)) == [4, -100, 8]


def test_numeric_input_casts(spark, ansi):
    assert _apply(spark, [23.7, -1.5, None], lambda c, t: lenient_cast(c, "int", t), DoubleType()) == [23, -1, None]
    assert _apply(spark, [3, None], lambda c, t: lenient_cast(c, "double", t), IntegerType()) == [3.0, None]


def test_duration_to_months(spark, ansi):
    values = ["22 Years and 1 Months", "0 Years and 0 Months", "5 Years", "1 Year and 2 Months", "NA", None]
    got = _apply(spark, values, lambda c, t: duration_to_months(c))
    assert got == [265, 0, None, None, None, None]


def test_guarded_ratio(spark, ansi):
    df = spark.createDataFrame(
        [(50.0, 200.0), (-50.0, 200.0), (50.0, 0.0), (50.0, -1.0), (50.0, None), (None, None), (None, 200.0)],
        "n double, d double",
    )
    got = [r[0] for r in df.select(guarded_ratio("n", "d")).collect()]
    assert got == [0.25, -0.25, 0.0, 0.0, 0.0, 0.0, None]


def _attributes(spark, rows):
    # Invented attribute rows for the test; names and identity numbers are made up.
    schema = "Customer_ID string, Name string, Age string, SSN string, Occupation string, snapshot_date string"
    return spark.createDataFrame(rows, schema)


def test_attribute_rules(spark, ansi):
    ages = ["23_", "18", "100", "17", "101", "-500", "23.7", "abc", None]
    rows = [(f"C{i}", "N", a, "900-12-3456", "Writer", "2023-01-01") for i, a in enumerate(ages)]
    out = {r["Customer_ID"]: r for r in clean_attributes(_attributes(spark, rows)).collect()}
    assert [out[f"C{i}"]["Age"] for i in range(len(ages))] == [23, 18, 100, 35, 35, 35, 23, 35, 35]

    ssns = ["900-12-3456", "900123456", "900-12-34567", None]
    rows = [(f"S{i}", "N", "30", s, None, "2023-01-01") for i, s in enumerate(ssns)]
    out = {r["Customer_ID"]: r for r in clean_attributes(_attributes(spark, rows)).collect()}
    assert [out[f"S{i}"]["SSN_valid"] for i in range(len(ssns))] == [1, 0, 0, 0]

    occupations = ["_______", "______", "Writer", None]
    rows = [(f"O{i}", "N", "30", None, o, "2023-01-01") for i, o in enumerate(occupations)]
    out = {r["Customer_ID"]: r for r in clean_attributes(_attributes(spark, rows)).collect()}
    assert [out[f"O{i}"]["Occupation"] for i in range(4)] == ["Unknown", "______", "Writer", None]


FIN_COLUMNS = [
    ("Customer_ID", "string"), ("Annual_Income", "string"), ("Monthly_Inhand_Salary", "double"),
    ("Num_Bank_Accounts", "string"), ("Num_Credit_Card", "string"), ("Interest_Rate", "int"),
    ("Num_of_Loan", "string"), ("Delay_from_due_date", "int"), ("Num_of_Delayed_Payment", "string"),
    ("Changed_Credit_Limit", "string"), ("Num_Credit_Inquiries", "double"), ("Credit_Mix", "string"),
    ("Outstanding_Debt", "string"), ("Credit_Utilization_Ratio", "double"), ("Credit_History_Age", "string"),
    ("Payment_of_Min_Amount", "string"), ("Total_EMI_per_month", "double"), ("Amount_invested_monthly", "string"),
    ("Payment_Behaviour", "string"), ("Monthly_Balance", "string"), ("snapshot_date", "string"),
]


def _fin_row(cid, **values):
    row = {c: None for c, _ in FIN_COLUMNS}
    row.update({"Customer_ID": cid, "snapshot_date": "2023-01-01"})
    row.update(values)
    return tuple(row[c] for c, _ in FIN_COLUMNS)


@pytest.mark.parametrize(
    "column, cases",
    [
        ("Num_of_Loan", [("4_", 4), ("15", 15), ("16", 15), ("-100", -100), (None, None)]),
        ("Num_Bank_Accounts", [("-1", -1), ("1700", 1700), ("3_", 0), (None, 0)]),
        ("Num_Credit_Card", [("20", 20), ("21", 5), (None, None)]),
        ("Num_Credit_Inquiries", [(20.0, 20.0), (21.0, 20.0), (float("nan"), 20.0), (None, None)]),
        ("Num_of_Delayed_Payment", [("8_", 8), ("-2", -2), ("4000", 4000)]),
        ("Credit_Mix", [("_", "Unknown"), ("__", "__"), (None, None)]),
        ("Payment_Behaviour", [("#7!@4%", "Unknown"), ("123", "Unknown"), ("#7!a", "#7!a"), ("_", "_"), (None, None)]),
        ("Changed_Credit_Limit", [("_", None), ("-1.5", -1.5)]),
        ("Payment_of_Min_Amount", [("NM", "Unknown"), ("nm", "nm")]),
        ("Outstanding_Debt", [("809.98", 809.98), ("809.98_", None)]),
        ("Monthly_Balance", [("__-333__", None), ("-12.5", -12.5)]),
    ],
)
def test_financial_rules(spark, ansi, column, cases):
    schema = ", ".join(f"{c} {t}" for c, t in FIN_COLUMNS)
    rows = [_fin_row(f"C{i}", **{column: v}) for i, (v, _) in enumerate(cases)]
    out = {r["Customer_ID"]: r[column] for r in clean_financials(spark.createDataFrame(rows, schema)).collect()}
    assert [out[f"C{i}"] for i in range(len(cases))] == [want for _, want in cases]


def test_rule_sets_cover_all_tables():
    assert set(rules.RULE_SETS) == {"clickstream", "attributes", "financials", "loans"}


def test_exact_sum_ignores_order(spark, ansi):
    rnd = random.Random(4)
    values = [round(rnd.uniform(-1e6, 1e6), 2) for _ in range(5000)] + [None, 1e15, -1e15, 0.1, 0.2]
    want = float(sum(decimal.Decimal(repr(v)) for v in values if v is not None))
    for parts in (1, 3, 7):
        rnd.shuffle(values)
        df = spark.createDataFrame([(v,) for v in values], "v double").repartition(parts)
        assert df.agg(exact_sum("v")).first()[0] == want
    special = spark.createDataFrame([(1, float("nan")), (1, 2.0), (2, float("inf")), (2, 1.0), (3, None), (4, 1e300), (4, 1.0)], "k int, v double")
    got = {r.k: r.s for r in special.groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert math.isnan(got[1]) and (got[2], got[3], got[4]) == (math.inf, None, 1e300)
