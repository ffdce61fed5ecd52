"""Cleaning rule sets of the four loan-book tables.

Every loan-specific name, threshold and pattern of the cleaning step lives
here as data; the operators in :mod:`tidemark.operators.cleaning` apply them.
"Strip" means deleting every underscore before the cast. Casts are lenient
(junk gives NULL) and an int cast drops the fraction.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.functions.casts import lenient_cast, strip_and_cast
from tidemark.functions.rules import (
    cap_upper,
    duration_to_months,
    fill_nulls,
    null_outside_range,
    pattern_flag,
    replace_above,
    replace_matching,
    replace_sentinel,
)
from tidemark.operators.cleaning import RuleSet

# Identity numbers: three digits, two digits, four digits, joined by hyphens.
SSN_PATTERN = r"^\d{3}-\d{2}-\d{4}\z"
# Payment behaviour junk: made only of digits and the characters !@#$%^&*.
BEHAVIOUR_JUNK_PATTERN = r"^[!@#\$%\^&\*\d]+\z"
# Placeholders that mean "not known".
OCCUPATION_PLACEHOLDER = "_______"
CREDIT_MIX_PLACEHOLDER = "_"
MIN_PAYMENT_PLACEHOLDER = "NM"
UNKNOWN = "Unknown"
# Age repair: valid range and the value imputed for missing or invalid ages.
AGE_RANGE = (18, 100)
AGE_DEFAULT = 35
# Count caps: loans above 15 become 15, inquiries above 20 become 20, and more
# than 20 credit cards is treated as an entry error replaced by a typical 5.
LOAN_COUNT_CAP = 15
INQUIRY_CAP = 20
CARD_LIMIT, CARD_TYPICAL = 20, 5

INT, DOUBLE = "int", "double"


def _strip(to):
    return lambda c, t: strip_and_cast(c, to, t)


def _cast(to):
    return lambda c, t: lenient_cast(c, to, t)


CLICKSTREAM = RuleSet(
    name="clickstream",
    keys=("Customer_ID", "snapshot_date"),
    dates=("snapshot_date",),
    prefix_fills={"fe_": 0},
)

ATTRIBUTES = RuleSet(
    name="attributes",
    keys=("Customer_ID", "snapshot_date"),
    dates=("snapshot_date",),
    rules={
        "Age": lambda c, t: fill_nulls(
            null_outside_range(strip_and_cast(c, INT, t), *AGE_RANGE), AGE_DEFAULT
        ),
        "Occupation": lambda c, t: replace_sentinel(c, OCCUPATION_PLACEHOLDER, UNKNOWN),
    },
    appended={"SSN_valid": lambda df: pattern_flag(F.col("SSN"), SSN_PATTERN)},
)

FINANCIALS = RuleSet(
    name="financials",
    keys=("Customer_ID", "snapshot_date"),
    dates=("snapshot_date",),
    rules={
        "Annual_Income": _strip(DOUBLE),
        "Monthly_Inhand_Salary": _cast(DOUBLE),
        "Num_Bank_Accounts": lambda c, t: fill_nulls(lenient_cast(c, INT, t), 0),
        "Num_Credit_Card": lambda c, t: replace_above(lenient_cast(c, INT, t), CARD_LIMIT, CARD_TYPICAL),
        "Interest_Rate": _cast(DOUBLE),
        "Num_of_Loan": lambda c, t: cap_upper(strip_and_cast(c, INT, t), LOAN_COUNT_CAP),
        "Delay_from_due_date": _cast(DOUBLE),
        "Num_of_Delayed_Payment": _strip(INT),
        "Changed_Credit_Limit": _strip(DOUBLE),
        "Num_Credit_Inquiries": lambda c, t: cap_upper(lenient_cast(c, DOUBLE, t), float(INQUIRY_CAP)),
        "Credit_Mix": lambda c, t: replace_sentinel(c, CREDIT_MIX_PLACEHOLDER, UNKNOWN),
        # Not stripped: a trailing underscore makes these NULL.
        "Outstanding_Debt": _cast(DOUBLE),
        "Credit_Utilization_Ratio": _cast(DOUBLE),
        "Payment_of_Min_Amount": lambda c, t: replace_sentinel(c, MIN_PAYMENT_PLACEHOLDER, UNKNOWN),
        "Total_EMI_per_month": _cast(DOUBLE),
        "Amount_invested_monthly": _strip(DOUBLE),
        "Payment_Behaviour": lambda c, t: replace_matching(c, BEHAVIOUR_JUNK_PATTERN, UNKNOWN),
        "Monthly_Balance": _cast(DOUBLE),
    },
    optional=frozenset(
        {
            "Interest_Rate",
            "Delay_from_due_date",
            "Outstanding_Debt",
            "Credit_Utilization_Ratio",
            "Monthly_Balance",
        }
    ),
    appended={"Credit_History_Age_Months": lambda df: duration_to_months(F.col("Credit_History_Age"))},
    dropped=("Credit_History_Age",),
)

LOANS = RuleSet(
    name="loans",
    keys=("loan_id", "snapshot_date"),
    dates=("loan_start_date", "snapshot_date"),
    rules={
        "tenure": _cast(DOUBLE),
        "installment_num": _cast(DOUBLE),
        "loan_amt": _cast(DOUBLE),
        "due_amt": lambda c, t: fill_nulls(lenient_cast(c, DOUBLE, t), 0.0),
        "paid_amt": lambda c, t: fill_nulls(lenient_cast(c, DOUBLE, t), 0.0),
        "overdue_amt": lambda c, t: fill_nulls(lenient_cast(c, DOUBLE, t), 0.0),
        "balance": lambda c, t: fill_nulls(lenient_cast(c, DOUBLE, t), 0.0),
    },
    optional=frozenset(
        {"tenure", "installment_num", "loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"}
    ),
)

RULE_SETS = {r.name: r for r in (CLICKSTREAM, ATTRIBUTES, FINANCIALS, LOANS)}
