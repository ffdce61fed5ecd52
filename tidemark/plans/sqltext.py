"""SQL statements (DuckDB dialect) for the silver tables, shared by the plan modules.

Each plan module states in SQL what its query returns, as an independent check
of the DataFrame code: the tests run the SQL in DuckDB over the same raw
tables and compare. These fragments are common table expressions that give
the four silver tables; they write the cleaning rules out longhand instead of
reusing the Python rule sets.
"""

from __future__ import annotations


def date_sql(col: str) -> str:
    """The library's date rule in SQL: yyyy-m[m][-d[d][ time]] or NULL."""
    return (
        f"CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T].*)?)?$') THEN "
        f"try_cast(regexp_extract({col}, '^([0-9]{{4}})', 1) || '-' || "
        f"lpad(regexp_extract({col}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), 2, '0') || '-' || "
        f"lpad(coalesce(nullif(regexp_extract({col}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), ''), '1'), 2, '0') "
        f"AS DATE) END"
    )


def int_sql(text: str) -> str:
    """Lenient text to int: a decimal number with its fraction dropped, else NULL."""
    t = f"trim({text})"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]*)$') THEN "
        f"try_cast(regexp_extract({t}, '^([+-]?)', 1) || '0' || regexp_extract({t}, '^[+-]?([0-9]*)', 1) AS INTEGER) END"
    )


def double_sql(text: str) -> str:
    """Lenient text to double; an underscore anywhere makes the value NULL."""
    return f"CASE WHEN strpos({text}, '_') = 0 THEN try_cast(trim({text}) AS DOUBLE) END"


def strip_sql(text: str) -> str:
    return f"replace({text}, '_', '')"


def first_row_sql(table: str, keys: list[str], others: list[str], alias: str) -> str:
    """CTE: one row per key, the first in the order of ``others``, ascending, NULLs last."""
    order = ", ".join(f"{c} ASC NULLS LAST" for c in others)
    return (
        f"{alias} AS (SELECT * EXCLUDE (rn__) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {', '.join(keys)} ORDER BY {order}) AS rn__ FROM {table}) WHERE rn__ = 1)"
    )


LOAN_RAW = [
    "loan_id", "Customer_ID", "loan_start_date", "tenure", "installment_num", "loan_amt",
    "due_amt", "paid_amt", "overdue_amt", "balance", "snapshot_date", "load_ts",
]
CLICK_RAW = ["Customer_ID", "snapshot_date"] + [f"fe_{i}" for i in range(1, 21)] + ["load_ts"]
ATTR_RAW = ["Customer_ID", "Name", "Age", "SSN", "Occupation", "snapshot_date"]
FIN_RAW = [
    "Customer_ID", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
    "Interest_Rate", "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment",
    "Changed_Credit_Limit", "Num_Credit_Inquiries", "Credit_Mix", "Outstanding_Debt",
    "Credit_Utilization_Ratio", "Credit_History_Age", "Payment_of_Min_Amount", "Total_EMI_per_month",
    "Amount_invested_monthly", "Payment_Behaviour", "Monthly_Balance", "snapshot_date",
]


def _others(cols: list[str], keys: list[str]) -> list[str]:
    return [c for c in cols if c not in keys]


SILVER_LOANS_CTE = (
    first_row_sql("lms_loan_daily", ["loan_id", "snapshot_date"],
                  _others(LOAN_RAW, ["loan_id", "snapshot_date"]), "loans_dedup__")
    + ", silver_loans AS (SELECT loan_id, Customer_ID, "
    + date_sql("loan_start_date") + " AS loan_start_date, "
    + "CAST(tenure AS DOUBLE) AS tenure, CAST(installment_num AS DOUBLE) AS installment_num, "
    + "CAST(loan_amt AS DOUBLE) AS loan_amt, coalesce(CAST(due_amt AS DOUBLE), 0.0) AS due_amt, "
    + "coalesce(CAST(paid_amt AS DOUBLE), 0.0) AS paid_amt, "
    + "coalesce(CAST(overdue_amt AS DOUBLE), 0.0) AS overdue_amt, "
    + "coalesce(CAST(balance AS DOUBLE), 0.0) AS balance, "
    + date_sql("snapshot_date") + " AS snapshot_date, load_ts FROM loans_dedup__)"
)

SILVER_CLICKSTREAM_CTE = (
    first_row_sql("feature_clickstream", ["Customer_ID", "snapshot_date"],
                  _others(CLICK_RAW, ["Customer_ID", "snapshot_date"]), "click_dedup__")
    + ", silver_clickstream AS (SELECT Customer_ID, " + date_sql("snapshot_date") + " AS snapshot_date, "
    + ", ".join(f"coalesce(fe_{i}, 0) AS fe_{i}" for i in range(1, 21))
    + ", load_ts FROM click_dedup__)"
)

_AGE = int_sql(strip_sql("Age"))
SILVER_ATTRIBUTES_CTE = (
    first_row_sql("features_attributes", ["Customer_ID", "snapshot_date"],
                  _others(ATTR_RAW, ["Customer_ID", "snapshot_date"]), "attr_dedup__")
    + ", silver_attributes AS (SELECT Customer_ID, Name, "
    + f"coalesce(CASE WHEN ({_AGE}) BETWEEN 18 AND 100 THEN ({_AGE}) END, 35) AS Age, SSN, "
    + "CASE WHEN Occupation = '_______' THEN 'Unknown' ELSE Occupation END AS Occupation, "
    + date_sql("snapshot_date") + " AS snapshot_date, "
    + "CASE WHEN regexp_matches(SSN, '^[0-9]{3}-[0-9]{2}-[0-9]{4}$') THEN 1 ELSE 0 END AS SSN_valid "
    + "FROM attr_dedup__)"
)

_NUM_OF_LOAN = int_sql(strip_sql("Num_of_Loan"))
_CARDS = "CAST(Num_Credit_Card AS INTEGER)"
_INQ = "CAST(Num_Credit_Inquiries AS DOUBLE)"
_YEARS = "try_cast(nullif(regexp_extract(Credit_History_Age, '([0-9]+) Years', 1), '') AS BIGINT)"
_MONTHS = "try_cast(nullif(regexp_extract(Credit_History_Age, '([0-9]+) Months', 1), '') AS BIGINT)"
SILVER_FINANCIALS_CTE = (
    first_row_sql("features_financials", ["Customer_ID", "snapshot_date"],
                  _others(FIN_RAW, ["Customer_ID", "snapshot_date"]), "fin_dedup__")
    + ", silver_financials AS (SELECT Customer_ID, "
    + double_sql(strip_sql("Annual_Income")) + " AS Annual_Income, "
    + "CAST(Monthly_Inhand_Salary AS DOUBLE) AS Monthly_Inhand_Salary, "
    + "coalesce(CAST(Num_Bank_Accounts AS INTEGER), 0) AS Num_Bank_Accounts, "
    + f"CASE WHEN {_CARDS} > 20 THEN 5 ELSE {_CARDS} END AS Num_Credit_Card, "
    + "CAST(Interest_Rate AS DOUBLE) AS Interest_Rate, "
    + f"CASE WHEN ({_NUM_OF_LOAN}) > 15 THEN 15 ELSE ({_NUM_OF_LOAN}) END AS Num_of_Loan, "
    + "CAST(Delay_from_due_date AS DOUBLE) AS Delay_from_due_date, "
    + int_sql(strip_sql("Num_of_Delayed_Payment")) + " AS Num_of_Delayed_Payment, "
    + double_sql(strip_sql("Changed_Credit_Limit")) + " AS Changed_Credit_Limit, "
    + f"CASE WHEN {_INQ} > 20 OR isnan({_INQ}) THEN 20.0 ELSE {_INQ} END AS Num_Credit_Inquiries, "
    + "CASE WHEN Credit_Mix = '_' THEN 'Unknown' ELSE Credit_Mix END AS Credit_Mix, "
    + double_sql("Outstanding_Debt") + " AS Outstanding_Debt, "
    + "CAST(Credit_Utilization_Ratio AS DOUBLE) AS Credit_Utilization_Ratio, "
    + "CASE WHEN Payment_of_Min_Amount = 'NM' THEN 'Unknown' ELSE Payment_of_Min_Amount END AS Payment_of_Min_Amount, "
    + "CAST(Total_EMI_per_month AS DOUBLE) AS Total_EMI_per_month, "
    + double_sql(strip_sql("Amount_invested_monthly")) + " AS Amount_invested_monthly, "
    + "CASE WHEN regexp_matches(Payment_Behaviour, '^[!@#$%^&*0-9]+$') THEN 'Unknown' ELSE Payment_Behaviour END AS Payment_Behaviour, "
    + double_sql("Monthly_Balance") + " AS Monthly_Balance, "
    + date_sql("snapshot_date") + " AS snapshot_date, "
    + f"try_cast({_YEARS} * 12 + {_MONTHS} AS INTEGER) AS Credit_History_Age_Months "
    + "FROM fin_dedup__)"
)

FIN_SILVER = [
    "Customer_ID", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
    "Interest_Rate", "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment",
    "Changed_Credit_Limit", "Num_Credit_Inquiries", "Credit_Mix", "Outstanding_Debt",
    "Credit_Utilization_Ratio", "Payment_of_Min_Amount", "Total_EMI_per_month",
    "Amount_invested_monthly", "Payment_Behaviour", "Monthly_Balance", "snapshot_date",
    "Credit_History_Age_Months",
]
FIN_FEATURES = [c for c in FIN_SILVER if c not in ("Customer_ID", "snapshot_date")]
CLICK_SILVER = CLICK_RAW
ATTR_SILVER = ["Customer_ID", "Name", "Age", "SSN", "Occupation", "snapshot_date", "SSN_valid"]

RATIOS_SQL = (
    "CASE WHEN Annual_Income > 0 THEN Outstanding_Debt / Annual_Income ELSE 0.0 END AS debt_to_income_ratio, "
    "CASE WHEN Annual_Income > 0 THEN Total_EMI_per_month * 12 / Annual_Income ELSE 0.0 END AS loan_to_income_ratio, "
    "CASE WHEN Annual_Income > 0 THEN Amount_invested_monthly * 12 / Annual_Income ELSE 0.0 END AS investment_to_income_ratio, "
    "CASE WHEN Monthly_Inhand_Salary > 0 THEN Monthly_Balance / Monthly_Inhand_Salary ELSE 0.0 END AS balance_to_salary_ratio, "
    "CASE WHEN Monthly_Inhand_Salary > 0 THEN Total_EMI_per_month / Monthly_Inhand_Salary ELSE 0.0 END AS payment_stress_ratio"
)


def one_per_date_sql(silver: str, cols: list[str], alias: str) -> str:
    """CTE: one silver row per (Customer_ID, snapshot_date), NULL keys dropped, ties
    by the other columns in table order."""
    others = [c for c in cols if c not in ("Customer_ID", "snapshot_date")]
    inner = f"(SELECT * FROM {silver} WHERE Customer_ID IS NOT NULL AND snapshot_date IS NOT NULL)"
    return first_row_sql(inner, ["Customer_ID", "snapshot_date"], others, alias)


APPLICATIONS_CTE = (
    "applications AS (SELECT DISTINCT Customer_ID, loan_start_date AS application_date "
    "FROM silver_loans WHERE installment_num = 0)"
)

LABEL_STORE_CTE = (
    "loan_summary AS (SELECT loan_id, Customer_ID, loan_start_date, loan_amt, "
    "max(overdue_amt) AS max_overdue, sum(overdue_amt) AS total_overdue, "
    "max(installment_num) AS max_installment, CAST(count_if(overdue_amt > 0) AS BIGINT) AS num_overdue_payments "
    "FROM silver_loans GROUP BY ALL), "
    "label_store AS (SELECT Customer_ID, loan_start_date, "
    "CASE WHEN max_overdue > loan_amt * CAST(0.1 AS DOUBLE) OR num_overdue_payments >= 3 THEN 1 ELSE 0 END AS default_flag "
    "FROM loan_summary)"
)

_FE = ", ".join(f"c.fe_{i}" for i in range(1, 21))
_FIN = ", ".join(f"f.{c}" for c in FIN_FEATURES)
FEATURE_STORE_CTE = (
    one_per_date_sql("silver_clickstream", CLICK_SILVER, "click_one") + ", "
    + one_per_date_sql("silver_attributes", ATTR_SILVER, "attr_one") + ", "
    + one_per_date_sql("silver_financials", FIN_SILVER, "fin_one") + ", "
    + "feature_store_raw__ AS (SELECT a.Customer_ID, a.application_date AS loan_start_date, "
    + f"{_FE}, t.Age, t.Occupation, t.SSN_valid, {_FIN}, "
    + "c.snapshot_date AS click_date, t.snapshot_date AS attr_date, f.snapshot_date AS fin_date "
    + "FROM (SELECT * FROM applications WHERE application_date IS NOT NULL) a "
    + "ASOF JOIN click_one c ON a.Customer_ID = c.Customer_ID AND a.application_date >= c.snapshot_date "
    + "ASOF JOIN attr_one t ON a.Customer_ID = t.Customer_ID AND a.application_date >= t.snapshot_date "
    + "ASOF JOIN fin_one f ON a.Customer_ID = f.Customer_ID AND a.application_date >= f.snapshot_date), "
    + "feature_store AS (SELECT * EXCLUDE (click_date, attr_date, fin_date), " + RATIOS_SQL
    + " FROM feature_store_raw__)"
)

SILVER_ALL_CTE = ", ".join(
    [SILVER_LOANS_CTE, SILVER_CLICKSTREAM_CTE, SILVER_ATTRIBUTES_CTE, SILVER_FINANCIALS_CTE]
)
