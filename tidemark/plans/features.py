"""Point-in-time features of loan applications and the training table.

A loan application is a distinct (customer, loan start date) of ledger rows at
installment 0. For each application, every snapshot source contributes its
latest cleaned row dated on or before the application date (the same day
counts, no age limit; ties by the other silver columns in table order,
ascending, NULLs last). The feature store keeps the applications found in all
three sources, so no feature comes from a snapshot taken after the
application.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_date
from tidemark.functions.rules import guarded_ratio
from tidemark.operators.asof import AsofSource, asof_join, asof_join_many
from tidemark.operators.cleaning import filter_equals
from tidemark.operators.stores import attach_labels
from tidemark.plans import sqltext
from tidemark.plans.labels import create_loan_labels
from tidemark.plans.silver import (
    _write,
    clean_attributes,
    clean_clickstream,
    clean_financials,
    clean_loans,
    clean_table,
)
from tidemark.sources import tables

KEY = "Customer_ID"
# Attribute features; the personal columns Name and SSN never leave the silver layer.
ATTRIBUTE_FEATURES = ("Age", "Occupation", "SSN_valid")

# Affordability ratios: name -> (numerator, scale, denominator).
RATIOS = {
    "debt_to_income_ratio": ("Outstanding_Debt", 1, "Annual_Income"),
    "loan_to_income_ratio": ("Total_EMI_per_month", 12, "Annual_Income"),
    "investment_to_income_ratio": ("Amount_invested_monthly", 12, "Annual_Income"),
    "balance_to_salary_ratio": ("Monthly_Balance", 1, "Monthly_Inhand_Salary"),
    "payment_stress_ratio": ("Total_EMI_per_month", 1, "Monthly_Inhand_Salary"),
}


def ratio_columns() -> list[Column]:
    """The five guarded affordability ratios, in order."""
    return [guarded_ratio(n, d, s).alias(name) for name, (n, s, d) in RATIOS.items()]


def create_financial_ratios(df: DataFrame) -> DataFrame:
    """Append the five affordability ratios to a frame of financial columns."""
    return df.select("*", *ratio_columns())


def applications_of(silver_loans: DataFrame) -> DataFrame:
    """Distinct (Customer_ID, application_date) of ledger rows at installment 0.

    A NULL start date is kept as a value of its own; a loan without an
    installment-0 row adds nothing.
    """
    opening = filter_equals(silver_loans, "installment_num", 0)
    return opening.select(KEY, F.col("loan_start_date").alias("application_date")).distinct()


def _clickstream_columns(silver_click: DataFrame) -> list[str]:
    return [c for c in silver_click.columns if c.startswith("fe_")]


def _financial_columns(silver_fin: DataFrame) -> list[str]:
    return [c for c in silver_fin.columns if c not in (KEY, "snapshot_date")]


Fetch = Callable[[DataFrame], DataFrame]


def cleaned_at(raw: DataFrame, table: str) -> Fetch:
    """Cleaned rows of a raw snapshot table at wanted customers and dates; the others are dropped before cleaning."""
    day = parse_date("snapshot_date", raw.schema["snapshot_date"].dataType)

    def fetch(wanted: DataFrame) -> DataFrame:
        keys = wanted.select(F.col(KEY).alias("_wanted_key"), F.col("snapshot_date").alias("_wanted_date"))
        return clean_table(raw.join(keys, (F.col(KEY) == F.col("_wanted_key")) & (day == F.col("_wanted_date")), "left_semi"), table)

    return fetch


def feature_sources(
    click: DataFrame, attr: DataFrame, fin: DataFrame, with_dates: bool = False, fetch: Mapping[str, Fetch] | None = None
) -> list[AsofSource]:
    """The three snapshot sources of the feature store, with the columns each contributes.

    ``fetch`` has a :func:`cleaned_at` by source name where the sources are cleaned on the way.
    """
    found = {
        "clickstream": (click, _clickstream_columns(click), "click_date"),
        "attributes": (attr, list(ATTRIBUTE_FEATURES), "attr_date"),
        "financials": (fin, _financial_columns(fin), "fin_date"),
    }
    return [
        AsofSource(name, df, columns=columns, time_alias=date if with_dates else None, at=(fetch or {}).get(name))
        for name, (df, columns, date) in found.items()
    ]


def clickstream_features_of(spine: DataFrame, click: DataFrame, at: Fetch | None = None) -> DataFrame:
    """Clickstream ``fe_*`` counters as of each application."""
    return asof_join(spine, click, KEY, "application_date",
                     columns=_clickstream_columns(click), spine_unique=True, at=at)


def attribute_features_of(spine: DataFrame, attr: DataFrame, at: Fetch | None = None) -> DataFrame:
    """Age, Occupation and SSN_valid as of each application (no personal data)."""
    return asof_join(spine, attr, KEY, "application_date",
                     columns=list(ATTRIBUTE_FEATURES), spine_unique=True, at=at)


def financial_features_of(spine: DataFrame, fin: DataFrame, at: Fetch | None = None) -> DataFrame:
    """Financial columns as of each application, with the five ratios appended."""
    joined = asof_join(spine, fin, KEY, "application_date",
                       columns=_financial_columns(fin), spine_unique=True, at=at)
    return create_financial_ratios(joined)


def feature_store_of(
    spine: DataFrame, click: DataFrame, attr: DataFrame, fin: DataFrame, with_dates: bool = False,
    fetch: Mapping[str, Fetch] | None = None,
) -> DataFrame:
    """Applications found in all three sources with their features; the date
    column is named ``loan_start_date``. One window pass resolves the snapshot
    dates of all three sources at once."""
    joined = asof_join_many(spine, feature_sources(click, attr, fin, with_dates, fetch), KEY,
                            "application_date", how="inner", spine_unique=True)
    dates = ["click_date", "attr_date", "fin_date"] if with_dates else []
    features = [
        *_clickstream_columns(click),
        *ATTRIBUTE_FEATURES,
        *_financial_columns(fin),
    ]
    return joined.select(
        KEY,
        F.col("application_date").alias("loan_start_date"),
        *features,
        *ratio_columns(),
        *dates,
    )


def ml_ready_of(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Feature rows joined to every label row of the same customer and start date."""
    return attach_labels(features, labels, [KEY, "loan_start_date"])


# ---- jobs over a folder of raw tables -------------------------------------------------------


def _silver(spark: SparkSession, folder: str):
    return (
        clean_loans(tables.raw_loans(spark, folder)),
        clean_clickstream(tables.raw_clickstream(spark, folder)),
        clean_attributes(tables.raw_attributes(spark, folder)),
        clean_financials(tables.raw_financials(spark, folder)),
    )


def loan_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Spine of loan applications from the raw ledger in ``folder``."""
    return applications_of(clean_loans(tables.raw_loans(spark, folder)))


def _dated_spine(spark: SparkSession, folder: str) -> DataFrame:
    return loan_applications(spark, folder).where(F.col("application_date").isNotNull())


def clickstream_features(spark: SparkSession, folder: str) -> DataFrame:
    """Point-in-time clickstream counters of every application."""
    raw = tables.raw_clickstream(spark, folder)
    return clickstream_features_of(_dated_spine(spark, folder), clean_clickstream(raw), cleaned_at(raw, "clickstream"))


def attribute_features(spark: SparkSession, folder: str) -> DataFrame:
    """Point-in-time customer attributes of every application."""
    raw = tables.raw_attributes(spark, folder)
    return attribute_features_of(_dated_spine(spark, folder), clean_attributes(raw), cleaned_at(raw, "attributes"))


def financial_features(spark: SparkSession, folder: str) -> DataFrame:
    """Point-in-time financial snapshot and ratios of every application."""
    raw = tables.raw_financials(spark, folder)
    return financial_features_of(_dated_spine(spark, folder), clean_financials(raw), cleaned_at(raw, "financials"))


def financial_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """The five affordability ratios of every cleaned financial snapshot."""
    fin = clean_financials(tables.raw_financials(spark, folder))
    return fin.select(KEY, "snapshot_date", *ratio_columns())


def feature_store_frame(
    spark: SparkSession, folder: str, with_dates: bool = False, loans: DataFrame | None = None
) -> DataFrame:
    """The feature store of the raw tables in ``folder``, not written. ``loans``
    is the cleaned ledger when the caller already has it."""
    silver_loans, click, attr, fin = _silver(spark, folder)
    spine = applications_of(loans if loans is not None else silver_loans).where(
        F.col("application_date").isNotNull()
    )
    raw = {name: tables.raw_table(spark, folder, tables.RAW_TABLES[name]) for name in ("clickstream", "attributes", "financials")}
    return feature_store_of(spine, click, attr, fin, with_dates, {name: cleaned_at(df, name) for name, df in raw.items()})


def training_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The training table of the raw tables in ``folder``, not written.

    The cleaned ledger feeds both the labels and the application spine, so it
    is materialized once in the shared checkpoint folder.
    """
    loans = tables.checkpointed(clean_loans(tables.raw_loans(spark, folder)))
    return ml_ready_of(feature_store_frame(spark, folder, loans=loans), create_loan_labels(loans))


def feature_store(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build and write the point-in-time feature store."""
    return _write(spark, feature_store_frame(spark, folder), "gold", "feature_store", out)


def ml_ready_dataset(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the feature store and label store and write their join, the training table."""
    loans = tables.checkpointed(clean_loans(tables.raw_loans(spark, folder)))
    labels = _write(spark, create_loan_labels(loans), "gold", "label_store", out)
    features = _write(spark, feature_store_frame(spark, folder, loans=loans), "gold", "feature_store", out)
    return _write(spark, ml_ready_of(features, labels), "gold", "ml_ready_dataset", out)


# SQL statement (DuckDB) of the point-in-time features; the as-of step uses DuckDB's ASOF JOIN.
_ALL = f"{sqltext.SILVER_ALL_CTE}, {sqltext.APPLICATIONS_CTE}"
_FE = ", ".join(f"c.fe_{i}" for i in range(1, 21))
_FIN = ", ".join(f"f.{c}" for c in sqltext.FIN_FEATURES)
_DATED_APPS = "(SELECT * FROM applications WHERE application_date IS NOT NULL AND Customer_ID IS NOT NULL) a"
LOAN_APPLICATIONS_SQL = f"WITH {sqltext.SILVER_LOANS_CTE}, {sqltext.APPLICATIONS_CTE} SELECT * FROM applications"
CLICKSTREAM_FEATURES_SQL = (
    f"WITH {_ALL}, {sqltext.one_per_date_sql('silver_clickstream', sqltext.CLICK_SILVER, 'click_one')} "
    f"SELECT a.Customer_ID, a.application_date, {_FE} FROM {_DATED_APPS} ASOF JOIN click_one c "
    "ON a.Customer_ID = c.Customer_ID AND a.application_date >= c.snapshot_date"
)
ATTRIBUTE_FEATURES_SQL = (
    f"WITH {_ALL}, {sqltext.one_per_date_sql('silver_attributes', sqltext.ATTR_SILVER, 'attr_one')} "
    f"SELECT a.Customer_ID, a.application_date, t.Age, t.Occupation, t.SSN_valid FROM {_DATED_APPS} "
    "ASOF JOIN attr_one t ON a.Customer_ID = t.Customer_ID AND a.application_date >= t.snapshot_date"
)
FINANCIAL_FEATURES_SQL = (
    f"WITH {_ALL}, {sqltext.one_per_date_sql('silver_financials', sqltext.FIN_SILVER, 'fin_one')}, "
    f"j AS (SELECT a.Customer_ID, a.application_date, {_FIN} FROM {_DATED_APPS} "
    "ASOF JOIN fin_one f ON a.Customer_ID = f.Customer_ID AND a.application_date >= f.snapshot_date) "
    f"SELECT *, {sqltext.RATIOS_SQL} FROM j"
)
FINANCIAL_RATIOS_SQL = (
    f"WITH {sqltext.SILVER_FINANCIALS_CTE} SELECT Customer_ID, snapshot_date, {sqltext.RATIOS_SQL} "
    "FROM silver_financials"
)
FEATURE_STORE_SQL = f"WITH {_ALL}, {sqltext.FEATURE_STORE_CTE} SELECT * FROM feature_store"
ML_READY_DATASET_SQL = (
    f"WITH {_ALL}, {sqltext.LABEL_STORE_CTE}, {sqltext.FEATURE_STORE_CTE} "
    "SELECT f.*, l.default_flag FROM feature_store f JOIN label_store l "
    "ON f.Customer_ID = l.Customer_ID AND f.loan_start_date = l.loan_start_date"
)
