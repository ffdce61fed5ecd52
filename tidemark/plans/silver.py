"""Silver layer: the four raw loan-book tables, deduplicated and cleaned.

Each table is deduplicated on its raw key text (NULL equals NULL; case and
spaces count). The survivor is the row that comes first when the other raw
columns are sorted in table order, ascending, NULLs last, which makes every run
give the same rows. Then dates are parsed and dirty columns repaired in one
projection (rule sets in :mod:`tidemark.plans.rules`). Two spellings of one
date are different raw keys, so both rows survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.cleaning import apply_rule_set, clean_by_name
from tidemark.plans import rules, sqltext
from tidemark.sources import tables
from tidemark.sources.files import parquet_overwrite, parquet_scan


def clean_clickstream(raw: DataFrame) -> DataFrame:
    """Dedup on (Customer_ID, snapshot_date text), parse the date, zero-fill ``fe_*``."""
    return apply_rule_set(raw, rules.CLICKSTREAM)


def clean_attributes(raw: DataFrame) -> DataFrame:
    """Dedup, repair Age and Occupation, append ``SSN_valid``."""
    return apply_rule_set(raw, rules.ATTRIBUTES)


def clean_financials(raw: DataFrame) -> DataFrame:
    """Dedup and repair, cap and cast the dirty financial columns."""
    return apply_rule_set(raw, rules.FINANCIALS)


def clean_loans(raw: DataFrame) -> DataFrame:
    """Dedup on (loan_id, snapshot_date text), parse both dates, cast the amounts."""
    return apply_rule_set(raw, rules.LOANS)


def clean_table(raw: DataFrame, table: str, date_format: str | None = None) -> DataFrame:
    """Apply the rule set of ``table`` (clickstream, attributes, financials or
    loans); an unknown name returns the input unchanged. ``date_format``
    declares how the dates are written, such as ``M/d/yy``."""
    return clean_by_name(raw, table, rules.RULE_SETS, date_format)


def _write(spark: SparkSession, df: DataFrame, job: str, table: str, out: str | None) -> DataFrame:
    if out is None:
        return tables.written(df, job)
    parquet_overwrite(df, f"{out}/{table}")
    return parquet_scan(spark, f"{out}/{table}")


def silver_loans(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the raw ledger in ``folder`` and write it as the silver loans table."""
    return _write(spark, clean_loans(tables.raw_loans(spark, folder)), "silver", "loans", out)


def silver_clickstream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the raw clickstream in ``folder`` and write the silver table."""
    return _write(spark, clean_clickstream(tables.raw_clickstream(spark, folder)), "silver", "clickstream", out)


def silver_attributes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the raw attributes in ``folder`` and write the silver table."""
    return _write(spark, clean_attributes(tables.raw_attributes(spark, folder)), "silver", "attributes", out)


def silver_financials(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the raw financials in ``folder`` and write the silver table."""
    return _write(spark, clean_financials(tables.raw_financials(spark, folder)), "silver", "financials", out)


# SQL statement (DuckDB) of the four silver tables over the raw tables.
SILVER_LOANS_SQL = f"WITH {sqltext.SILVER_LOANS_CTE} SELECT * FROM silver_loans"
SILVER_CLICKSTREAM_SQL = f"WITH {sqltext.SILVER_CLICKSTREAM_CTE} SELECT * FROM silver_clickstream"
SILVER_ATTRIBUTES_SQL = f"WITH {sqltext.SILVER_ATTRIBUTES_CTE} SELECT * FROM silver_attributes"
SILVER_FINANCIALS_SQL = f"WITH {sqltext.SILVER_FINANCIALS_CTE} SELECT * FROM silver_financials"
