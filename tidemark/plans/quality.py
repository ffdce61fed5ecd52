"""Data-quality reports over the raw and cleaned loan-book tables.

These jobs explain what the cleaning and point-in-time steps do to the data:
repeated keys and conflicting versions, unparsable dates, values that a cast
turns into NULL, late arrivals, ledger gaps, restated principals, customer IDs
that do not match between feeds, and applications that drop out of the feature
store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import month_start, parse_date
from tidemark.operators.asof import latest_snapshot_dates
from tidemark.operators.cleaning import rule_expressions
from tidemark.operators.dedup import dedup_by_key, repeat_rows
from tidemark.operators.graph import connected_components
from tidemark.operators.profile import duplicate_summary, parse_audit, unpivot_row, value_counts
from tidemark.plans import rules, sqltext
from tidemark.plans.features import KEY, applications_of, feature_store_of
from tidemark.plans.labels import create_loan_labels
from tidemark.plans.silver import clean_attributes, clean_clickstream, clean_financials, clean_loans
from tidemark.sources import tables

# Raw tables with the raw key of each; the ledger is keyed by loan, the others by customer.
RAW_KEYS = {
    "lms_loan_daily": ("loan_id", "snapshot_date"),
    "feature_clickstream": ("Customer_ID", "snapshot_date"),
    "features_attributes": ("Customer_ID", "snapshot_date"),
    "features_financials": ("Customer_ID", "snapshot_date"),
}
REJECT_REPEAT, REJECT_CONFLICT = "repeat", "conflict"
# A ledger row is late when it lands this many days or more after its snapshot date.
LATE_AFTER_DAYS = 20


def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: tables.raw_table(spark, folder, name) for name in RAW_KEYS}


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table: rows, distinct keys, repeated keys, exact repeats and conflicting keys."""
    parts = [
        duplicate_summary(df, RAW_KEYS[name]).select(F.lit(name).alias("table"), "*")
        for name, df in _raw(spark, folder).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def date_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw date column: rows, NULLs, unparsable texts and the parsed date range."""
    audited = [(name, "snapshot_date") for name in RAW_KEYS] + [("lms_loan_daily", "loan_start_date")]
    raw = _raw(spark, folder)
    parts = []
    for table, column in audited:
        df = raw[table]
        parsed = parse_date(F.col(column), df.schema[column].dataType)
        parts.append(
            parse_audit(df, column, parsed).select(F.lit(table).alias("table"), F.lit(column).alias("column"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


# Financial columns whose cast may lose values, each with the silver column holding the result.
CAST_AUDIT_COLUMNS = [
    ("Annual_Income", "Annual_Income"),
    ("Monthly_Inhand_Salary", "Monthly_Inhand_Salary"),
    ("Num_Credit_Card", "Num_Credit_Card"),
    ("Interest_Rate", "Interest_Rate"),
    ("Num_of_Loan", "Num_of_Loan"),
    ("Delay_from_due_date", "Delay_from_due_date"),
    ("Num_of_Delayed_Payment", "Num_of_Delayed_Payment"),
    ("Changed_Credit_Limit", "Changed_Credit_Limit"),
    ("Num_Credit_Inquiries", "Num_Credit_Inquiries"),
    ("Outstanding_Debt", "Outstanding_Debt"),
    ("Credit_Utilization_Ratio", "Credit_Utilization_Ratio"),
    ("Total_EMI_per_month", "Total_EMI_per_month"),
    ("Amount_invested_monthly", "Amount_invested_monthly"),
    ("Monthly_Balance", "Monthly_Balance"),
    ("snapshot_date", "snapshot_date"),
    ("Credit_History_Age", "Credit_History_Age_Months"),
]


def financials_cast_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per financial column: surviving rows with a raw value, and how many of
    those the cleaning rules turn into NULL."""
    raw = tables.raw_financials(spark, folder)
    survivors = dedup_by_key(raw, rules.FINANCIALS.keys)
    paired = survivors.select(
        *[F.col(c).alias(f"raw__{c}") for c in survivors.columns],
        *rule_expressions(survivors, rules.FINANCIALS),
    )
    aggs = []
    for i, (r, s) in enumerate(CAST_AUDIT_COLUMNS):
        present = F.col(f"raw__{r}").isNotNull()
        aggs += [F.count_if(present).alias(f"p{i}"), F.count_if(present & F.col(s).isNull()).alias(f"l{i}")]
    row = paired.agg(*aggs)
    entries = [(r, {"raw_present": F.col(f"p{i}"), "lost": F.col(f"l{i}")})
               for i, (r, _) in enumerate(CAST_AUDIT_COLUMNS)]
    return unpivot_row(row, entries, "column")


def feed_volume_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table and snapshot month (NULL for unparsable dates): rows and distinct customers."""
    parts = []
    for name, df in _raw(spark, folder).items():
        month = month_start(parse_date(F.col("snapshot_date"), df.schema["snapshot_date"].dataType))
        parts.append(df.select(F.lit(name).alias("table"), month.alias("month"), KEY))
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("table", "month")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(KEY).alias("customers"))
    )


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot month of the raw ledger: rows, rows landing 20 days or more
    after their snapshot date, and the largest whole-day delay."""
    raw = tables.raw_loans(spark, folder)
    snap = parse_date(F.col("snapshot_date"), raw.schema["snapshot_date"].dataType)
    dated = raw.select(snap.alias("snap"), F.to_date("load_ts").alias("landed")).where(F.col("snap").isNotNull())
    delay = F.datediff("landed", "snap")
    return dated.groupBy(month_start("snap").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay >= LATE_AFTER_DAYS).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def unmatched_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger customer IDs (exact text) missing from at least one snapshot table.

    One shuffle: every table contributes (Customer_ID, flags) rows that are
    pre-aggregated per map task and combined per customer.
    """
    raw = _raw(spark, folder)
    sources = ["feature_clickstream", "features_attributes", "features_financials"]
    parts = [raw["lms_loan_daily"].select(KEY, F.lit(1).alias("_ledger"), *[F.lit(0).alias(s) for s in sources])]
    for s in sources:
        parts.append(raw[s].select(KEY, F.lit(0).alias("_ledger"),
                                   *[F.lit(1 if t == s else 0).alias(t) for t in sources]))
    per = reduce(DataFrame.unionByName, parts).groupBy(KEY).agg(
        F.sum("_ledger").alias("ledger_rows"), *[F.max(s).alias(s) for s in sources]
    )
    return per.where((F.col("ledger_rows") > 0) & (F.least(*[F.col(s) for s in sources]) == 0)).select(
        KEY,
        (F.col("feature_clickstream") == 1).alias("in_clickstream"),
        (F.col("features_attributes") == 1).alias("in_attributes"),
        (F.col("features_financials") == 1).alias("in_financials"),
        F.col("ledger_rows").cast("bigint"),
    )


def rejects_of(raw: DataFrame, keys) -> DataFrame:
    """Raw rows that deduplication on ``keys`` drops, with a reason.

    Every row of a key except one copy of the survivor; ``repeat`` when the row
    equals the survivor in every column (NULL equals NULL), else ``conflict``.
    Identical rows are first counted as one version, so a block of repeats is
    expanded again only at the output.
    """
    keys = list(keys)
    cols = raw.columns
    versions = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    survivors = dedup_by_key(versions.drop("_n"), keys).select(*[F.col(c).alias(f"s__{c}") for c in cols])
    on = [versions[k].eqNullSafe(survivors[f"s__{k}"]) for k in keys]
    joined = versions.join(survivors, on, "inner")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"s__{c}")) for c in cols])
    copies = F.when(same, F.col("_n") - 1).otherwise(F.col("_n"))
    reason = F.when(same, F.lit(REJECT_REPEAT)).otherwise(F.lit(REJECT_CONFLICT))
    flagged = joined.select(*cols, reason.alias("reason"), copies.alias("_copies"))
    return repeat_rows(flagged, "_copies")


def silver_loans_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine table of the raw ledger rows that the silver dedup drops."""
    from tidemark.plans.silver import _write

    return _write(spark, rejects_of(tables.raw_loans(spark, folder), rules.LOANS.keys),
                  "quarantine", "loans_rejects", out)


def category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Value counts of the cleaned categorical columns (exact text; NULL is a value)."""
    attr = clean_attributes(tables.raw_attributes(spark, folder))
    fin = clean_financials(tables.raw_financials(spark, folder))
    return value_counts(attr, ["Occupation"]).unionByName(
        value_counts(fin, ["Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"])
    )


def ledger_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Loans whose ledger misses installments or lacks installment 0."""
    loans = clean_loans(tables.raw_loans(spark, folder)).where(F.col("installment_num").isNotNull())
    per = loans.groupBy("loan_id").agg(
        F.min("installment_num").alias("first_installment"),
        F.max("installment_num").alias("last_installment"),
        F.countDistinct("installment_num").alias("present"),
    )
    missing = (F.col("last_installment") - F.col("first_installment") + 1 - F.col("present")).cast("bigint")
    return per.select("*", missing.alias("missing")).where(
        (F.col("missing") > 0) | (F.col("first_installment") > 0)
    )


def loan_amount_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Loans carrying more than one distinct principal (NULL counts as a value)."""
    loans = clean_loans(tables.raw_loans(spark, folder))
    per = loans.groupBy("loan_id").agg(
        (F.countDistinct("loan_amt") + F.max(F.col("loan_amt").isNull().cast("int"))).cast("bigint").alias("amounts"),
        F.min("loan_amt").alias("min_amt"),
        F.max("loan_amt").alias("max_amt"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per.where(F.col("amounts") > 1)


def label_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Label-store keys shared by several label rows, and whether their labels disagree."""
    labels = create_loan_labels(clean_loans(tables.raw_loans(spark, folder)))
    per = labels.groupBy(KEY, "loan_start_date").agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.count_if(F.col("default_flag") == 1).alias("defaults"),
        (F.min("default_flag") != F.max("default_flag")).alias("mixed"),
    )
    return per.where(F.col("label_rows") > 1)


def application_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """For every dated application: which sources have a snapshot on or before its date."""
    spine = applications_of(clean_loans(tables.raw_loans(spark, folder))).where(
        F.col("application_date").isNotNull()
    )
    sources = {
        "clickstream": clean_clickstream(tables.raw_clickstream(spark, folder)),
        "attributes": clean_attributes(tables.raw_attributes(spark, folder)),
        "financials": clean_financials(tables.raw_financials(spark, folder)),
    }
    keys = {
        n: df.where(F.col(KEY).isNotNull() & F.col("snapshot_date").isNotNull()).select(KEY, "snapshot_date")
        for n, df in sources.items()
    }
    dates = latest_snapshot_dates(spine.where(F.col(KEY).isNotNull()), keys, KEY, "application_date")
    has = {n: F.col(n).isNotNull() for n in sources}
    return dates.select(
        KEY,
        "application_date",
        has["clickstream"].alias("has_clickstream"),
        has["attributes"].alias("has_attributes"),
        has["financials"].alias("has_financials"),
        (has["clickstream"] & has["attributes"] & has["financials"]).alias("in_feature_store"),
    )


def feature_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature-store row: days from each chosen snapshot to the loan start date."""
    spine = applications_of(clean_loans(tables.raw_loans(spark, folder))).where(
        F.col("application_date").isNotNull()
    )
    fs = feature_store_of(
        spine,
        clean_clickstream(tables.raw_clickstream(spark, folder)),
        clean_attributes(tables.raw_attributes(spark, folder)),
        clean_financials(tables.raw_financials(spark, folder)),
        with_dates=True,
    )
    return fs.select(
        KEY,
        "loan_start_date",
        F.datediff("loan_start_date", "click_date").alias("click_age_days"),
        F.datediff("loan_start_date", "attr_date").alias("attr_age_days"),
        F.datediff("loan_start_date", "fin_date").alias("fin_age_days"),
    )


__all__ = [
    "application_coverage",
    "category_profile",
    "date_parse_audit",
    "duplicate_key_report",
    "feature_staleness",
    "feed_volume_by_month",
    "financials_cast_audit",
    "label_key_conflicts",
    "late_rows_report",
    "ledger_gaps",
    "loan_amount_restatements",
    "rejects_of",
    "silver_loans_rejects",
    "unmatched_customers",
]


# ---- SQL statements (DuckDB) over the raw tables --------------------------------------------

def _dup_sql(table: str, keys: tuple[str, ...]) -> str:
    k = ", ".join(keys)
    return (
        f"(WITH v AS (SELECT *, count(*) AS n__ FROM {table} GROUP BY ALL), "
        f"k AS (SELECT {k}, sum(n__) AS r, count(*) AS v FROM v GROUP BY {k}) "
        f"SELECT '{table}' AS \"table\", CAST(coalesce(sum(r), 0) AS BIGINT) AS rows, count(*) AS distinct_keys, "
        "count_if(r > 1) AS repeated_keys, CAST(coalesce(sum(r) - sum(v), 0) AS BIGINT) AS exact_repeats, "
        "count_if(v > 1) AS conflicting_keys FROM k)"
    )


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(_dup_sql(t, k) for t, k in RAW_KEYS.items())

DATE_PARSE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", count(*) AS rows, count_if({c} IS NULL) AS null_values, "
    f"count_if({c} IS NOT NULL AND ({sqltext.date_sql(c)}) IS NULL) AS bad_values, "
    f"min({sqltext.date_sql(c)}) AS min_date, max({sqltext.date_sql(c)}) AS max_date FROM {t}"
    for t, c in [(n, "snapshot_date") for n in RAW_KEYS] + [("lms_loan_daily", "loan_start_date")]
)

FINANCIALS_CAST_AUDIT_SQL = (
    "WITH " + sqltext.SILVER_FINANCIALS_CTE.replace(
        "silver_financials AS (SELECT Customer_ID, ",
        "silver_financials AS (SELECT "
        + ", ".join(f"fin_dedup__.{r} AS raw__{r}" for r, _ in CAST_AUDIT_COLUMNS)
        + ", Customer_ID, ",
    )
    + " "
    + " UNION ALL ".join(
        f"SELECT '{r}' AS \"column\", count_if(raw__{r} IS NOT NULL) AS raw_present, "
        f"count_if(raw__{r} IS NOT NULL AND {s} IS NULL) AS lost FROM silver_financials"
        for r, s in CAST_AUDIT_COLUMNS
    )
)

FEED_VOLUME_BY_MONTH_SQL = (
    "SELECT \"table\", month, count(*) AS rows, count(DISTINCT Customer_ID) AS customers FROM ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS \"table\", CAST(date_trunc('month', {sqltext.date_sql('snapshot_date')}) AS DATE) "
        f"AS month, Customer_ID FROM {t}"
        for t in RAW_KEYS
    )
    + ") GROUP BY ALL"
)

LATE_ROWS_REPORT_SQL = (
    "SELECT CAST(date_trunc('month', snap) AS DATE) AS month, count(*) AS rows, "
    "count_if(CAST(load_ts AS DATE) - snap >= 20) AS late_rows, "
    "CAST(max(CAST(load_ts AS DATE) - snap) AS INTEGER) AS max_delay_days "
    f"FROM (SELECT {sqltext.date_sql('snapshot_date')} AS snap, load_ts FROM lms_loan_daily) "
    "WHERE snap IS NOT NULL GROUP BY 1"
)

UNMATCHED_CUSTOMERS_SQL = (
    "SELECT * FROM (SELECT l.Customer_ID, "
    "l.Customer_ID IN (SELECT Customer_ID FROM feature_clickstream) AS in_clickstream, "
    "l.Customer_ID IN (SELECT Customer_ID FROM features_attributes) AS in_attributes, "
    "l.Customer_ID IN (SELECT Customer_ID FROM features_financials) AS in_financials, "
    "l.ledger_rows FROM (SELECT Customer_ID, count(*) AS ledger_rows FROM lms_loan_daily GROUP BY 1) l) "
    "WHERE NOT (in_clickstream AND in_attributes AND in_financials)"
)

_LOAN_OTHERS = [c for c in sqltext.LOAN_RAW if c not in ("loan_id", "snapshot_date")]
SILVER_LOANS_REJECTS_SQL = (
    "WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in _LOAN_OTHERS)
    + ") AS rn__ FROM lms_loan_daily), s AS (SELECT * FROM numbered WHERE rn__ = 1) SELECT "
    + ", ".join(f"n.{c}" for c in sqltext.LOAN_RAW)
    + ", CASE WHEN "
    + " AND ".join(f"n.{c} IS NOT DISTINCT FROM s.{c}" for c in sqltext.LOAN_RAW)
    + " THEN 'repeat' ELSE 'conflict' END AS reason FROM numbered n JOIN s "
    "ON n.loan_id IS NOT DISTINCT FROM s.loan_id AND n.snapshot_date IS NOT DISTINCT FROM s.snapshot_date "
    "WHERE n.rn__ > 1"
)

CATEGORY_PROFILE_SQL = (
    f"WITH {sqltext.SILVER_ATTRIBUTES_CTE}, {sqltext.SILVER_FINANCIALS_CTE} "
    "SELECT 'Occupation' AS \"column\", Occupation AS value, count(*) AS rows FROM silver_attributes GROUP BY 2 "
    + " ".join(
        f"UNION ALL SELECT '{c}', {c}, count(*) FROM silver_financials GROUP BY 2"
        for c in ("Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour")
    )
)

LEDGER_GAPS_SQL = (
    f"WITH {sqltext.SILVER_LOANS_CTE} SELECT * FROM (SELECT loan_id, min(installment_num) AS first_installment, "
    "max(installment_num) AS last_installment, count(DISTINCT installment_num) AS present, "
    "CAST(max(installment_num) - min(installment_num) + 1 - count(DISTINCT installment_num) AS BIGINT) AS missing "
    "FROM silver_loans WHERE installment_num IS NOT NULL GROUP BY loan_id) "
    "WHERE missing > 0 OR first_installment > 0"
)

LOAN_AMOUNT_RESTATEMENTS_SQL = (
    f"WITH {sqltext.SILVER_LOANS_CTE} SELECT * FROM (SELECT loan_id, "
    "count(DISTINCT loan_amt) + max(CASE WHEN loan_amt IS NULL THEN 1 ELSE 0 END) AS amounts, "
    "min(loan_amt) AS min_amt, max(loan_amt) AS max_amt, count(*) AS rows FROM silver_loans GROUP BY loan_id) "
    "WHERE amounts > 1"
)

LABEL_KEY_CONFLICTS_SQL = (
    f"WITH {sqltext.SILVER_LOANS_CTE}, {sqltext.LABEL_STORE_CTE} SELECT Customer_ID, loan_start_date, "
    "count(*) AS label_rows, count_if(default_flag = 1) AS defaults, min(default_flag) <> max(default_flag) AS mixed "
    "FROM label_store GROUP BY ALL HAVING count(*) > 1"
)

APPLICATION_COVERAGE_SQL = (
    f"WITH {sqltext.SILVER_ALL_CTE}, {sqltext.APPLICATIONS_CTE} SELECT *, "
    "has_clickstream AND has_attributes AND has_financials AS in_feature_store FROM ("
    "SELECT a.Customer_ID, a.application_date, "
    + ", ".join(
        f"EXISTS (SELECT 1 FROM silver_{t} s WHERE s.Customer_ID = a.Customer_ID "
        f"AND s.snapshot_date <= a.application_date) AS has_{t}"
        for t in ("clickstream", "attributes", "financials")
    )
    + " FROM applications a WHERE a.application_date IS NOT NULL)"
)

FEATURE_STALENESS_SQL = (
    f"WITH {sqltext.SILVER_ALL_CTE}, {sqltext.APPLICATIONS_CTE}, {sqltext.FEATURE_STORE_CTE} "
    "SELECT Customer_ID, loan_start_date, CAST(loan_start_date - click_date AS INTEGER) AS click_age_days, "
    "CAST(loan_start_date - attr_date AS INTEGER) AS attr_age_days, "
    "CAST(loan_start_date - fin_date AS INTEGER) AS fin_age_days FROM feature_store_raw__"
)


def ssn_linked_of(silver_attributes: DataFrame) -> DataFrame:
    """Customers linked through shared well-formed identity numbers, in groups of two or more."""
    edges = silver_attributes.where(F.col("SSN_valid") == 1).select(KEY, "SSN")
    groups = connected_components(edges, KEY, "SSN")
    sized = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sized.where(F.col("group_size") >= 2), "component").select(
        KEY, F.col("component").alias("group_id"), "group_size"
    )


def ssn_linked_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Identity-resolution check: groups of customers sharing well-formed identity numbers."""
    return ssn_linked_of(clean_attributes(tables.raw_attributes(spark, folder)))
