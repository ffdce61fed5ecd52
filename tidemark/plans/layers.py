"""Bronze, silver and gold layer jobs of the loan-book pipeline.

Layout under an output root: ``<root>/<layer>/<table>``, one versioned Parquet
table each (:mod:`tidemark.sources.versions`). Every job replaces the tables it
owns and never appends. A new table counts once it is complete, so a job that
stops part-way leaves each table as it was or as it should be, and a rerun
leaves the tables of one clean run.

CSV lines that don't fit their schema land in ``<root>/quarantine/<table>``.
Reports take the row counts from the write itself; no table is read to count it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.cleaning import apply_rule_set_by_date
from tidemark.plans.features import applications_of, feature_store_of, ml_ready_of
from tidemark.plans.labels import create_loan_labels
from tidemark.plans.rules import RULE_SETS
from tidemark.plans.silver import clean_table
from tidemark.sources import tables
from tidemark.sources.files import csv_ingest, parquet_overwrite, parquet_scan

BRONZE, SILVER, GOLD, QUARANTINE = "bronze", "silver", "gold", "quarantine"
BAD_LINE = "bad_line"
# Landing tables in the order the pipeline lands them.
SOURCE_TABLES = ("clickstream", "attributes", "financials", "loans")
FEATURE_KEYS = 2


def table_path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def land_csv(spark: SparkSession, path: str, schema: StructType | str, table: str, quarantine: str) -> int:
    """Write the lines of the CSV files at ``path`` that fit ``schema`` to ``table``, the others to ``quarantine``.

    Returns the number of rows in ``table``. A quarantined row holds the whole line
    in ``bad_line``. Files are read a second time only if there is such a line.
    """
    lines, seen = csv_ingest(spark, path, schema, bad_line=BAD_LINE), Observation()
    bad = F.col(BAD_LINE).isNotNull()
    sound = lines.observe(seen, F.count_if(bad).alias("bad")).where(~bad).drop(BAD_LINE)
    rows = parquet_overwrite(sound, table)
    # All columns are written with the line: Spark judges a line by the columns it is asked for.
    parquet_overwrite(lines.where(bad) if seen.get["bad"] else lines.limit(0), quarantine)
    return rows


def bronze_load(
    spark: SparkSession,
    csv_paths: Mapping[str, str],
    root: str,
    schemas: Mapping[str, StructType] | None = None,
) -> DataFrame:
    """Land CSV files (by bronze table name) as bronze Parquet tables, unchanged.

    With a schema for a table its files are read in one pass, columns are matched by
    name and malformed lines are set aside; otherwise types are inferred. Returns
    (table, rows) of the landed tables.
    """
    landed = []
    for name in SOURCE_TABLES:
        if name not in csv_paths:
            continue
        schema, path = (schemas or {}).get(name), table_path(root, BRONZE, name)
        if schema is None:
            rows = parquet_overwrite(csv_ingest(spark, csv_paths[name]), path)
        else:
            rows = land_csv(spark, csv_paths[name], schema, path, table_path(root, QUARANTINE, name))
        landed.append((name, rows))
    return spark.createDataFrame(landed, "table string, rows long")


def silver_build(spark: SparkSession, bronze_root: str, root: str, date_format: str | None = None) -> DataFrame:
    """Clean and deduplicate the four bronze tables into silver tables, clustered by snapshot date.

    ``date_format`` declares how dates are written, if not as usual. Returns
    (table, rows) of the written silver tables.
    """
    built = []
    for name in SOURCE_TABLES:
        bronze = parquet_scan(spark, table_path(bronze_root, BRONZE, name))
        cleaned = apply_rule_set_by_date(bronze, RULE_SETS[name], "snapshot_date", date_format)
        built.append((name, parquet_overwrite(cleaned, table_path(root, SILVER, name))))
    return spark.createDataFrame(built, "table string, rows long")


def gold_build(spark: SparkSession, silver_root: str, root: str) -> DataFrame:
    """Write label_store, feature_store and ml_ready_dataset from the silver tables.

    Each gold plan runs once: the training table joins the two written stores
    rather than re-running their plans. Returns (table, rows, features) of the
    written tables, where features is the feature store's column count less its two
    keys.
    """
    silver = {n: parquet_scan(spark, table_path(silver_root, SILVER, n)) for n in SOURCE_TABLES}
    spine = applications_of(silver["loans"]).where(F.col("application_date").isNotNull())
    plans = {
        "label_store": lambda: create_loan_labels(silver["loans"]),
        "feature_store": lambda: feature_store_of(spine, silver["clickstream"], silver["attributes"], silver["financials"]),
        "ml_ready_dataset": lambda: ml_ready_of(gold_table(spark, root, "feature_store"), gold_table(spark, root, "label_store")),
    }
    built = []
    for name, plan in plans.items():
        df = plan()
        features = len(df.columns) - FEATURE_KEYS if name == "feature_store" else None
        built.append((name, parquet_overwrite(df, table_path(root, GOLD, name)), features))
    return spark.createDataFrame(built, "table string, rows long, features int")


def gold_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a gold table."""
    return parquet_scan(spark, table_path(root, GOLD, name))


def full_refresh(
    spark: SparkSession,
    csv_paths: Mapping[str, str],
    root: str,
    schemas: Mapping[str, StructType] | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Rebuild bronze, silver and gold under ``root`` from the raw CSV files, in order.

    Returns (layer, table, rows) of the 11 written tables.
    """
    bronze = bronze_load(spark, csv_paths, root, schemas).withColumn("layer", F.lit(BRONZE))
    silver = silver_build(spark, root, root, date_format).withColumn("layer", F.lit(SILVER))
    gold = gold_build(spark, root, root).drop("features").withColumn("layer", F.lit(GOLD))
    return reduce(DataFrame.unionByName, [bronze, silver, gold]).select("layer", "table", "rows")


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the raw tables in ``folder`` taken as bronze, and of the gold
    tables built from them, with the feature store's feature count. The cleaned
    ledger and the feature store each feed two counts, so each is materialized
    once."""
    raw = {n: tables.raw_table(spark, folder, tables.RAW_TABLES[n]) for n in SOURCE_TABLES}
    silver = {n: clean_table(raw[n], n) for n in SOURCE_TABLES}
    loans = tables.checkpointed(silver["loans"])
    labels = create_loan_labels(loans)
    spine = applications_of(loans).where(F.col("application_date").isNotNull())
    features = tables.checkpointed(
        feature_store_of(spine, silver["clickstream"], silver["attributes"], silver["financials"])
    )
    gold = {"label_store": labels, "feature_store": features, "ml_ready_dataset": ml_ready_of(features, labels)}
    counted = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table"), "rows",
            F.lit(len(df.columns) - FEATURE_KEYS if name == "feature_store" else None).cast("int").alias("features"),
        )
        for layer, found in ((BRONZE, raw), (GOLD, gold)) for name, df in found.items()
    ]
    return reduce(DataFrame.unionByName, counted)
