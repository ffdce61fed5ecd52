"""Retention: remove customers whose loans ended long ago from every layer.

Each table is switched to a version without them once that version is complete,
so a stop leaves every table whole, old or purged. The cleaned ledger, which
tells who has expired, comes last; so a rerun after a stop finds the same
customers and ends the purge, and a further one removes nothing.

The versions before the purge still hold the personal data until their folders
are deleted. :func:`purged_folders` lists them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import layers
from tidemark.plans.features import KEY
from tidemark.sources import tables
from tidemark.sources.files import parquet_scan
from tidemark.sources.versions import VersionedTable

EVERY_TABLE = (
    *[(layer, name) for layer in (layers.BRONZE, layers.SILVER) for name in layers.SOURCE_TABLES],
    *[(layers.GOLD, name) for name in ("label_store", "feature_store", "ml_ready_dataset")],
)
# The table that tells who has expired.
LEDGER = (layers.SILVER, "loans")


def _same_customer(key: Column) -> Column:
    """Spellings that differ in case or outer spaces name one customer."""
    return F.lower(F.trim(key))


def expired_customers(silver_loans: DataFrame, before: dt.date) -> DataFrame:
    """Customers whose latest dated ledger row is older than ``before``; those without one stay."""
    latest = silver_loans.groupBy(_same_customer(F.col(KEY)).alias("customer")).agg(F.max("snapshot_date").alias("last"))
    return latest.where(F.col("last") < F.lit(before)).select("customer")


def purge_customers(spark: SparkSession, root: str, before: dt.date) -> DataFrame:
    """Rewrite the 11 tables under ``root`` without expired customers.

    Returns (layer, table, removed, kept).
    """
    expired = tables.written(expired_customers(parquet_scan(spark, layers.table_path(root, *LEDGER)), before), "expired")
    report = []
    for layer, name in [t for t in EVERY_TABLE if t != LEDGER] + [LEDGER]:
        table = VersionedTable(layers.table_path(root, layer, name))
        old, before_rows = table.read(spark), table.rows(spark)
        kept = table.write(old.join(expired, _same_customer(old[KEY]) == expired["customer"], "left_anti")).rows
        report.append((layer, name, before_rows - kept, kept))
    return spark.createDataFrame(report, "layer string, table string, removed long, kept long")


def purged_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders with earlier versions of the tables under ``root``, to be deleted by their owner after a purge."""
    return [f for layer, name in EVERY_TABLE for f in VersionedTable(layers.table_path(root, layer, name)).superseded(spark)]
