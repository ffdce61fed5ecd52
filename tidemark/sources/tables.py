"""The raw loan-book tables and where a run keeps the tables it writes."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Raw landing tables of the loan book, by the name the pipeline uses for them.
RAW_TABLES = {
    "loans": "lms_loan_daily",
    "clickstream": "feature_clickstream",
    "attributes": "features_attributes",
    "financials": "features_financials",
}


def raw_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one raw table (by file name, e.g. ``lms_loan_daily``) stored as
    ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def raw_loans(spark: SparkSession, folder: str) -> DataFrame:
    return raw_table(spark, folder, RAW_TABLES["loans"])


def raw_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    return raw_table(spark, folder, RAW_TABLES["clickstream"])


def raw_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return raw_table(spark, folder, RAW_TABLES["attributes"])


def raw_financials(spark: SparkSession, folder: str) -> DataFrame:
    return raw_table(spark, folder, RAW_TABLES["financials"])


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session (master ``local`` or ``local[...]``) may leave it unset; it
    then gets a fresh local folder. On a cluster a missing setting is an
    error, because executors cannot see a folder on the driver's machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "spark.checkpoint.dir is not set: name a folder that the driver and all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under :func:`shared_root`."""
    return f"{shared_root(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once in the shared checkpoint folder and return it.

    Used where one expensive intermediate (for example the deduplicated
    ledger) feeds several branches of a plan: without it each branch would
    recompute the shuffle that produced it, because differently pruned
    branches cannot share an exchange.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


# While it is on, Spark deletes the shuffle files of a query when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a Parquet table of this run and return the table.

    Like :func:`checkpointed` it cuts the lineage, but later steps read only
    the columns they need, and the shuffle files behind the step are released
    as soon as it is written, so a job of many steps needs the disk of its
    largest step only.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
