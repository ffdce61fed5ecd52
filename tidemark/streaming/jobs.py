"""Structured Streaming jobs of the loan book.

Every job reads a stream of raw rows (any streaming DataFrame, e.g. a Parquet
landing folder read with ``spark.readStream``) and writes with a checkpoint
location, so a stopped job resumes where it left off. Exactly-once results
come from the sinks: the Parquet file sink commits each micro-batch once, and
``foreachBatch`` sinks write every micro-batch to its own folder of a keyed table
(:mod:`tidemark.streaming.state`), so a micro-batch that runs again after a stop
replaces its own rows only.

Derived tables (labels, alerts) are computed again for the loans of a
micro-batch, from the silver ledger as of that micro-batch, so a corrected or
late row revises exactly the loans it belongs to. Each job keeps its own ledger,
because batch numbers count within one checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.functions.dates import month_start, parse_date
from tidemark.operators.cleaning import fill_nulls_by_prefix
from tidemark.operators.dedup import first_per_key
from tidemark.plans.labels import AMOUNT_SHARE, OVERDUE_ROWS, SUMMARY_KEYS, default_flag, summarize_loans
from tidemark.streaming.ledger import merge_raw_ledger, raw_keys, raw_name, read_silver, silver_ledger_table
from tidemark.streaming.state import KeyedTable

# A ledger row is dropped from the monthly arrears totals when it lands this many
# days or more after the end of its snapshot month.
LATENESS_DAYS = 35


def landing_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Rows of Parquet files arriving in ``folder``, as a stream (oldest files first)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _trigger(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def bronze_loans(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append arriving ledger rows, unchanged, to the bronze loans table."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


@dataclass(frozen=True)
class LedgerTables:
    """Where the ledger jobs keep their tables."""

    root: str

    def silver(self, raw_columns: list[str], job: str = "silver") -> KeyedTable:
        """The silver ledger that ``job`` keeps."""
        return silver_ledger_table(f"{self.root}/{job}_loans", raw_columns)

    @property
    def labels(self) -> KeyedTable:
        return KeyedTable(f"{self.root}/loan_labels", keys=("loan_id",), newest=True)

    @property
    def alerts(self) -> KeyedTable:
        return KeyedTable(f"{self.root}/default_alerts", keys=("loan_id",), newest=True)


def silver_loans(stream: DataFrame, tables: LedgerTables, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep the silver ledger current: upsert every micro-batch by raw key."""
    table = tables.silver(stream.columns)

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_raw_ledger(batch, table, epoch)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def label_groups(silver: DataFrame) -> DataFrame:
    """Running default status per loan summary group of (part of) the silver ledger."""
    summary = summarize_loans(silver)
    return summary.select(
        *SUMMARY_KEYS, "max_overdue", "num_overdue_payments",
        default_flag(F.col("max_overdue"), F.col("loan_amt"), F.col("num_overdue_payments")).alias("default_flag"),
    )


def label_updates(stream: DataFrame, tables: LedgerTables, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Maintain each loan's default status: merge the batch into the silver ledger,
    then recompute the label groups of the batch's loans."""
    table = tables.silver(stream.columns, "label")

    def update(batch: DataFrame, epoch: int) -> None:
        merge_raw_ledger(batch, table, epoch)
        needed = (*SUMMARY_KEYS, "overdue_amt", "installment_num")
        groups = label_groups(read_silver(batch.sparkSession, table, epoch, raw_keys(batch, "loan_id"), needed))
        # The groups of a loan are stored together, so that the newest batch replaces all of them.
        fields = [c for c in groups.columns if c != "loan_id"]
        tables.labels.write(groups.groupBy("loan_id").agg(F.collect_list(F.struct(*fields)).alias("groups")), epoch)

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def first_alerts(silver: DataFrame) -> DataFrame:
    """One row per loan: the first snapshot date at which it meets the default rule
    (NULL if never) and which test triggered it."""
    dated = silver.where(F.col("snapshot_date").isNotNull())
    amount_row = F.coalesce(F.col("overdue_amt") > F.col("loan_amt") * F.lit(AMOUNT_SHARE), F.lit(False))
    per_date = dated.groupBy("loan_id", "snapshot_date").agg(
        F.count_if(F.col("overdue_amt") > 0).alias("overdue_rows"),
        F.max(amount_row).alias("amount_hit"),
    )
    so_far = Window.partitionBy("loan_id").orderBy("snapshot_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tested = per_date.select(
        "loan_id", "snapshot_date", "amount_hit",
        (F.sum("overdue_rows").over(so_far) >= OVERDUE_ROWS).alias("count_hit"),
    )
    first = tested.where(F.col("amount_hit") | F.col("count_hit")).groupBy("loan_id").agg(
        F.min(F.struct("snapshot_date", "amount_hit", "count_hit")).alias("first")
    )
    trigger = (
        F.when(F.col("first.amount_hit") & F.col("first.count_hit"), "both")
        .when(F.col("first.amount_hit"), "amount")
        .when(F.col("first.count_hit"), "count")
    )
    loans = silver.select("loan_id").distinct()
    return loans.join(first, "loan_id", "left").select(
        "loan_id", F.col("first.snapshot_date").alias("alert_date"), trigger.alias("trigger")
    )


def default_alerts(stream: DataFrame, tables: LedgerTables, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep one alert per loan at its first snapshot meeting the default rule; a
    late row that moves an alert earlier replaces it."""
    table = tables.silver(stream.columns, "alert")

    def update(batch: DataFrame, epoch: int) -> None:
        merge_raw_ledger(batch, table, epoch)
        needed = ("loan_id", "snapshot_date", "loan_amt", "overdue_amt")
        loans = read_silver(batch.sparkSession, table, epoch, raw_keys(batch, "loan_id"), needed)
        tables.alerts.write(first_alerts(loans), epoch)

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_alerts(spark: SparkSession, tables: LedgerTables) -> DataFrame:
    return tables.alerts.read(spark).where(F.col("alert_date").isNotNull()).select("loan_id", "alert_date", "trigger")


def read_labels(spark: SparkSession, tables: LedgerTables) -> DataFrame:
    return tables.labels.read(spark).select("loan_id", F.inline("groups"))


# ---- monthly arrears with a lateness limit ------------------------------------------------


@dataclass(frozen=True)
class MonthlyOverdueTables:
    root: str

    def landed(self, raw_columns: list[str]) -> KeyedTable:
        """First-landed row per raw key among rows that were on time."""
        others = [raw_name(c) for c in raw_columns if c not in ("loan_id", "snapshot_date", "load_ts")]
        return KeyedTable(
            path=f"{self.root}/first_landed",
            keys=(raw_name("loan_id"), raw_name("snapshot_date")),
            ascending=(raw_name("load_ts"), *others),
        )

    @property
    def late(self) -> str:
        return f"{self.root}/late_counts"


def monthly_overdue(stream: DataFrame, tables: MonthlyOverdueTables, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Event-time monthly arrears: rows landing 35 days or more after the end of
    their snapshot month are dropped (and counted); of the others, the first row
    to land per raw key counts."""
    landed = tables.landed(stream.columns)

    def update(batch: DataFrame, epoch: int) -> None:
        snap = parse_date(F.col("snapshot_date"), batch.schema["snapshot_date"].dataType)
        month = month_start(snap)
        deadline = F.date_add(F.add_months(month, 1), LATENESS_DAYS).cast("timestamp_ntz")
        rows = batch.select(
            *[F.col(c).alias(raw_name(c)) for c in batch.columns],
            month.alias("month"),
            F.coalesce(F.col("overdue_amt").cast("double"), F.lit(0.0)).alias("overdue"),
            (F.col("load_ts") >= deadline).alias("_late"),
        ).where(F.col("month").isNotNull())
        late = rows.where("_late").groupBy("month").agg(F.count(F.lit(1)).alias("late_rows"))
        (late.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(tables.late))
        landed.write(rows.where(~F.col("_late")).drop("_late"), epoch)

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_monthly_overdue(spark: SparkSession, tables: MonthlyOverdueTables, raw_columns: list[str]) -> DataFrame:
    """Per snapshot month: loans, overdue rows and arrears of the counted rows, and late rows dropped."""
    kept = tables.landed(raw_columns).read(spark)
    if kept is None:  # every row so far came late
        kept = spark.createDataFrame([], f"month date, {raw_name('loan_id')} string, overdue double")
    totals = kept.groupBy("month").agg(
        F.countDistinct(raw_name("loan_id")).alias("loans"),
        F.count_if(F.col("overdue") > 0).alias("overdue_rows"),
        F.sum("overdue").alias("overdue_total"),
    )
    try:
        late = spark.read.parquet(tables.late).groupBy("month").agg(
            F.sum("late_rows").cast("bigint").alias("dropped_late")
        )
    except AnalysisException:
        late = spark.createDataFrame([], "month date, dropped_late bigint")
    return totals.join(late, "month", "full_outer").select(
        "month",
        F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce("overdue_rows", F.lit(0)).cast("bigint").alias("overdue_rows"),
        F.coalesce("overdue_total", F.lit(0.0)).alias("overdue_total"),
        F.coalesce("dropped_late", F.lit(0)).cast("bigint").alias("dropped_late"),
    )


# ---- latest clickstream snapshot per customer ---------------------------------------------


def latest_clickstream_table(root: str, columns: list[str]) -> KeyedTable:
    others = tuple(c for c in columns if c not in ("Customer_ID", "snapshot_date", "load_ts"))
    return KeyedTable(
        path=f"{root}/latest_clickstream", keys=("Customer_ID",),
        descending=("snapshot_date", "load_ts"), ascending=others,
    )


def latest_clickstream(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Latest clickstream snapshot per customer (ties: later load time, then the
    other columns ascending). A streaming aggregation keeps one state row per
    customer in the checkpointed state store; each micro-batch's changed rows are
    upserted into a keyed table. Late rows for older dates never replace newer ones."""
    snap = parse_date(F.col("snapshot_date"), stream.schema["snapshot_date"].dataType)
    parsed = fill_nulls_by_prefix(stream.withColumn("snapshot_date", snap), "fe_", 0).where(
        F.col("snapshot_date").isNotNull()
    )
    table = latest_clickstream_table(root, parsed.columns)
    latest = first_per_key(parsed, ["Customer_ID"], table.ascending, table.descending)

    def upsert(batch: DataFrame, epoch: int) -> None:
        table.write(batch, epoch)

    writer = (latest.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_latest_clickstream(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return latest_clickstream_table(root, columns).read(spark).select(*columns)


__all__ = [
    "LedgerTables",
    "MonthlyOverdueTables",
    "bronze_loans",
    "default_alerts",
    "first_alerts",
    "label_groups",
    "label_updates",
    "landing_stream",
    "latest_clickstream",
    "monthly_overdue",
    "read_alerts",
    "read_labels",
    "read_latest_clickstream",
    "read_monthly_overdue",
    "silver_loans",
]
