"""Point-in-time feature store kept current from four streaming feeds.

The ledger and the three snapshot feeds arrive as one stream (their union by
column name, tagged with the feed). Each micro-batch

1. adds every feed's raw rows to that feed's keyed state, as they came;
2. finds the customers whose features may change: those with rows in the
   micro-batch, plus those who held the replaced ledger rows by the index of
   applications before it, which a second run of the micro-batch finds unchanged;
3. notes the application (customer and start date) of each raw ledger key it
   touched in that narrow index;
4. computes the feature rows of these customers again with the batch as-of plan,
   which reads keys first and cleans only the snapshots that it chooses.

A late snapshot therefore revises exactly the applications whose choice it
changes, and a corrected row replaces the earlier one under the silver rules.
The rows of a customer are stored together, so that the newest micro-batch
replaces all of them, also when none is left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.dedup import dedup_by_key
from tidemark.plans.features import KEY, cleaned_at, feature_store_of
from tidemark.plans.silver import clean_table
from tidemark.sources.tables import checkpointed, written
from tidemark.streaming.jobs import _trigger
from tidemark.streaming.ledger import LEDGER_KEYS, paired_ledger, raw_name
from tidemark.streaming.state import KeyedTable, matching

SOURCE = "_feed"
FEEDS = ("loans", "clickstream", "attributes", "financials")


@dataclass(frozen=True)
class FeatureRefreshTables:
    root: str

    def state(self, feed: str, raw_columns: list[str]) -> KeyedTable:
        """The raw rows of ``feed``; the survivor order is that of the batch silver layer."""
        keys = LEDGER_KEYS if feed == "loans" else (KEY, "snapshot_date")
        return KeyedTable(f"{self.root}/raw_{feed}", keys, tuple(c for c in raw_columns if c not in keys), as_landed=True)

    @property
    def applications(self) -> KeyedTable:
        """The customer and start date of every raw ledger key (start date NULL where it is no application)."""
        return KeyedTable(f"{self.root}/applications", LEDGER_KEYS, newest=True)

    @property
    def features(self) -> KeyedTable:
        return KeyedTable(f"{self.root}/feature_store", keys=(KEY,), newest=True)


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of all feeds: their union by column name plus the feed name."""
    tagged = [s.withColumn(SOURCE, F.lit(feed)) for feed, s in streams.items()]
    out = tagged[0]
    for s in tagged[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def feature_refresh(streams: dict[str, DataFrame], tables: FeatureRefreshTables, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the feature store current as ledger and snapshot rows stream in."""
    columns = {feed: s.columns for feed, s in streams.items()}
    states = {feed: tables.state(feed, cols) for feed, cols in columns.items()}

    def update(batch: DataFrame, epoch: int) -> None:
        # The micro-batch feeds several reads below; keep it for the call instead of re-reading the source.
        batch.persist()
        try:
            refresh(batch, epoch)
        finally:
            batch.unpersist()

    def refresh(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        for feed, cols in columns.items():
            states[feed].write(batch.where(F.col(SOURCE) == feed).select(*cols), epoch)
        loans, customers = batch.where(F.col(SOURCE) == "loans").select(*columns["loans"]), batch.select(KEY)
        replaced = tables.applications.read(spark, epoch - 1, loans.select(*LEDGER_KEYS))
        if replaced is not None:
            replaced = written(replaced, "replaced_applications")
            customers = customers.unionByName(replaced.select(KEY))
            # Earlier rows compete only where a raw key comes again, so the rest of the ledger stays where it is.
            loans = loans.unionByName(matching(states["loans"].rows(spark, epoch - 1), replaced.select(*LEDGER_KEYS)))
        customers = checkpointed(customers.where(F.col(KEY).isNotNull()).distinct())

        start = F.when(F.col("installment_num") == 0, F.col("loan_start_date")).alias("application_date")
        ledger = paired_ledger(dedup_by_key(loans, LEDGER_KEYS))
        tables.applications.write(ledger.select(*[F.col(raw_name(k)).alias(k) for k in LEDGER_KEYS], KEY, start), epoch)
        spine = matching(tables.applications.read(spark, epoch), customers).where(
            F.col("application_date").isNotNull()
        ).select(KEY, "application_date").distinct()

        raw = {feed: states[feed].rows(spark, epoch) for feed in FEEDS if feed != "loans"}
        snaps = [clean_table(df.join(customers, KEY, "left_semi"), feed) for feed, df in raw.items()]
        rows = feature_store_of(spine, *snaps, fetch={feed: cleaned_at(df, feed) for feed, df in raw.items()})
        fields = [c for c in rows.columns if c != KEY]
        stored = rows.groupBy(KEY).agg(F.collect_list(F.struct(*fields)).alias("applications"))
        tables.features.write(customers.join(stored, KEY, "left"), epoch)

    writer = tagged_union(streams).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_features(spark: SparkSession, tables: FeatureRefreshTables) -> DataFrame:
    """The current feature store."""
    return tables.features.read(spark).select(KEY, F.inline("applications"))


__all__ = ["FEEDS", "FeatureRefreshTables", "feature_refresh", "read_features", "tagged_union"]
