"""Keyed Parquet tables that grow by one folder per batch.

Each batch is written to a folder of its own, named by its number, so the bytes
written follow the batch and not the table. A batch that runs again after a stop
replaces its own folder with the same rows and touches nothing else. Readers
keep one row per key over all folders, by a fixed order that does not depend on
arrival, or from the newest batch that holds the key.

Now and then the rows so far are compacted into a new folder. Readers use it
once the log of compactions names it, which happens after it is complete.
Nothing is deleted: batch folders up to the last compaction but one are no
longer read and may be removed by the owner of the table.

Batch numbers come from one stream's checkpoint. A table therefore belongs to
one checkpoint; a stream that starts over needs a new table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedup import first_per_key

NUMBER = "batch_number"
PLACE = "_place"
NOT_THERE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def matching(df: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose values occur in ``keys``, column by column name; NULL equals NULL."""
    wanted = keys.select(*[F.col(c).alias(f"_wanted_{c}") for c in keys.columns])
    return df.join(wanted, [df[c].eqNullSafe(wanted[f"_wanted_{c}"]) for c in keys.columns], "left_semi")


def _read(spark: SparkSession, kind: str, path: str) -> DataFrame | None:
    try:
        return spark.read.format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() in NOT_THERE:
            return None
        raise


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with one row per ``keys`` value.

    Of several rows with one key, readers keep the first by ``descending``
    columns (latest first), then ``ascending`` columns, NULLs last. With
    ``newest`` the row of the newest batch wins; a batch then holds each key
    once. With ``as_landed`` batches are written without a shuffle, repeated keys
    included, and only readers and compactions merge them. Every
    ``compact_every``-th batch compacts the table.
    """

    path: str
    keys: tuple[str, ...]
    ascending: tuple[str, ...] = ()
    descending: tuple[str, ...] = ()
    newest: bool = False
    as_landed: bool = False
    compact_every: int = 50

    def write(self, batch: DataFrame, number: int) -> None:
        """Write the rows of batch ``number``, in place of what an earlier attempt left."""
        rows = batch if self.newest or self.as_landed else first_per_key(batch, self.keys, self.ascending, self.descending)
        rows.write.mode("overwrite").parquet(f"{self.path}/batches/{NUMBER}={number}")
        if (number + 1) % self.compact_every == 0:
            self.compact(batch.sparkSession, number)

    def read(
        self, spark: SparkSession, through: int | None = None, only: DataFrame | None = None, columns: Sequence[str] | None = None
    ) -> DataFrame | None:
        """The table as of batch ``through`` (default: the last), or None if there is no such batch.

        ``only`` holds values of some key columns; other keys are left out. ``columns`` names
        the columns to read beside those that tell which row of a key is kept.
        """
        rows = self._numbered(spark, through)
        if rows is None:
            return None
        if columns is not None:
            rows = rows.select(*dict.fromkeys([*self.keys, *self.descending, *self.ascending, *columns, NUMBER]))
        keys = self.keys
        if only is not None:
            # Rows move once, to where they are matched, as that also brings the rows of a key together.
            # Structs are equal where their fields are, NULLs included.
            place = F.struct(*only.columns).alias(PLACE)
            rows, keys = rows.select("*", place).join(only.select(place), PLACE, "left_semi"), (*keys, PLACE)
        if self.newest:
            return first_per_key(rows, keys, descending=(NUMBER,)).drop(NUMBER, PLACE)
        return first_per_key(rows.drop(NUMBER), keys, self.ascending, self.descending).drop(PLACE)

    def rows(self, spark: SparkSession, through: int | None = None) -> DataFrame | None:
        """The stored rows up to batch ``through``, of which several may have one key, or None if there is no such batch."""
        rows = self._numbered(spark, through)
        return None if rows is None else rows.drop(NUMBER)

    def compact(self, spark: SparkSession, through: int) -> None:
        """Merge all batches up to ``through`` into one new folder and then make readers use it."""
        rows = self._numbered(spark, through)
        if self.newest:
            rows = first_per_key(rows, self.keys, descending=(NUMBER,))
        else:
            rows = first_per_key(rows.drop(NUMBER), self.keys, self.ascending, self.descending)
            rows = rows.withColumn(NUMBER, F.lit(through).cast("bigint"))
        folder = f"compacted/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        done = spark.range(1).select(F.lit(through).cast("bigint").alias("through"), F.lit(folder).alias("folder"))
        done.coalesce(1).write.mode("append").parquet(f"{self.path}/compactions")

    def _last_compaction(self, spark: SparkSession, through: int | None) -> Row | None:
        log = _read(spark, "parquet", f"{self.path}/compactions")
        if log is None:
            return None
        if through is not None:
            log = log.where(F.col("through") <= through)
        return log.orderBy(F.desc("through"), "folder").first()

    def _numbered(self, spark: SparkSession, through: int | None) -> DataFrame | None:
        """All stored rows up to batch ``through`` with the number of their batch."""
        done = self._last_compaction(spark, through)
        rows = _read(spark, "parquet", f"{self.path}/batches")
        if rows is not None:
            rows = rows.withColumn(NUMBER, F.col(NUMBER).cast("bigint"))
            if through is not None:
                rows = rows.where(F.col(NUMBER) <= through)
        if done is None:
            return rows
        compacted = spark.read.parquet(f"{self.path}/{done.folder}")
        return compacted if rows is None else compacted.unionByName(rows.where(F.col(NUMBER) > done.through))
