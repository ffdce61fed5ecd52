"""Parquet tables that are replaced in one step and keep their earlier versions.

Every version lies in a folder of its own. A log beside them names the folder of
each published version and the number of its rows, counted while they were
written. The log grows by one file of one row, and only after the version is
complete; until then readers see the version before. So a write that stops
anywhere leaves the table as it was, and a reader that has begun keeps its files.

Nothing is deleted here: :meth:`VersionedTable.superseded` lists the folders that
no reader of the current version needs, for the owner of the table to remove. A
table has one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version long, folder string, rows long, published timestamp"


@dataclass(frozen=True)
class VersionedTable:
    """The table at ``path``. Where no version was published yet, a plain Parquet table at ``path`` is read."""

    path: str

    def _log(self, spark: SparkSession) -> list[Row]:
        """The published versions, latest first."""
        try:
            log = spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/_published")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        return log.orderBy(F.desc("version"), F.desc("published")).collect()

    def _entry(self, spark: SparkSession, version: int | None) -> Row | None:
        log = self._log(spark)
        if version is None:
            return log[0] if log else None
        for entry in log:
            if entry.version == version:
                return entry
        raise ValueError(f"{self.path} has no version {version}")

    def write(self, df: DataFrame, cluster_by: Sequence[str] = ()) -> Row:
        """Write ``df`` as the next version and publish it; returns its log entry.

        ``df`` may read the table itself. With ``cluster_by`` every file holds a range of
        these columns in order, so that a filter on them reads few files and row groups.
        """
        if cluster_by:
            df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
        spark, seen, folder = df.sparkSession, Observation(), f"_versions/{uuid.uuid4().hex}"
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{self.path}/{folder}")
        log = self._log(spark)
        entry = Row(version=log[0].version + 1 if log else 1, folder=folder, rows=seen.get["rows"], published=dt.datetime.now(dt.UTC))
        spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/_published")
        return entry

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (default: the current one)."""
        entry = self._entry(spark, version)
        return spark.read.parquet(f"{self.path}/{entry.folder}" if entry else self.path)

    def current(self, spark: SparkSession) -> int:
        """The number of the current version, 0 if none was published."""
        entry = self._entry(spark, None)
        return entry.version if entry else 0

    def rows(self, spark: SparkSession, version: int | None = None) -> int:
        """The number of rows, from the log where there is one."""
        entry = self._entry(spark, version)
        return entry.rows if entry else self.read(spark).count()

    def superseded(self, spark: SparkSession, keep: int = 1) -> list[str]:
        """Folders of all published versions but the latest ``keep``."""
        return [f"{self.path}/{entry.folder}" for entry in self._log(spark)[keep:]]
