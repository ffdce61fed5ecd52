"""File sources and sinks: CSV landing files and Parquet layer tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.sources.versions import VersionedTable

READS_AT_ONCE = 16  # headers read side by side


def _csv_reader(spark: SparkSession, multi_line: bool):
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def _files_by_header(spark: SparkSession, path: str, multi_line: bool) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by the column names of their header rows; files without one are left out."""
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    with ThreadPoolExecutor(READS_AT_ONCE) as pool:
        headers = list(pool.map(lambda f: tuple(_csv_reader(spark, multi_line).csv(f).columns), files))
    found = defaultdict(list)
    for header, file in zip(headers, files):
        if header:
            found[header].append(file)
    return found


def csv_ingest(
    spark: SparkSession, path: str, schema: StructType | str | None = None, multi_line: bool = False, bad_line: str | None = None
) -> DataFrame:
    """Read a CSV file (or folder of files) with header rows.

    With a ``schema`` the data is read in a single pass; without one, types are
    inferred, which costs an extra pass. Columns are matched to the schema by the
    names in each file's header, in whatever order they come; a file that lacks a
    column raises a ValueError, and columns that the schema does not name are left
    out. Empty fields become NULL; quoted values may hold commas and doubled quotes.
    Set ``multi_line`` only for files whose quoted values hold line breaks: such
    files cannot be split between tasks.

    A value of the wrong type becomes NULL. Name a column in ``bad_line`` to keep
    such lines, and lines with too few or too many fields: it then holds the whole
    line, all other columns are NULL, and it is NULL for sound lines.
    """
    if schema is None:
        return _csv_reader(spark, multi_line).option("inferSchema", True).csv(path)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    extra = [StructField(bad_line, StringType())] if bad_line else []
    layouts = _files_by_header(spark, path, multi_line)
    for header, files in layouts.items():
        missing = [c for c in schema.names if c not in header]
        if missing:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
    parts = []
    for header, files in layouts.items():
        in_file = [schema[c] if c in schema.names else StructField(c, StringType()) for c in header]
        reader = _csv_reader(spark, multi_line).schema(StructType(in_file + extra)).option("enforceSchema", True)
        if bad_line:
            reader = reader.option("columnNameOfCorruptRecord", bad_line)
        part = reader.csv(path if len(layouts) == 1 else files)
        if bad_line:
            sound = F.col(bad_line).isNull()
            part = part.select(*[F.when(sound, F.col(c)).alias(c) for c in schema.names], bad_line)
        parts.append(part.select(*schema.names, *([bad_line] if bad_line else [])))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], StructType([*schema.fields, *extra]))


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, if it has versions the current one; filters and column selections push into the scan."""
    return VersionedTable(path).read(spark)


def parquet_overwrite(df: DataFrame, path: str, cluster_by: Sequence[str] = ()) -> int:
    """Replace the table at ``path`` with ``df`` (never appends) and return its number of rows.

    Readers see the table before until the new one is complete, also if the write
    stops; see :mod:`tidemark.sources.versions`, also for ``cluster_by``.
    """
    return VersionedTable(path).write(df, cluster_by).rows
