"""Incremental silver ledger: raw rows merged by raw key in survivor order.

The state table holds, per raw key (loan_id, snapshot_date text), the raw
survivor (columns prefixed ``raw__``) next to its cleaned silver columns.
Readers keep the row that comes first when the other raw columns are sorted in
table order, ascending, NULLs last, which is exactly the batch rule of the
silver ledger, so the state equals the batch silver ledger over all rows
written so far, whatever the arrival order and however often a batch runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cleaning import rule_expressions
from tidemark.plans import rules
from tidemark.streaming.state import KeyedTable

RAW_PREFIX = "raw__"
LEDGER_KEYS = ("loan_id", "snapshot_date")


def raw_name(c: str) -> str:
    return f"{RAW_PREFIX}{c}"


def paired_ledger(raw: DataFrame) -> DataFrame:
    """Raw ledger rows with their raw columns (prefixed) and their silver columns."""
    return raw.select(
        *[F.col(c).alias(raw_name(c)) for c in raw.columns],
        *rule_expressions(raw, rules.LOANS),
    )


def silver_ledger_table(path: str, raw_columns: list[str]) -> KeyedTable:
    """The keyed state table of the silver ledger for raw tables with ``raw_columns``."""
    others = tuple(raw_name(c) for c in raw_columns if c not in LEDGER_KEYS)
    return KeyedTable(path, keys=tuple(raw_name(k) for k in LEDGER_KEYS), ascending=others)


def merge_raw_ledger(batch: DataFrame, table: KeyedTable, number: int) -> None:
    """Merge raw ledger rows as batch ``number``."""
    table.write(paired_ledger(batch), number)


def raw_keys(batch: DataFrame, *columns: str) -> DataFrame:
    """The distinct values of raw ``columns`` in a batch, named as in the state tables."""
    return batch.select(*[F.col(c).alias(raw_name(c)) for c in columns]).distinct()


def silver_view(state: DataFrame) -> DataFrame:
    """The silver ledger columns of (part of) a state table."""
    return state.select(*[c for c in state.columns if not c.startswith(RAW_PREFIX)])


def read_silver(spark: SparkSession, table: KeyedTable, through: int | None = None,
                only: DataFrame | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """The silver rows as of batch ``through``, of the raw keys in ``only`` and with these ``columns``, if given."""
    state = table.read(spark, through, only, columns)
    if state is None:
        raise FileNotFoundError(table.path)
    return silver_view(state)
