"""The tables that the layer jobs write, date formats, and the purge of old customers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tidemark.functions.dates import parse_date_as
from tidemark.operators.cleaning import apply_rule_set, apply_rule_set_by_date
from tidemark.plans import features, labels, layers, retention, silver
from tidemark.plans.rules import RULE_SETS
from tidemark.sources import tables
from tidemark.sources.files import parquet_scan
from tidemark.sources.versions import VersionedTable

WRITTEN = {
    ("silver", "loans"): silver.SILVER_LOANS_SQL, ("silver", "clickstream"): silver.SILVER_CLICKSTREAM_SQL,
    ("silver", "attributes"): silver.SILVER_ATTRIBUTES_SQL, ("silver", "financials"): silver.SILVER_FINANCIALS_SQL,
    ("gold", "label_store"): labels.LABEL_STORE_SQL, ("gold", "feature_store"): features.FEATURE_STORE_SQL,
    ("gold", "ml_ready_dataset"): features.ML_READY_DATASET_SQL,
}


@pytest.fixture(scope="module")
def lake(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    for name in layers.SOURCE_TABLES:
        tables.raw_table(spark, odd, tables.RAW_TABLES[name]).write.parquet(layers.table_path(root, "bronze", name))
    layers.silver_build(spark, root, root)
    layers.gold_build(spark, root, root)
    return root


@pytest.mark.parametrize("layer, name", list(WRITTEN))
def test_written_tables(spark, odd, lake, layer, name):
    assert assert_same_rows(parquet_scan(spark, layers.table_path(lake, layer, name)), WRITTEN[layer, name], odd) > 0


def test_silver_tables_need_one_shuffle(spark, odd):
    for name, rule_set in RULE_SETS.items():
        raw = tables.raw_table(spark, odd, tables.RAW_TABLES[name])
        got, want = apply_rule_set_by_date(raw, rule_set, "snapshot_date"), apply_rule_set(raw, rule_set)
        assert got._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        assert got.schema == want.schema and got.exceptAll(want).count() == 0 == want.exceptAll(got).count()


def test_purge_removes_every_spelling_once(spark, lake, monkeypatch):
    before, loans = dt.date(2024, 1, 1), layers.table_path(lake, "silver", "loans")
    gone = {r.customer for r in retention.expired_customers(parquet_scan(spark, loans), before).collect()}
    old = {t: parquet_scan(spark, layers.table_path(lake, *t)).count() for t in retention.EVERY_TABLE}

    # A purge that stops leaves each table old or purged, and a rerun completes it.
    write, calls = VersionedTable.write, []

    def stopping(table, df):
        calls.append(table)
        if len(calls) == 6:
            df.limit(3).write.parquet(f"{table.path}/_versions/stopped")
            raise InterruptedError
        return write(table, df)

    monkeypatch.setattr(VersionedTable, "write", stopping)
    with pytest.raises(InterruptedError):
        retention.purge_customers(spark, lake, before)
    sizes = {t: parquet_scan(spark, layers.table_path(lake, *t)).count() for t in retention.EVERY_TABLE}
    assert sum(sizes[t] < old[t] for t in old) == 5 and sizes["silver", "loans"] == old["silver", "loans"]

    report = retention.purge_customers(spark, lake, before).collect()
    assert len(report) == 11 and sum(r.removed for r in report) > 0
    for r in report:
        left = parquet_scan(spark, layers.table_path(lake, r.layer, r.table))
        assert left.count() == r.kept
        assert not gone & {x[0] for x in left.select(F.lower(F.trim("Customer_ID"))).distinct().collect()}
    assert all(r.removed == 0 for r in retention.purge_customers(spark, lake, before).collect())
    assert len(retention.purged_folders(spark, lake)) >= 11


def test_declared_date_format(spark, ansi):
    texts = ["1/5/23", "01/05/23", "2/30/23", "2023-01-05", "1/5/2023", "1/5/23 ", "1/5/23\n", "", None, "13/1/23"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date_as(F.col("t"), "M/d/yy"))
    assert [r[0] for r in rows.collect()] == [dt.date(2023, 1, 5)] * 2 + [None] * 8
    with pytest.raises(ValueError):
        parse_date_as(F.col("t"), "M/yy")
