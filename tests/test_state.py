"""Keyed tables: independent of arrival order, unchanged by repeated batches and stops, equal to the batch results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import normalize
from tidemark.plans.features import applications_of, feature_store_of
from tidemark.plans.silver import clean_attributes, clean_clickstream, clean_financials, clean_loans
from tidemark.sources import tables
from tidemark.streaming import features, jobs
from tidemark.streaming.ledger import merge_raw_ledger, read_silver, silver_ledger_table
from tidemark.streaming.state import KeyedTable

LOAN_SCHEMA = (
    "loan_id string, Customer_ID string, loan_start_date string, tenure int, installment_num int, "
    "loan_amt double, due_amt double, paid_amt double, overdue_amt double, balance double, "
    "snapshot_date string, load_ts timestamp"
)


def _rows(spark):
    # Made-up ledger rows: a repeat, a correction, a NULL key date and two spellings of one date.
    ts = dt.datetime(2024, 1, 5)
    base = ("L1", "C1", "2024-01-01", 6, 0, 100.0, 0.0, 0.0, 0.0, 100.0)
    return spark.createDataFrame(
        [
            (*base, "2024-01-01", ts),
            (*base, "2024-01-01", ts),
            ("L1", "C1", "2024-01-01", 6, 0, 100.0, 0.0, 0.0, 5.0, 100.0, "2024-01-01", ts),
            ("L1", "c1 ", "2024-01-01", 6, 1, None, None, None, None, None, None, ts),
            ("L1", "C1", "2024-01-01", 6, 1, 100.0, 10.0, 0.0, 10.0, 90.0, "2024-02-01", ts),
            ("L1", "C1", "2024-01-01", 6, 1, 100.0, 10.0, 0.0, 10.0, 90.0, "2024-2-1", ts),
            ("L2", "C2", "2024-01-01", 6, 0, 50.0, 0.0, 0.0, 0.0, 50.0, "2024-01-01", ts),
        ],
        LOAN_SCHEMA,
    )


def test_merge_in_any_order_equals_batch(spark, tmp_path):
    raw = _rows(spark)
    want = normalize(clean_loans(raw).collect())
    first, second = raw.limit(3), raw.subtract(raw.limit(3))
    for order in ((first, second), (second, first)):
        table = silver_ledger_table(str(tmp_path / f"t{id(order)}"), raw.columns)
        for number, batch in enumerate([*order, order[0]]):
            merge_raw_ledger(batch, table, number)
        assert normalize(read_silver(spark, table).collect()) == want


def test_rows_of_chosen_keys_move_once(spark, tmp_path, capsys):
    table = KeyedTable(str(tmp_path / "t"), keys=("a", "b"), ascending=("v",))
    rows = [("x", "1", 3, 0), ("x", "1", 2, 7), (None, "1", 5, 0), (None, "1", 4, 8), ("y", None, 1, 9), ("z", "2", 1, 0)]
    table.write(spark.createDataFrame(rows, "a string, b string, v int, w int"), 0)
    only = spark.createDataFrame([("x",), (None,), ("y",), ("y",)], "a string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more keys than fit a broadcast
    try:
        found = table.read(spark, only=only)
        found.explain()
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2  # the rows and the chosen keys
        assert sorted(map(tuple, found.collect()), key=str) == sorted([("x", "1", 2, 7), (None, "1", 4, 8), ("y", None, 1, 9)], key=str)
        assert table.read(spark, only=only, columns=[]).columns == ["a", "b", "v"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_upsert_on_real_rows_equals_batch(spark, sf001, tmp_path):
    raw = tables.raw_loans(spark, sf001)
    table = silver_ledger_table(str(tmp_path / "ledger"), raw.columns)
    late, early = raw.where("load_ts >= '2024-01-01'"), raw.where("load_ts < '2024-01-01'")
    for number, batch in enumerate((late, early, late)):
        merge_raw_ledger(batch, table, number)
    assert normalize(read_silver(spark, table).collect()) == normalize(clean_loans(raw).collect())


@pytest.mark.parametrize("newest", [True, False])
def test_compaction_changes_no_result(spark, tmp_path, newest):
    order = {} if newest else {"descending": ("v",)}
    table = KeyedTable(str(tmp_path / "t"), ("k",), newest=newest, compact_every=2, **order)
    batches = [[("a", 5), ("b", 1)], [("a", 3), (None, 2)], [("b", 4)], [("c", 1), (None, 1)], [("a", 4)]]
    want = {}
    for number, rows in enumerate([*batches, batches[-1]]):
        number = min(number, len(batches) - 1)  # the last batch runs twice
        table.write(spark.createDataFrame(rows, "k string, v int"), number)
        for k, v in rows:
            want[k] = v if newest else max(v, want.get(k, v))
        assert dict(map(tuple, table.read(spark).collect())) == want
    assert dict(map(tuple, table.read(spark, 0).collect())) == {"a": 5, "b": 1}
    assert table.read(spark, -1).count() == 0
    assert table.read(spark, only=spark.createDataFrame([(None,)], "k string")).collect() == [(None, want[None])]


class Stopped(Exception):
    pass


def _stop_after(monkeypatch, writes):
    """Make the job fail right after its ``writes``-th write of a keyed table."""
    done, write = [], KeyedTable.write

    def failing(self, batch, number):
        write(self, batch, number)
        done.append(self.path)
        if len(done) == writes:
            raise Stopped(self.path)

    monkeypatch.setattr(KeyedTable, "write", failing)


def test_feature_refresh_after_stops_between_writes(spark, sf001, tmp_path, monkeypatch):
    # Made-up feeds: a correction moves a loan from customer B to customer A in the second file.
    raws = {f: tables.raw_table(spark, sf001, tables.RAW_TABLES[f]) for f in features.FEEDS}
    for feed in features.FEEDS[1:]:
        one = raws[feed].limit(1).withColumn("snapshot_date", F.lit("2023-12-01"))
        one.withColumn("Customer_ID", F.explode(F.array(F.lit("A"), F.lit("B")))).write.parquet(str(tmp_path / feed))

    def land(customer):
        day = "2024-01-01"
        row = ("L1", customer, day, 6, 0, 100.0, 0.0, 0.0, 0.0, 100.0, day, dt.datetime(2024, 1, 5))
        spark.createDataFrame([row], raws["loans"].schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "loans"))

    land("B")
    where, checkpoint = features.FeatureRefreshTables(str(tmp_path / "out")), str(tmp_path / "checkpoint")

    def run():
        streams = {f: jobs.landing_stream(spark, str(tmp_path / f), spark.read.parquet(str(tmp_path / f)).schema)
                   for f in features.FEEDS}
        features.feature_refresh(streams, where, checkpoint).awaitTermination()

    run()
    assert [r.Customer_ID for r in features.read_features(spark, where).collect()] == ["B"]
    land("A")
    for writes in (1, 4, 5, 6):  # the ledger, the last feed, the applications, the features
        with monkeypatch.context() as stop:
            _stop_after(stop, writes)
            with pytest.raises(Exception, match="Stopped"):
                run()
    run()
    store = feature_store_of(
        applications_of(clean_loans(spark.read.parquet(str(tmp_path / "loans")))),
        *[clean(spark.read.parquet(str(tmp_path / f))) for f, clean in
          (("clickstream", clean_clickstream), ("attributes", clean_attributes), ("financials", clean_financials))])
    got = features.read_features(spark, where).collect()
    assert [r.Customer_ID for r in got] == ["A"]
    assert normalize(got) == normalize(store.collect())


@pytest.mark.parametrize("job, read", [(jobs.label_updates, jobs.read_labels), (jobs.default_alerts, jobs.read_alerts)])
def test_derived_tables_after_a_stop_at_any_write(spark, sf001, tmp_path, monkeypatch, job, read):
    raw = tables.raw_loans(spark, sf001)
    halves = [raw.where("load_ts < '2024-01-01'"), raw.where("load_ts >= '2024-01-01'")]
    where, landing = jobs.LedgerTables(str(tmp_path / "out")), str(tmp_path / "landing")

    def run():
        job(jobs.landing_stream(spark, landing, raw.schema), where, str(tmp_path / "checkpoint")).awaitTermination()

    for half in halves:
        half.coalesce(1).write.mode("append").parquet(landing)
        for writes in (1, 2):
            with monkeypatch.context() as stop:
                _stop_after(stop, writes)
                with pytest.raises(Exception, match="Stopped"):
                    run()
        run()
    whole = jobs.label_groups(clean_loans(raw)) if read is jobs.read_labels else (
        jobs.first_alerts(clean_loans(raw)).where("alert_date is not null"))
    assert normalize(read(spark, where).collect()) == normalize(whole.collect())


def test_feature_refresh_keeps_raw_rows_only(spark, sf001, tmp_path):
    raws = {f: tables.raw_table(spark, sf001, tables.RAW_TABLES[f]) for f in features.FEEDS}
    for feed, raw in raws.items():
        raw.limit(200).write.parquet(str(tmp_path / feed))
    where = features.FeatureRefreshTables(str(tmp_path / "out"))
    streams = {f: jobs.landing_stream(spark, str(tmp_path / f), raw.schema) for f, raw in raws.items()}
    features.feature_refresh(streams, where, str(tmp_path / "checkpoint")).awaitTermination()
    for feed, raw in raws.items():
        # The state holds what landed, once, without cleaned copies of the columns beside it.
        kept = where.state(feed, raw.columns).rows(spark)
        assert kept.columns == raw.columns
        assert normalize(kept.collect()) == normalize(spark.read.parquet(str(tmp_path / feed)).collect())
