"""CSV files matched by header, malformed lines, versioned tables, and what changed between versions."""

import datetime as dt
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.plans import changes, layers
from tidemark.sources.files import csv_ingest, parquet_scan
from tidemark.sources.versions import VersionedTable

SCHEMA = "a int, b string, c double"


def files(folder, **texts):
    folder.mkdir(exist_ok=True)
    for name, text in texts.items():
        (folder / f"{name}.csv").write_text(text)
    return str(folder)


def test_columns_follow_each_header(spark, tmp_path):
    path = files(
        tmp_path / "two words%", first='a,b,c\n1," x, ""y"" ",2.5\n,,\n', turned="c,b,a\n0.5,é,7\n", more="new,c,a,b\nz,1,2,three\n", empty=""
    )
    rows = csv_ingest(spark, path, SCHEMA)
    assert rows.columns == ["a", "b", "c"]
    assert sorted(map(tuple, rows.collect()), key=str) == [(1, ' x, "y" ', 2.5), (2, "three", 1.0), (7, "é", 0.5), (None, None, None)]
    assert sorted(r.a or 0 for r in rows.select("a").collect()) == [0, 1, 2, 7]


def test_missing_column_is_named(spark, tmp_path):
    path = files(tmp_path / "in", good="a,b,c\n1,2,3\n", short="b,a\nx,1\n")
    with pytest.raises(ValueError, match="short.csv has no column c"):
        csv_ingest(spark, path, SCHEMA)


def test_large_files_are_split(spark, tmp_path):
    path = files(tmp_path / "in", large="c,a,b\n" + "".join(f"{i}.5,{i},text {i}\n" for i in range(30_000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        rows = csv_ingest(spark, path, SCHEMA)
        assert rows.select(F.spark_partition_id()).distinct().count() > 4
        assert rows.where("c = a + 0.5 AND b = concat('text ', a)").count() == 30_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_malformed_lines_are_set_aside_whole(spark, tmp_path):
    bad = ["n/a,x,1", "4,y", "5,z,1,2", '6,"q, r",zero']
    path = files(tmp_path / "in", one="a,b,c\n1,x,1\n" + "\n".join(bad[:3]) + "\n2,y,\n", two="a,b,c\n" + bad[3] + "\n")
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    assert layers.land_csv(spark, path, SCHEMA, table, quarantine) == 2
    assert sorted(map(tuple, parquet_scan(spark, table).collect())) == [(1, "x", 1.0), (2, "y", None)]
    kept = parquet_scan(spark, quarantine).collect()
    assert sorted(r.bad_line for r in kept) == sorted(bad) and all(r[:3] == (None, None, None) for r in kept)
    # The next load has no such line and replaces both tables.
    clean = files(tmp_path / "clean", one="b,c,a\nx,1,1\n")
    assert layers.land_csv(spark, clean, SCHEMA, table, quarantine) == 1
    assert parquet_scan(spark, quarantine).count() == 0 and parquet_scan(spark, table).count() == 1


def test_versions(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "t"))
    spark.range(3).write.parquet(table.path)
    assert (table.current(spark), table.rows(spark), table.read(spark).count()) == (0, 3, 3)
    assert table.write(spark.range(10)).rows == 10
    held = table.read(spark)
    assert table.write(table.read(spark).where("id > 5")).version == 2
    # A write that stopped has files but is not published.
    spark.range(99).write.parquet(f"{table.path}/_versions/stopped")
    assert (table.current(spark), table.rows(spark), table.read(spark).count(), held.count()) == (2, 4, 4, 10)
    assert table.read(spark, 1).count() == table.rows(spark, 1) == 10
    assert len(table.superseded(spark)) == 1 and table.superseded(spark, keep=2) == []
    assert table.write(spark.range(0)).rows == 0 == table.read(spark).count()
    with pytest.raises(ValueError):
        table.read(spark, 9)


def test_changed_keys(spark):
    nan, schema = float("nan"), "k int, x double, y string, label int"
    old = spark.createDataFrame([(1, 1.0, "a", 0), (1, 1.0, "a", 1), (2, nan, None, 0), (3, 1.0, "a", 0), (4, None, "b", 1), (5, 2.0, "c", 1), (5, 2.0, "c", 1)], schema)
    new = spark.createDataFrame([(1, 1.0, "a", 1), (1, 1.0, "a", 0), (2, nan, None, 1), (4, 0.0, None, 1), (5, 2.0, "c", 1), (6, None, None, 0)], schema)
    got = sorted(map(tuple, changes.changed_keys(old, new, ["k"], "label").collect()))
    assert got == [(2, "changed", "", True), (3, "removed", None, None), (4, "changed", "x,y", False), (5, "changed", "", True), (6, "added", None, None)]
    assert changes.changed_keys(new, new, ["k"], "label").count() == 0


def test_clustered_files_hold_ranges(spark, tmp_path):
    days = spark.range(40_000).select(F.date_add(F.lit("2022-01-01"), F.pmod(F.xxhash64("id"), F.lit(1000)).cast("int")).alias("day"), "id")
    table, before = VersionedTable(str(tmp_path / "t")), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table.write(days, cluster_by=["day"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    files = [pq.ParquetFile(unquote(urlparse(f).path)) for f in table.read(spark).inputFiles()]
    ranges = [f.metadata.row_group(g).column(0).statistics for f in files for g in range(f.num_row_groups)]
    march = [r for r in ranges if r.max >= dt.date(2023, 3, 1) and r.min < dt.date(2023, 4, 1)]
    assert len(files) >= 8 and len(march) <= 2
