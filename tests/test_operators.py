"""Operator edge cases: chunked row expansion, long chains and hub items in the identity graph."""

from collections import Counter

from tidemark.operators.dedup import dedup_by_key, repeat_rows
from tidemark.operators.graph import connected_components
from tidemark.operators.profile import duplicate_summary


def test_repeat_rows_across_chunks(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 7), ("d", 23), ("e", -2)], "k string, n long")
    got = Counter(r.k for r in repeat_rows(df, "n", chunk=5).collect())
    assert got == Counter({"b": 1, "c": 7, "d": 23})


def test_chain_and_hub_components(spark):
    chain = [(f"n{i:03d}", f"s{i}") for i in range(40)] + [(f"n{i + 1:03d}", f"s{i}") for i in range(40)]
    hub = [(f"h{i:03d}", "shared") for i in range(200)]
    df = spark.createDataFrame(chain + hub, "node string, item string")
    got = {r.node: r.component for r in connected_components(df, "node", "item").collect()}
    assert {got[f"n{i:03d}"] for i in range(41)} == {"n000"}
    assert {got[f"h{i:03d}"] for i in range(200)} == {"h000"}


def test_dedup_keeps_first_in_order_with_null_keys(spark):
    # Made-up rows: NULL keys group together, NULL values sort last, a block of copies collapses.
    rows = [(None, 2, "x"), (None, 1, None), (None, 1, "b"), ("k", None, "a"), ("k", 3, "z")] + [("c", 1, "a")] * 50
    df = spark.createDataFrame(rows, "key string, v int, w string")
    got = {r.key: (r.v, r.w) for r in dedup_by_key(df, ["key"]).collect()}
    assert got == {None: (1, "b"), "k": (3, "z"), "c": (1, "a")}
    summary = duplicate_summary(df, ["key"]).first()
    assert (summary.rows, summary.distinct_keys, summary.repeated_keys, summary.exact_repeats,
            summary.conflicting_keys) == (55, 3, 3, 49, 2)


def test_latest_before_across_stretches(spark):
    from tidemark.operators.running import latest_before

    rows = [(g, i, i if i % 7 == 3 and g < 2 else None) for g in range(3) for i in range(200 if g else 20)]
    frame = spark.createDataFrame(rows, "g int, i int, v int")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.g, r.i): r.v_before for r in latest_before(frame, "v", ["i"], ["g"]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert got == {(g, i): max((w for h, j, w in rows if h == g and j < i and w is not None), default=None) for g, i, _ in rows}
