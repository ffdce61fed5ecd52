"""Benchmark decontamination: documents that contain test items.

Items are short and documents may be long, so similarity says little; what
counts is containment, the share of an item's word shingles that a document
has. The search is a MinHash search with items partitioned by size: of an item
with n shingles the smallest n - ceil(0.8 n) + 1 hashes are kept. A document that
has 0.8 of the item lacks fewer shingles than that, so it always has one of the
kept ones: no contaminated document is missed, whatever its length. The pairs
found this way are verified by exact comparison of the item's shingles.

An item of fewer words than a shingle is one shingle of all its words. Such items
are searched apart, with windows of their own length over the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import written

SHINGLE = 5
CONTAINMENT = 0.8
JOB = "decontamination"


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def _windows(words: Column, shingle: int, of) -> Column:
    """``of`` the ``shingle`` words at every place; none in texts with fewer words."""
    last = F.size(words) - shingle
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: of([F.get(words, i + k) for k in range(shingle)])))


def hashes(words: Column, shingle: int) -> Column:
    return _windows(words, shingle, lambda parts: F.xxhash64(*parts))


def shingles(words: Column, shingle: int) -> Column:
    return _windows(words, shingle, lambda parts: F.concat_ws(" ", *parts))


def _matches(texts: DataFrame, items: DataFrame, shingle: int, containment: float) -> DataFrame:
    """(key, item_id, containment) of the ``texts`` (key, words) that hold ``items`` (item_id, words) of ``shingle`` words or more."""
    words = F.col("words")
    parts = written(
        items.select("item_id", F.explode(F.arrays_zip(hashes(words, shingle).alias("hash"), shingles(words, shingle).alias("shingle"))).alias("x"))
        .select("item_id", "x.*").distinct(), JOB,
    )
    item = Window.partitionBy("item_id")
    ranked = parts.withColumn("n", F.count(F.lit(1)).over(item)).withColumn("rank", F.row_number().over(item.orderBy("hash", "shingle")))
    sketch = written(
        ranked.where(F.col("rank") <= F.col("n") - F.ceil(F.col("n") * containment - 1e-9) + 1).select("hash", "item_id", "n").distinct(), JOB
    )
    hashed = texts.select("key", F.explode(hashes(words, shingle)).alias("hash"))
    pairs = written(hashed.join(sketch, "hash").select("key", "item_id", "n").distinct(), JOB)
    # Only the shingles of the items that met a text are looked for in it.
    wanted = pairs.join(parts.select("item_id", "shingle"), "item_id")
    held = (
        texts.join(pairs.select("key").distinct(), "key", "left_semi")
        .select("key", F.explode(F.array_distinct(shingles(words, shingle))).alias("shingle")).distinct()
    )
    shared = wanted.join(held, ["key", "shingle"]).groupBy("key", "item_id", "n").agg(F.count(F.lit(1)).alias("shared"))
    return shared.where(F.col("shared") >= F.col("n") * containment - 1e-9).select(
        "key", "item_id", (F.col("shared") / F.col("n")).alias("containment")
    )


def _all_matches(texts: DataFrame, items: DataFrame, shingle: int, containment: float) -> DataFrame:
    """:func:`_matches` of ``texts`` (key, text) over items of every length, each searched with shingles that it fills."""
    texts = texts.select("key", normal_words(F.col("text")).alias("words"))
    items = written(items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", normal_words(F.col("text")).alias("words")), JOB)
    length = F.least(F.size("words"), F.lit(shingle))
    lengths = sorted(r[0] for r in items.select(length).distinct().collect() if r[0])  # at most one for each length up to a shingle
    found = [_matches(texts, items.where(length == n), n, containment) for n in lengths or [shingle]]
    return reduce(DataFrame.unionByName, found)


def contaminated_documents(
    docs: DataFrame, items: DataFrame, shingle: int = SHINGLE, containment: float = CONTAINMENT
) -> DataFrame:
    """(doc_id, item_id, containment) for each document that holds an item of ``items`` (item_id, text).

    Rows with a NULL id or text, and items without words, never match; repeated rows
    give one result. An item of fewer than ``shingle`` words is found where its words
    stand in a row.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").alias("key"), "text")
    found = _all_matches(texts, items, shingle, containment)
    return found.groupBy(F.col("key").alias("doc_id"), "item_id").agg(F.max("containment").alias("containment"))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold an item, told by their texts: a doc_id may be missing or repeated."""
    key = F.unhex(F.md5("text"))
    texts = docs.where("text IS NOT NULL").select(key.alias("key"), "text")
    found = written(_all_matches(texts, items, SHINGLE, CONTAINMENT).select("key").distinct(), JOB)
    return docs.join(found, key == found["key"], "left_anti").select(*docs.columns)
