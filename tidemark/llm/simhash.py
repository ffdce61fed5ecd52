"""Near-duplicate groups by SimHash fingerprints and covering hash tables.

A document's fingerprint has 64 bits; documents whose fingerprints differ in at
most ``radius`` bits are linked, and links are followed transitively. The links
are found without comparing all documents: every bit position gets a small
non-zero vector of ``radius + 1`` binary digits, and each non-zero vector ``v``
of that length defines one table that keeps the positions whose vector has an
odd overlap with ``v``. The vectors of up to ``radius`` differing positions
cannot span the whole space, so some ``v`` is orthogonal to all of them: in that
table both fingerprints look the same. Every close pair therefore meets in at
least one of the ``2 ** (radius + 1) - 1`` tables (Pagh, "CoveringLSH", 2018).

Copies collapse to one fingerprint before the search. A bucket with many
different fingerprints is cut into blocks, and each task compares two blocks,
so no task grows with the bucket; a task returns a spanning forest of its links
rather than the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.graph import components_of_edges
from tidemark.sources.tables import written

HASH_SEED = 42
BLOCK = 2000  # fingerprints of a bucket that one side of a comparison holds
JOB = "simhash"


def fingerprint_of(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of ``text`` as a signed integer (NULL and wordless texts: 0).

    A-Z are lower-cased; words end at ASCII white space; each run of ``shingle``
    words, repeats included, votes with its XXH64. A bit is set if more than
    half of the votes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    last = ends[shingle - 1 :].tolist() or [len(joined)]
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(last), 50_000):
        part = zip(starts[at : at + 50_000], last[at : at + 50_000])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in part], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(last), bitorder="little").view(np.int64)[0])


def covering_masks(radius: int) -> list[int]:
    """The bit masks of the tables, as signed 64-bit integers."""
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(64)]
    masks = [
        sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2)
        for v in range(1, 2 ** (radius + 1))
    ]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _forest(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """(value, smallest value linked to it) within one block comparison."""
    left, edges = np.unique(values), []
    while len(left):
        root, frontier, left = left[0], [left[0]], left[1:]
        while frontier and len(left):
            near = np.bitwise_count((left ^ frontier.pop()).view(np.uint64)) <= radius
            found, left = left[near].tolist(), left[~near]
            frontier += found
            edges += [(x, int(root)) for x in found]
    return edges


def _links_of_buckets(radius: int):
    """For rows sorted by their group: the links inside each group of equal rows."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest_key, rest = None, []
        for pdf in batches:
            edges: list[tuple[int, int]] = []
            keys, values = pdf["bucket"].to_numpy(), pdf["fp"].to_numpy()
            if not len(keys):
                continue
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            for key, part in zip(keys[np.concatenate(([0], cuts))], np.split(values, cuts)):
                if key != rest_key:
                    if rest:
                        edges += _forest(np.concatenate(rest), radius)
                    rest_key, rest = key, []
                rest.append(part)
            yield pd.DataFrame(edges, columns=["a", "b"], dtype="int64")
        if rest:
            yield pd.DataFrame(_forest(np.concatenate(rest), radius), columns=["a", "b"], dtype="int64")

    return links


def linked_fingerprints(fingerprints: DataFrame, radius: int = 4) -> DataFrame:
    """Edges (a, b) that connect all fingerprints (column ``fp``, distinct) within ``radius`` bits."""
    tables = F.explode(F.array(*[
        F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
        for i, m in enumerate(covering_masks(radius))
    ]))
    rows = fingerprints.select("fp", tables.alias("x")).select("fp", "x.*")
    shared = written(rows.groupBy("t", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), JOB)
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    pairs = (
        rows.join(shared, ["t", "key"])
        .withColumn("blocks", blocks).withColumn("own", own)
        .select("fp", "t", "key", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("fp", F.xxhash64("t", "key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))
    )
    return (
        pairs.repartition("bucket").sortWithinPartitions("bucket")
        .mapInPandas(_links_of_buckets(radius), "a long, b long")
    )


def fingerprints(docs: DataFrame, shingle: int) -> Column:
    """The fingerprint of each text of ``docs``."""
    mark = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint_of(t, shingle)).astype("int64"), "long")
    return mark(docs["text"])


def _chosen(prints: DataFrame, first: Column, radius: int) -> DataFrame:
    """(fp, chosen) for each fingerprint of ``prints``: the smallest ``first`` of all rows in its group."""
    own = written(prints.groupBy("fp").agg(F.min(first).alias("first")), JOB)
    root = written(components_of_edges(linked_fingerprints(own.select("fp"), radius)), JOB)
    grouped = own.join(root, own["fp"] == root["a"], "left").select("fp", "first", F.coalesce("component", "fp").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("chosen"))
    return written(grouped.join(smallest, "root").select("fp", "chosen"), JOB)


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the smallest
    doc_id that links lead to, the document's own included. Texts without words
    (NULL too) share the fingerprint zero. Repeated rows give repeated rows; a
    NULL doc_id is never chosen as component_id unless its group has no other.
    """
    prints = written(docs.select("doc_id", fingerprints(docs, shingle).alias("fp")), JOB)
    return prints.join(_chosen(prints, F.col("doc_id"), radius), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("chosen").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id, NULL last.

    Documents are told apart by doc_id and text, so two texts with one doc_id are two
    documents. Of rows that repeat both, one stays.
    """
    # MD5 takes the place of the text, which would weigh more than all the rest.
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text"))
    prints = written(docs.select(row.alias("row"), fingerprints(docs, shingle).alias("fp")), JOB)
    kept = written(_chosen(prints, F.col("row"), radius).select("chosen").distinct(), JOB)
    wanted = kept.select(F.xxhash64("chosen").alias("mark"), "chosen")
    found = docs.join(wanted, (F.xxhash64(row) == wanted["mark"]) & row.eqNullSafe(wanted["chosen"]), "left_semi")
    return found.dropDuplicates(["doc_id", "text"]).select(*docs.columns)
