"""Near-duplicate documents by the share of word pairs they have in common.

Candidates come from an LSH forest (Bawa et al., 2005). Each tree orders the
documents by a signature of MinHash values of its own, so that alike documents
share a long prefix. Neighbours that agree on ``SHALLOWEST`` values form a region;
where more than ``REGION`` documents do, the region is split by the next value,
down to ``DEEPEST``, and what is still larger is compared block by block. So a
common passage gets long prefixes and a rare one short ones, and no document of a
region goes uncompared.

Inside a region all MinHash values of two documents are compared, with so much
room below the wanted similarity that sampling error hardly ever hides a pair.
What passes forms groups, and only within a group full sets are read and linked
for certain. Both comparisons follow links from document to document and never
list the pairs of a group. Equal sets are one set from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.graph import components_of_edges
from tidemark.sources.tables import written

TREES, SHALLOWEST, DEEPEST = 16, 2, 5
REGION = 1000  # sets that one side of a comparison holds
BLOCK_BYTES = 16_000_000  # of sets, likewise
JOB = "setlinks"
ROOM = 5.5  # standard errors below the wanted similarity at which a pair is still a candidate
_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 1 << 64, TREES * DEEPEST, np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_pairs(texts: list[str | None], size: int = 2) -> list[np.ndarray]:
    """The distinct ``size``-word shingles of each text as ascending 48-bit hashes.

    A-Z are lower-cased and words end at ASCII white space. A shorter text is one
    shingle of all its words; without words it has none.
    """
    words = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
    coded = pa.array([w for ws in words for w in ws], pa.binary()).dictionary_encode()
    names = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    hashes, at, sets = names[coded.indices.to_numpy()], 0, []
    for ws in words:
        own, run = hashes[at : at + len(ws)], min(size, len(ws))
        mixed = np.zeros(len(ws) - run + 1 if run else 0, np.uint64)
        for i in range(run):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX + own[i : i + len(mixed)]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
        sets.append(np.unique(mixed >> np.uint64(16)))
        at += len(ws)
    return sets


def packed(values: np.ndarray) -> bytes:
    """48-bit numbers as six bytes each."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A byte of each MinHash value, one row for each (non-empty) set, the values of a tree side by side."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    members = np.concatenate(sets) * _MIX
    return np.stack([np.minimum.reduceat(members * f, starts) >> np.uint64(24) for f in _FACTORS], 1).astype(np.uint8)


def described(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, name, members, signature) of each document; equal sets have one name, empty sets none."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for at in range(0, len(pdf), 1000):
                part = pdf.iloc[at : at + 1000]
                sets = word_pairs(part["text"].tolist(), size)
                filled = [s for s in sets if len(s)]
                marks = iter(signatures(filled) if filled else [])
                members = [packed(s) for s in sets]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].array, "n_shingles": [len(s) for s in sets],
                    "name": [xxhash.xxh3_128_digest(m) if m else None for m in members], "members": members,
                    "signature": [next(marks).tobytes() if m else None for m in members],
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(describe, f"doc_id {kind}, n_shingles long, name binary, members binary, signature binary")


def _forest(size: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """(item, first item linked to it) among ``size`` items, where ``alike`` compares one with several others."""
    left, edges = np.arange(size), []
    while len(left) > 1:
        root, frontier, left = left[0], [left[0]], left[1:]
        while frontier and len(left):
            near = alike(frontier.pop(), left)
            found, left = left[near], left[~near]
            frontier += found.tolist()
            edges += [(x, root) for x in found.tolist()]
    return edges


def alike_signatures(rows: list[bytes], share: float) -> list[tuple[int, int]]:
    """Links between signatures that agree on nearly ``share`` of their values."""
    marks = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)
    values = marks.shape[1]
    least = share * values - ROOM * (share * (1 - share) * values) ** 0.5
    return _forest(len(rows), lambda one, others: (marks[others] == marks[one]).sum(1) >= least)


def alike_sets(rows: list[bytes], share: float) -> list[tuple[int, int]]:
    """Links between sets whose intersection is ``share`` of their union or more."""
    sizes = np.array([len(r) // 6 for r in rows])
    names, members = np.unique(unpacked(b"".join(rows)), return_inverse=True)
    ends, seen, percent = np.cumsum(sizes), np.zeros(len(names), bool), round(100 * share)
    held = {"of": np.arange(len(rows)), "members": members}

    def alike(one: int, others: np.ndarray) -> np.ndarray:
        if len(others) < len(held["of"]):  # linked sets are compared no more
            stay = np.isin(held["of"], others, assume_unique=True)
            held.update(of=others, members=held["members"][np.repeat(stay, sizes[held["of"]])])
        own = members[ends[one] - sizes[one] : ends[one]]
        seen[own] = True
        common = np.add.reduceat(seen[held["members"]], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        seen[own] = False
        return 100 * common >= percent * (sizes[one] + sizes[others] - common)

    return _forest(len(rows), alike)


def _links(value: str, compare: Callable[[list[bytes], float], list[tuple[int, int]]], share: float):
    """For rows (region, name, ``value``) sorted by region: links (a, b) between the names of each region."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, names, values = None, [], []
        for pdf in batches:
            edges: list[tuple[bytes, bytes]] = []
            keys = pdf["region"].to_numpy()
            cuts = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)])) if len(keys) else []
            for a, b in zip(cuts[:-1], cuts[1:]):
                if keys[a] != last:
                    edges += [(names[x], names[y]) for x, y in compare(values, share)] if len(names) > 1 else []
                    last, names, values = keys[a], [], []
                names += pdf["name"].iloc[a:b].tolist()
                values += pdf[value].iloc[a:b].tolist()
            yield pd.DataFrame(edges, columns=["a", "b"])
        if len(names) > 1:
            yield pd.DataFrame([(names[x], names[y]) for x, y in compare(values, share)], columns=["a", "b"])

    return links


def _compared(rows: DataFrame, value: str, compare: Callable, share: float) -> DataFrame:
    dealt = rows.select("region", "name", value).repartition("region").sortWithinPartitions("region")
    return dealt.mapInPandas(_links(value, compare, share), "a binary, b binary")


def _in_blocks(rows: DataFrame, blocks: str) -> DataFrame:
    """``rows`` (region, name, ...) with each region cut into ``blocks``, so that any two of its rows meet in some new region."""
    cut = rows.withColumn("own", F.expr(f"pmod(xxhash64(name), {blocks})")).withColumn("other", F.explode(F.expr(f"sequence(0L, {blocks} - 1)")))
    pair = F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"))
    return cut.withColumn("region", F.when(F.expr(f"{blocks} = 1"), F.col("region")).otherwise(pair))


def forest_regions(sets: DataFrame) -> DataFrame:
    """(region, name, signature) of every tree: neighbours in signature order, with as long a prefix as the region needs."""
    rows = sets.select("name", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    parts = []
    for depth in range(SHALLOWEST, DEEPEST + 1):
        prefix = F.expr(f"substring(signature, tree * {DEEPEST} + 1, {depth})")
        rows = rows.withColumn("region", F.xxhash64("tree", prefix))
        crowded = written(rows.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > REGION), JOB)
        if depth == DEEPEST:
            rows = _in_blocks(rows.join(crowded, "region", "left"), f"coalesce((n - 1) div {REGION} + 1, 1L)")
            parts.append(rows.select("region", "name", "signature"))
        elif crowded.isEmpty():
            parts.append(rows.select("region", "name", "signature"))
            break
        else:
            parts.append(rows.join(crowded, "region", "left_anti").select("region", "name", "signature"))
            rows = written(rows.join(crowded, "region", "left_semi").drop("region"), JOB)
    return reduce(DataFrame.unionByName, parts)


def linked_sets(sets: DataFrame, share: float) -> DataFrame:
    """Links (a, b) that connect all ``sets`` (name, signature, members; repeats allowed) with a Jaccard similarity of ``share`` or more."""
    once = written(sets.groupBy("name").agg(F.first("signature").alias("signature")), JOB)
    near = written(components_of_edges(_compared(forest_regions(once), "signature", alike_signatures, share)), JOB)
    groups = near.select(F.col("a").alias("name"), F.col("component").alias("group"))
    groups = written(groups.unionByName(groups.select(F.col("group").alias("name"), "group").distinct()), JOB)
    found = sets.select("name", "members").hint("merge").join(groups, "name").groupBy("name", "group").agg(F.first("members").alias("members"))
    held = written(found.withColumn("region", F.xxhash64("group")), JOB)
    sizes = written(held.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("members")).alias("bytes")), JOB)
    blocks = f"greatest((n - 1) div {REGION}, bytes div {BLOCK_BYTES}) + 1"
    return _compared(_in_blocks(held.join(sizes, "region"), blocks), "members", alike_sets, share)


def similar_documents(docs: DataFrame, size: int = 2, share: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked if their sets of ``size``-word shingles have a Jaccard
    similarity of ``share`` or more, and links are followed. ``component_id`` is the
    smallest doc_id reached, the document's own included, and ``kept`` marks the
    document that has it. Texts without words (NULL too) are linked with nothing.
    Repeated rows give repeated rows; a NULL doc_id names its group only if the
    group has no other.
    """
    documents = written(described(docs, size), JOB)
    named = documents.where("name IS NOT NULL")
    first = written(named.groupBy("name").agg(F.min("doc_id").alias("first_id")), JOB)
    root = written(components_of_edges(linked_sets(named, share)), JOB)
    grouped = first.join(root, first["name"] == root["a"], "left").select("name", "first_id", F.coalesce("component", "name").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = written(grouped.join(smallest, "root").select("name", "component_id"), JOB)
    found = documents.select("doc_id", "n_shingles", "name").join(members, "name", "left")
    component = F.when(F.col("name").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
