"""Connected components of entities linked through shared items.

Entities (for example customers) are linked when they share an item (for
example an identity number); links are followed transitively. Each component
is labelled by its smallest entity id.

1. Each item links its entities to the item's smallest entity (a star per
   item: one edge per entity, never all pairs), found with a partial
   aggregation, so an item shared by a huge number of entities is combined
   map-side before the shuffle.
2. The entity graph is contracted with alternating large-star and small-star
   steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
   2014): every entity repeatedly re-links to the smallest entity it can see.
   The number of rounds grows with the logarithm of the component size, not
   with its diameter.
3. After convergence every entity links directly to its component's smallest
   entity.

Every step is a grouping and a join on the same key. The grouped side is
written to the run's shared folder first: both sides of the join then start
with a plain shuffle, which lets Spark's adaptive execution split the
partition of a component that holds a large part of all entities. Written
steps also keep the lineage short, so a lost executor repeats one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import written

JOB = "components"


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbourhood member."""
    sym = _both_ways(edges)
    low = written(sym.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), JOB)
    return sym.where(F.col("b") > F.col("a")).join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (edges point from larger to smaller)."""
    low = written(edges.groupBy("a").agg(F.min("b").alias("m")), JOB)
    moved = edges.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where(F.col("a") != F.col("b")).unionByName(low.select("a", F.col("m").alias("b")))


def _fingerprint(edges: DataFrame) -> tuple:
    """Size and order-free hash of a set of edges, equal for equal sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components_of_edges(edges: DataFrame) -> DataFrame:
    """(a, component) for every node ``a`` that has a smaller node in its component.

    ``edges`` has the columns (a, b) without NULLs; repeated edges, loops and
    either direction are allowed. Nodes that are their component's smallest
    are left out.
    """
    graph = written(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), JOB,
    )
    state = _fingerprint(graph)
    while True:
        graph = written(_small_star(written(_large_star(graph).distinct(), JOB)).distinct(), JOB)
        before, state = state, _fingerprint(graph)
        if state == before:
            return graph.groupBy("a").agg(F.min("b").alias("component"))


def connected_components(edges: DataFrame, entity: str, item: str) -> DataFrame:
    """(entity, component) for every entity of ``edges``; ``component`` is the
    smallest entity id in its component (binary order for strings).

    ``edges`` holds one row per (entity, item) link; NULLs are ignored and
    repeated links are harmless.
    """
    links = written(
        edges.where(F.col(entity).isNotNull() & F.col(item).isNotNull())
        .select(F.col(entity).alias("node"), F.col(item).alias("item"))
        .distinct(), JOB,
    )
    hub = written(links.groupBy("item").agg(F.min("node").alias("hub")), JOB)
    root = components_of_edges(links.join(hub, "item").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    nodes = links.select("node").distinct()
    return nodes.join(root, nodes["node"] == root["a"], "left").select(
        F.col("node").alias(entity), F.coalesce(F.col("component"), F.col("node")).alias("component")
    )
