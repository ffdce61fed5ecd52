"""Connected components against a union-find on the driver over small made-up edges."""

import random

from tidemark.operators.graph import connected_components
from tidemark.plans.quality import ssn_linked_of
from tidemark.plans.silver import clean_attributes
from tidemark.sources import tables


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_item = {}
    for node, item in edges:
        if node is None or item is None:
            continue
        find(node)
        by_item.setdefault(item, []).append(node)
    for nodes in by_item.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in parent}


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(f"c{rnd.randrange(60):02d}", f"s{rnd.randrange(45)}") for _ in range(80)]
    edges += [(None, "s1"), ("c99", None), ("c01", "s1"), ("c01", "s1")]
    df = spark.createDataFrame(edges, "node string, item string")
    got = {r.node: r.component for r in connected_components(df, "node", "item").collect()}
    assert got == union_find(edges)


def test_ssn_groups_on_odd_rows(spark, odd):
    attr = clean_attributes(tables.raw_attributes(spark, odd))
    got = {tuple(r) for r in ssn_linked_of(attr).collect()}
    edges = [tuple(r) for r in attr.where("SSN_valid = 1").select("Customer_ID", "SSN").collect()]
    comp = union_find(edges)
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    want = {(n, c, sizes[c]) for n, c in comp.items() if sizes[c] >= 2}
    assert got == want
