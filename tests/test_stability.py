"""Population stability index against a plain Python statement on made-up rows."""

import math
import random

from pyspark.sql import functions as F

from tidemark.operators.profile import stability_index

FLOOR = 1e-4


def _edges(values, bins):
    xs = sorted(v for v in values if v is not None)
    n = len(xs)
    return sorted({xs[max(math.ceil(i / bins * n), 1) - 1] for i in range(1, bins)})


def _bin(v, edges):
    return -1 if v is None else sum(1 for e in edges if v > e)


def _psi(rows, feature_index, bins):
    ref = [r[feature_index] for r in rows if r[0] == "ref"]
    edges = _edges(ref, bins)
    q = {}
    for v in ref:
        q[_bin(v, edges)] = q.get(_bin(v, edges), 0) + 1
    q = {b: c / len(ref) for b, c in q.items()}
    out = {}
    for period in sorted({r[0] for r in rows}):
        vals = [r[feature_index] for r in rows if r[0] == period]
        p = {}
        for v in vals:
            p[_bin(v, edges)] = p.get(_bin(v, edges), 0) + 1
        p = {b: c / len(vals) for b, c in p.items()}
        total = 0.0
        for b in set(p) | set(q):
            pb, qb = p.get(b, FLOOR), q.get(b, FLOOR)
            total += (pb - qb) * math.log(pb / qb)
        out[period] = total
    return out


def test_stability_index_matches_python(spark):
    rnd = random.Random(3)
    # Made-up scores for a reference period and two later periods, one drifted, with NULLs.
    rows = [("ref", rnd.gauss(0, 1) if rnd.random() > 0.05 else None, float(rnd.randrange(5))) for _ in range(400)]
    rows += [("p1", rnd.gauss(0, 1), float(rnd.randrange(5))) for _ in range(150)]
    rows += [("p2", rnd.gauss(1.5, 1) if rnd.random() > 0.2 else None, 7.0) for _ in range(120)]
    df = spark.createDataFrame(rows, "period string, x double, y double")
    got = {(r.period, r.feature): r.psi for r in
           stability_index(df, ["x", "y"], F.col("period"), F.col("period") == "ref", bins=5).collect()}
    for idx, name in ((1, "x"), (2, "y")):
        for period, want in _psi(rows, idx, 5).items():
            assert abs(got[(period, name)] - want) < 1e-9, (period, name, got[(period, name)], want)
    assert got[("ref", "x")] < 1e-9 and got[("p2", "x")] > got[("p1", "x")]
