"""Groups of documents with alike sets of word pairs, against comparing all of them."""

import random

import numpy as np
import pytest

from tidemark.llm import setlinks


def compared_with_all(rows, size=2, share=80):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and a and 100 * len(a & b) >= share * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    named = lambda g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None)
    least = {g: named(g) for g in group}
    return sorted(((d, len(s), least[g], d == least[g]) for (d, _), s, g in zip(rows, sets, group)), key=str)


def varied(rnd, words, changes):
    out = list(words)
    for _ in range(changes):
        out[rnd.randrange(len(out))] = f"new{rnd.randrange(1000)}"
    return " ".join(out)


@pytest.mark.parametrize("region", [1000, 15])
def test_groups_equal_comparing_all(spark, corpus, monkeypatch, region):
    monkeypatch.setattr(setlinks, "REGION", region)
    rnd, texts = random.Random(region), []
    for _ in range(25):
        base = [f"w{rnd.randrange(60)}" for _ in range(rnd.choice([1, 2, 5, 12, 40, 150]))]
        texts += [varied(rnd, base, rnd.randint(0, max(1, len(base) // 9))) for _ in range(rnd.randint(1, 12))]
    long = [f"x{i}" for i in range(300)]
    texts += [varied(rnd, long, rnd.randint(0, 25)) for _ in range(60)]
    rows = [(100 + i, t) for i, t in enumerate(texts)] + [(r.doc_id, r.text) for r in corpus.collect()] + [(None, "not alone"), (None, None), (5000, "Not alone")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, name string").repartition(4)
    got = sorted((tuple(r) for r in setlinks.similar_documents(docs).collect()), key=str)
    want = [(d, n, c, d == c) for d, n, c, _ in compared_with_all(rows)]
    assert got == want


def test_hashes_keep_their_48_bits():
    values = np.array([0, 1, 2**48 - 1, 0x123456789ABC], np.uint64)
    assert setlinks.unpacked(setlinks.packed(values)).tolist() == values.tolist()


def test_no_rows(nothing):
    assert setlinks.similar_documents(nothing).count() == 0
