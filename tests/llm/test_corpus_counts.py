"""Fluency scores, repeated passages and near duplicates against brute-force versions."""

import collections
import hashlib
import math

import numpy as np
import xxhash

from tidemark.llm import ngrams, repeats, simhash


def test_fluency_equals_plain_counting(corpus):
    rows = [r for r in corpus.collect()]
    padded = [["<s>", "<s>", *(r.text or "").split()] for r in rows]
    grams = [collections.Counter(tuple(w[i - n + 1 : i + 1]) if n else () for i in range(len(w)) for n in range(4) if (i - n + 1 >= 0 if n else i > 1)) for w in padded]
    total = sum(grams, collections.Counter())
    want = collections.Counter()
    for r, words, own in zip(rows, padded, grams):
        others = lambda i, n: total[tuple(words[i - n + 1 : i + 1]) if n else ()] - own[tuple(words[i - n + 1 : i + 1]) if n else ()]
        score, size = 0.0, max(1, others(2, 0))
        for i in range(2, len(words)):
            n = next((n for n in (3, 2, 1) if others(i, n) > 0), 0)
            share = others(i, n) / (others(i - 1, n - 1) if n > 1 else size) if n else 1 / size
            score += math.log(0.4 ** (3 - n) * share)
        want[r.doc_id, len(words) - 2, round(score, 6)] += 1
    got = collections.Counter((r.doc_id, r.n_words, round(r.log_score, 6)) for r in ngrams.backoff_scores(corpus).collect())
    assert got == want


def test_repeats_equal_comparing_every_start(corpus):
    rows = [(r.doc_id, (r.text or "").encode()) for r in corpus.collect()]
    seen = collections.Counter(b[i : i + 400] for _, b in rows for i in range(len(b) - 399))
    want = []
    for doc_id, b in rows:
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - 399):
            if seen[b[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        want.append((doc_id, len(b), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, repeats.remove_repeats(corpus).collect())) == sorted(want)


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    votes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


def test_near_duplicates_equal_comparing_all(corpus):
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in corpus.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    least = {g: min(d for (d, _), h in zip(rows, group) if h == g) for g in group}
    want = sorted((d, f"{f:016x}", least[g]) for (d, f), g in zip(rows, group))
    assert sorted(map(tuple, simhash.near_duplicate_groups(corpus).collect())) == want


def test_every_close_pair_shares_a_table():
    masks, rnd = simhash.covering_masks(4), np.random.default_rng(3)
    for _ in range(2000):
        change = sum(1 << int(b) for b in rnd.choice(64, 4, replace=False))
        assert any(m & change == 0 for m in masks)


def test_large_buckets_compare_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 20)
    values = [1 << i | 1 << j for i in range(12) for j in range(i)] + [-1, -2]
    edges = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"))
    from tidemark.operators.graph import components_of_edges
    got = {r.a: r.component for r in components_of_edges(edges).collect()}
    assert got == {v: 3 for v in values if v > 3} | {-1: -2}


def test_one_of_each_group_stays(corpus, nothing):
    kept = simhash.without_near_duplicates(corpus)
    assert kept.columns == corpus.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in simhash.near_duplicate_groups(corpus).collect()})
    # Two texts of one doc_id are two documents, and unnamed copies go like any other.
    rows = [(1, "a b c d e"), (1, "v w x y z"), (None, "v w x y z"), (None, "k l m n o"), (None, "k l m n o"), (2, "a b c d e"), (1, "a b c d e")]
    odd = corpus.sparkSession.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, fp int")
    left = simhash.without_near_duplicates(odd).collect()
    assert sorted(((r.doc_id or 0), r.text) for r in left) == [(0, "k l m n o"), (1, "a b c d e"), (1, "v w x y z")]
    for job in (simhash.near_duplicate_groups, repeats.remove_repeats, ngrams.backoff_scores):
        assert job(nothing).count() == 0
