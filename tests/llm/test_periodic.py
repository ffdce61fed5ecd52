"""Repeating runs of words against a search that tries every period."""

import random

import pytest

from tidemark.llm import periodic


def tried_periods(words, exponent, least):
    found = {}
    for q in range(1, len(words) // exponent + 1):
        equal = [i + q < len(words) and words[i] == words[i + q] for i in range(len(words))]
        for i in range(len(words)):
            if equal[i] and not (i and equal[i - 1]):
                length = equal[i:].index(False) + q
                if length >= max(least, exponent * q):
                    found.setdefault((i, length), q)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("exponent, least", [(4, 6), (3, 3), (3, 8)])
def test_runs_equal_trying_every_period(exponent, least):
    rnd = random.Random(5)
    for _ in range(400):
        texts = []
        for _ in range(rnd.randint(1, 5)):
            words = [b"%d" % rnd.randrange(rnd.choice([1, 2, 3, 20])) for _ in range(rnd.randint(0, 40))]
            if words and rnd.random() < 0.5:
                at = rnd.randrange(len(words))
                loop = 1 + rnd.randrange(max(1, (len(words) - at) // 3))
                words = [w if i < at else words[at + (i - at) % loop] for i, w in enumerate(words)]
            texts.append(words)
        assert periodic.runs_of(texts, exponent, least) == [tried_periods(w, exponent, least) for w in texts]


def test_long_loops_and_odd_rows(spark, corpus, nothing):
    rows = {r.doc_id: r for r in periodic.periodic_runs(corpus).collect()}
    assert len(rows) == corpus.select("doc_id").distinct().count()
    assert [rows[i].collapsed for i in (3, 4, 5, 6)] == ["", "", "", "one"] and not any(rows[i].runs for i in (3, 4, 5, 6))
    loop = spark.createDataFrame([(None, "so " + "a b c " * 50_000), (1, "x " * 5), (1, "x " * 6)], "doc_id long, text string")
    got = sorted((len(r.runs), r.collapsed, [tuple(x) for x in r.runs]) for r in periodic.periodic_runs(loop).collect())
    assert got == [(0, "x x x x x", []), (1, "so a b c", [(1, 150_000, 3)]), (1, "x", [(0, 6, 1)])]
    assert periodic.run_report(nothing).count() == 0
    with pytest.raises(ValueError):
        periodic.periodic_runs(corpus, exponent=2)
