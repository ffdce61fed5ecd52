"""Bound phrases against plain counting."""

import collections
import random
import re

import pytest

from tidemark.llm import collocations


def plainly_bound(rows, longest, least, top, covered):
    count, size = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang, text = lang or "und", "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = [w for w in re.split("[ \t]", piece) if w]
            size[lang] += len(words)
            count.update((lang, *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in count.items() if a >= least and len(p) > 2}
    result = collections.defaultdict(list)
    for (lang, *words), a in frequent.items():
        inside = lambda p: any(list(p[i : i + len(words)]) == words for i in range(1, len(p) - len(words) + 1))
        if any(p[0] == lang and len(p) > len(words) + 1 and inside(p) and 100 * b >= covered * a for p, b in frequent.items()):
            continue
        cuts = [(count[lang, *words[:k]], count[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1000000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        result[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return [(lang, i + 1, p.decode(), -a, l, r, size[lang], -s) for lang, found in result.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]


@pytest.mark.parametrize("longest, least, top", [(3, 10, 2000), (3, 2, 30), (4, 3, 2000)])
def test_phrases_equal_plain_counting(spark, longest, least, top):
    rnd = random.Random(longest + least)
    words = ["the", "The", "new", "york", "é", "ß", "x\x1cy", "of", "a\x00", "𝛼", "times", "Zed"]
    rows = [
        ("".join(rnd.choice(words[: rnd.randint(2, 12)]) + rnd.choice([" "] * 12 + ["\t", ", ", ".", "\n", " \r\n", "  "]) for _ in range(rnd.randint(0, 120))), lang)
        for lang in ["en", "de", None] for _ in range(40)
    ] + [(None, "en"), ("", "fr"), (" \n", "fr"), ("new york times", "en")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "text string, lang string, phrase string").repartition(3)
    got = collocations.collocations(docs, longest, least, top)
    assert sorted(map(tuple, got.collect())) == sorted(plainly_bound(rows, longest, least, top, 50))


def test_long_texts_are_cut_between_pieces():
    text = b"A b, c\td. " * 1000
    cut = list(collocations.chunks([text, b"", b"e"], 500))
    assert len(cut) > 10 and max(map(len, cut)) < 600
    assert collocations.END.join(cut) == (text + b".." + b"e").translate(collocations.FOLDED)


def test_no_rows(spark, nothing):
    assert collocations.collocations(nothing.withColumn("lang", nothing["text"])).count() == 0
