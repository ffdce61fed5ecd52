"""Toxicity scores from a weighted lexicon learned from labelled documents.

Texts are folded first, so that look-alike letters and digits written for
letters do not hide a word. Lexicon entries are word beginnings that fill a
noticeable share of toxic documents but not of clean ones; an entry's weight is
its log ratio between the two. An Aho-Corasick automaton finds the entries; a
hit counts at the start of a word, unless the word and its neighbour form a
phrase that only clean documents use. The sum of weights, normalised by the
text's length, goes through a logistic curve fitted on the same labelled rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import written

# Characters read as the Latin letter they imitate: Cyrillic and Greek
# look-alikes, then digits and signs typed for letters.
HOMOGLYPHS = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j",
    "α": "a", "ο": "o", "ρ": "p", "ν": "v", "ι": "i", "κ": "k", "τ": "t",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
FOLD = str.maketrans(HOMOGLYPHS)
WORD = re.compile(r"[^\W_]+")
STEMS = range(4, 13)  # lengths of lexicon entries
DENSE = 0.005  # share of a document's words from which an entry is typical of it
RIDGE = 0.1  # keeps the curve finite where the scores tell toxic and clean documents apart without error
ENTRIES = 500  # lexicon entries, at most
JOB = "toxicity"


def fold(text: str | None) -> str:
    return (text or "").lower().translate(FOLD)


@dataclass(frozen=True)
class Lexicon:
    weights: dict[str, float]
    exceptions: frozenset[str]
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        found.make_automaton()
        return found


def hits(text: str, automaton: ahocorasick.Automaton) -> dict[int, float]:
    """Start of each matched word in the folded ``text``, with the largest weight there."""
    found: dict[int, float] = {}
    for end, (size, weight) in automaton.iter(text):
        start = end - size + 1
        if start == 0 or not text[start - 1].isalnum():
            found[start] = max(weight, found.get(start, 0.0))
    return found


def phrases(text: str, start: int) -> Iterator[str]:
    """The word at ``start`` with the word before it and with the word after it."""
    word = WORD.match(text, start)
    if word:
        before, after = WORD.findall(text[max(0, start - 40) : start]), WORD.search(text[word.end() : word.end() + 40])
        if before:
            yield f"{before[-1]} {word[0]}"
        if after:
            yield f"{word[0]} {after[0]}"


def features(text: str | None, lexicon: Lexicon, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """Weight per word (long texts and short ones compare) and total weight, both damped."""
    folded = fold(text)
    total = 0.0
    if lexicon.weights:
        for start, weight in hits(folded, automaton).items():
            if not lexicon.exceptions or lexicon.exceptions.isdisjoint(phrases(folded, start)):
                total += weight
    return math.log1p(100 * total / (len(folded.split()) + 10)), math.log1p(total)


def dense_stems(words: list[str]) -> set[str]:
    """The stems that fill a noticeable share of ``words``."""
    left, least, found = Counter(words), DENSE * len(words), set()
    for n in STEMS:  # a stem is at least as frequent as the longer ones that begin with it
        counts = Counter()
        for word, times in left.items():
            if len(word) >= n:
                counts[word[:n]] += times
        dense = {stem for stem, times in counts.items() if times >= least}
        left = {word: times for word, times in left.items() if word[:n] in dense}
        found |= dense
    return found


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(stem, a, b): in how many toxic and clean documents of a batch words with the stem are frequent."""
    for pdf in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(pdf["text"], pdf["toxic"]):
            counts[toxic].update(dense_stems(WORD.findall(fold(text))))
        yield pd.DataFrame([(s, counts[1][s], counts[0][s]) for s in counts[0].keys() | counts[1].keys()], columns=["stem", "a", "b"])


def _fit_curve(seen: DataFrame) -> tuple[float, float, float]:
    """Logistic regression of ``toxic`` on ``x`` and ``y`` with a small ridge, by Newton's method.

    Every step needs only sums over the documents; those that measure alike are one row.
    """
    points = written(seen.groupBy("x", "y", "toxic").agg(F.count(F.lit(1)).alias("n")), JOB)
    inputs, w = [F.lit(1.0), F.col("x"), F.col("y")], np.zeros(3)
    for _ in range(30):
        at = sum(c * float(v) for c, v in zip(inputs, w))
        p = 1 / (1 + F.exp(-F.greatest(F.least(at, F.lit(30.0)), F.lit(-30.0))))
        sums = points.agg(
            *[F.sum(F.col("n") * a * (F.col("toxic") - p)) for a in inputs], *[F.sum(F.col("n") * p * (1 - p) * a * b) for a in inputs for b in inputs]
        ).first()
        step = np.linalg.solve(np.reshape(sums[3:], (3, 3)) + RIDGE * np.eye(3), np.array(sums[:3]) - RIDGE * w)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(w.tolist())


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of every document that has a text and a label of 0 or 1."""
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    # The same merge join at every size: labels grow with the corpus, so no executor has to hold all of them.
    return docs.where("text IS NOT NULL").select("doc_id", "text").join(known.hint("merge"), "doc_id").select("text", "toxic")


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Fit on all labelled documents: (doc_id, text) with (doc_id, toxic 0/1).

    Rows without a label, text or doc_id teach nothing. Without any toxic or any
    clean document the lexicon is empty and every score is 0.
    """
    rows = written(labelled_texts(docs, labels), JOB)
    sizes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return Lexicon({}, frozenset(), (-5.0, 0.0, 0.0))
    stems = rows.mapInPandas(_stem_counts, "stem string, a long, b long").groupBy("stem").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    ratio = F.log((F.col("a") + 0.5) / (bad + 1)) - F.log((F.col("b") + 0.5) / (good + 1))
    gain = F.col("a") * ratio
    enough = max(3, bad // 100)
    likely = (
        stems.where((F.col("a") >= enough) & (gain >= 12) & (ratio >= math.log(8))).select("stem", ratio.alias("weight"), gain.alias("gain"))
        .orderBy(F.desc("gain"), F.desc(F.length("stem")), "stem").limit(20 * ENTRIES).collect()
    )
    weights: dict[str, float] = {}
    for r in likely:  # the best of several nested stems stands for all of them
        if len(weights) < ENTRIES and not any(r["stem"].startswith(s) or s.startswith(r["stem"]) for s in weights):
            weights[r["stem"]] = r["weight"]
    lexicon = Lexicon(weights, frozenset())

    def matched(batches):
        automaton = lexicon.automaton()
        for pdf in batches:
            folded = [fold(x) for x in pdf["text"]]
            found = [[(w, list(phrases(f, s))) for s, w in hits(f, automaton).items()] if weights else [] for f in folded]
            yield pd.DataFrame({"toxic": pdf["toxic"], "words": [len(f.split()) for f in folded], "hits": found})

    # What the lexicon finds in each document; texts are not read again after this.
    seen = written(rows.mapInPandas(matched, "toxic int, words long, hits array<struct<weight:double,phrases:array<string>>>"), JOB)
    used = seen.select("toxic", F.explode(F.array_distinct(F.flatten("hits.phrases"))).alias("phrase"))
    clean = used.groupBy("phrase").agg(F.sum("toxic").alias("a"), F.count(F.lit(1)).alias("n")).where("a = 0 AND n >= 5")
    exceptions = frozenset(r["phrase"] for r in clean.orderBy(F.desc("n"), "phrase").limit(ENTRIES).collect())
    excepted = F.array(*map(F.lit, sorted(exceptions))).cast("array<string>")
    counted = F.filter("hits", lambda h: ~F.arrays_overlap(h["phrases"], excepted))
    total = F.aggregate(counted, F.lit(0.0), lambda a, h: a + h["weight"])
    measured = seen.select("toxic", F.log1p(100 * total / (F.col("words") + 10)).alias("x"), F.log1p(total).alias("y"))
    return Lexicon(weights, exceptions, _fit_curve(measured))


def toxicity_score(lexicon: Lexicon):
    """Column function: the score (0 to 1) of a text column. NULL counts as the empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton, (a, b, c) = lexicon.automaton(), lexicon.curve
        for texts in batches:
            values = [a + b * x + c * y for x, y in (features(t, lexicon, automaton) for t in texts)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(values, float), -30, 30))))

    return score


def in_held_out_fold(doc_id, folds: int = 5):
    """True for the fifth of the documents that no label may be learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``; labels of held-out documents are not read."""
    lexicon = learn_lexicon(docs, labels.where(~in_held_out_fold(F.col("doc_id"))))
    return docs.select(
        "doc_id", in_held_out_fold(docs["doc_id"]).alias("held_out"), toxicity_score(lexicon)(docs["text"]).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    lexicon = learn_lexicon(docs, labels.where(~in_held_out_fold(F.col("doc_id"))))
    return docs.where(toxicity_score(lexicon)(docs["text"]) < threshold)
