"""Runs of words that repeat themselves, such as looped sentences, and texts without the repeats.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
equal) that can't be extended. Its first word and the word ``q`` later begin two
suffixes that agree up to the run's end but not on the word before: a maximal
pair. So no stretch has to be grown. The suffixes of a text are sorted, their
tree of common prefixes (LCP intervals) is walked from the leaves up, and where
two branches meet, positions close enough to each other and with different words
on their left are runs.

Branches are merged as sorted position lists, the shorter into the longer, and
each position is compared with its two neighbours only: between the two ends of
a pair with at least three periods no third occurrence can lie, or the period
would not be the smallest. Branches whose positions all follow the same word
hold no maximal pair and are merged unseen.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 8_000_000  # bytes of text whose suffixes are sorted together
MIXED = -2  # mark of a position list with several different words on the left


def suffix_order(words: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes that share ``shared`` words or more with a neighbour, and each one's common words with the one before.

    Ranks double the number of words they cover in each step; suffixes that no
    other equals so far keep their rank and drop out.
    """
    order = np.argsort(words, kind="stable")
    first = np.flatnonzero(np.diff(words[order], prepend=-1))
    rank = np.empty(len(words) + 1, np.int64)
    rank[order] = np.repeat(first, np.diff(first, append=len(order)))
    rank[-1] = -1
    levels, width, open_, kept = [rank.astype(np.int32)], 1, np.arange(len(words)), np.zeros(0, np.int64)
    while True:
        size = np.bincount(rank[open_])
        open_ = open_[size[rank[open_]] > 1]
        if width <= shared:
            kept = open_
        if not len(open_):
            break
        second = rank[np.minimum(open_ + width, len(words))]
        order = np.lexsort((second, rank[open_]))
        open_, group, second = open_[order], rank[open_][order], second[order]
        new_group = np.diff(group, prepend=-1) != 0
        starts = np.flatnonzero(new_group | (np.diff(second, prepend=-2) != 0))
        at = np.arange(len(open_)) - np.maximum.accumulate(np.where(new_group, np.arange(len(open_)), 0))
        rank[open_] = np.repeat((group + at)[starts], np.diff(starts, append=len(open_)))
        levels.append(rank.astype(np.int32))
        width *= 2
    kept = kept[np.argsort(rank[kept])]
    a, b = kept[:-1].copy(), kept[1:].copy()
    common = np.zeros(len(a), np.int64)
    for step in range(len(levels) - 1, -1, -1):
        same = np.flatnonzero(levels[step][a] == levels[step][b])
        for ends in (a, b, common):
            ends[same] += 1 << step
        a, b = np.minimum(a, len(words)), np.minimum(b, len(words))
    return kept, np.concatenate((np.zeros(1, np.int64), common))[: len(kept)]


def shortest_overlap(exponent: int, least: int) -> int:
    """The fewest words that both ends of a run's pair share: of period ``q``, (exponent - 1) * q and ``least`` - q at least."""
    return min(max((exponent - 1) * q, least - q) for q in range(1, least + 1))


def maximal_pairs(suffixes: list[int], common: list[int], left: list[int], exponent: int, least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of the maximal pairs that are runs, some perhaps with a multiple of their smallest period."""
    found, shortest = [], shortest_overlap(exponent, least)

    def joined(a: tuple, b: tuple, depth: int) -> tuple:
        """The merged position lists of two branches that share ``depth`` words."""
        (many, class_a), (few, class_b) = (a, b) if len(a[0]) >= len(b[0]) else (b, a)
        if class_a != class_b or class_a == MIXED:
            for p in few:
                i = bisect(many, p)
                for q in many[max(0, i - 1) : i + 1]:
                    period = abs(p - q)
                    if period * (exponent - 1) <= depth and period + depth >= least and left[p] != left[q]:
                        found.append((min(p, q), period + depth, period))
        if few[0] > many[-1]:
            many += few
        elif len(few) * 16 < len(many):
            for p in few:
                insort(many, p)
        else:
            many = sorted(many + few)
        return many, class_a if class_a == class_b else MIXED

    stack: list[tuple[int, tuple]] = []
    for k, suffix in enumerate(suffixes):
        branch, depth = ([suffix], left[suffix]), common[k + 1] if k + 1 < len(suffixes) else 0
        while stack and stack[-1][0] > depth:
            at, open_ = stack.pop()
            branch = joined(open_, branch, at)
        if depth < shortest:
            stack.clear()  # no run here, nor further up
        elif stack and stack[-1][0] == depth:
            stack[-1] = depth, joined(stack[-1][1], branch, depth)
        else:
            stack.append((depth, branch))
    return found


def runs_of(texts: list[list[bytes]], exponent: int = 4, least: int = 6) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each text, given as words, by start and period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not len(ends) or not ends[-1]:
        return runs
    coded = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
    text_of = np.repeat(np.arange(len(texts)), sizes)
    words = text_of * len(coded.dictionary) + coded.indices.to_numpy()  # words of different texts are never equal
    suffixes, common = suffix_order(words, shortest_overlap(exponent, least))
    left = np.concatenate((np.full(1, -1), words[:-1])).tolist() if len(suffixes) else []
    smallest: dict[tuple[int, int], int] = {}
    for start, length, period in maximal_pairs(suffixes.tolist(), common.tolist(), left, exponent, least):
        smallest[start, length] = min(period, smallest.get((start, length), period))
    for (start, length), period in sorted(smallest.items(), key=lambda r: (r[0][0], r[1])):
        text = int(text_of[start])
        runs[text].append((start - int(ends[text] - sizes[text]), length, period))
    return runs


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` less those that a run holds after its first period."""
    if not runs:
        return words
    gone = bytearray(len(words))
    for start, length, period in runs:
        gone[start + period : start + length] = b"\1" * (length - period)
    return [w for w, g in zip(words, gone) if not g]


def periodic_runs(docs: DataFrame, exponent: int = 4, least: int = 6) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs`` (doc_id, text).

    ``runs`` lists (start, length, period) in words, by start and period, of all
    stretches of at least ``least`` words and ``exponent`` periods; ``collapsed``
    is the text with one period of each, words joined by a space. Words end at
    ASCII white space. NULL and wordless texts have no runs and an empty
    ``collapsed``. ``exponent`` is 3 or more.
    """
    if exponent < 3:
        raise ValueError("exponent must be 3 or more")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in pdf["text"]]
            chunk = np.cumsum([len(t) for t in texts]) // CHUNK
            for c in np.unique(chunk):
                here = np.flatnonzero(chunk == c)
                words = [texts[i].split() for i in here]
                runs = runs_of(words, exponent, least)
                kept = [b" ".join(without_repeats(w, r)).decode("utf-8", "surrogatepass") for w, r in zip(words, runs)]
                named = [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs]
                yield pd.DataFrame({"doc_id": pdf["doc_id"].iloc[here].array, "runs": named, "collapsed": kept})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        search, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_report(docs: DataFrame, exponent: int = 4, least: int = 6) -> DataFrame:
    """What :func:`periodic_runs` finds in each row of ``docs``, as figures and digests.

    (doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256): the longest run, of equal ones the first and then the one
    with the smaller period, with its number of periods in thousandths (NULLs
    without a run), the SHA-256 of all runs, one line ``start,length,period``
    each, and that of the collapsed text.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter")))
    found = periodic_runs(docs, exponent, least).withColumn("top", F.array_max(order))
    length, period = F.col("top.length"), -F.col("top.shorter")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.before")).alias("start"), length.alias("length"), period.alias("period"),
        F.expr("(top.length * 1000) div (-top.shorter)").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
