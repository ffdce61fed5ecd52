"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts elsewhere is
removed. Sorting all suffixes of the corpus would show these strings side by
side; a difference cover makes it enough to sort a few of them. The cover is a
set of residues such that any two positions, moved on by one common offset below
the period, both fall on a residue of the set. So:

1. The suffixes at the cover's positions are named by their first bytes, and
   names that occur once drop out. Two equal strings of ``length`` bytes always
   hold a pair of equal names at one common offset.
2. The remaining suffixes follow from the sampled ones: only starts less than a
   period before a repeated name can begin a repeated string. They get names of
   the full ``length``, and starts with equal names cover the bytes to remove.

Equal texts are searched once. Names are 64-bit polynomial hashes, computed by
running sums. Blocks of texts ask for the corpus counts of their names (see
:mod:`tidemark.llm.keycounts`), so equal names are never gathered.
"""

from __future__ import annotations

import hashlib
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import keycounts
from tidemark.sources.tables import written

LENGTH = 400
# A perfect difference set: every distance modulo 91 is the difference of one pair.
PERIOD = 91
COVER = [0, 1, 3, 9, 27, 49, 56, 61, 77, 81]
PIECE = 1 << 20  # starts of a text that are hashed at once
BLOCK_BYTES = 4_000_000
JOB = "repeats"

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
_POWERS = np.cumprod(np.full(PIECE + 2 * LENGTH, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(PIECE + 2 * LENGTH, pow(_BASE, -1, 1 << 64), np.uint64))


def window_names(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of each ``size`` bytes of ``data``, by start (at most ``PIECE + LENGTH`` bytes)."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _POWERS[: len(data)], dtype=np.uint64)))
    raw = (sums[size:] - sums[:-size]) * _INVERSES[: max(0, len(sums) - size)]
    return (raw ^ (raw >> np.uint64(31))).view(np.int64)


def _names_at(text: bytes, starts: np.ndarray, size: int) -> np.ndarray:
    """Names of the ``size`` bytes at the given ascending ``starts`` of ``text``."""
    data, out = np.frombuffer(text, np.uint8), []
    for at in range(0, len(data), PIECE):
        here = starts[np.searchsorted(starts, at) : np.searchsorted(starts, at + PIECE)]
        if len(here):
            out.append(window_names(data[at : at + PIECE + size - 1], size)[here - at])
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def sampled_names(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(starts, names) of the suffixes at the cover's positions."""
    size = LENGTH - PERIOD + 1
    starts = (np.arange(0, len(text), PERIOD)[:, None] + np.array(COVER)).ravel()
    starts = starts[starts <= len(text) - size]
    return starts, _names_at(text, starts, size)


def full_names(text: bytes, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, names) of the ``LENGTH`` bytes from each start less than a period before a place in ``near``."""
    last = len(text) - LENGTH
    change = np.zeros(last + 2, np.int32)
    np.add.at(change, np.clip(near - PERIOD + 1, 0, last + 1), 1)
    np.add.at(change, np.clip(near + 1, 0, last + 1), -1)
    starts = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    return starts, _names_at(text, starts, LENGTH)


def _joined(found: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    return np.concatenate([names for _, names in found]).view(np.uint64)


def _repeated(found: list[tuple[np.ndarray, np.ndarray]], answered: pd.DataFrame) -> list[np.ndarray]:
    """Of each text's (starts, names) the starts whose name occurs more than once in the corpus."""
    _, place = np.unique(_joined(found), return_inverse=True)
    twice = keycounts.totals(answered)[place] > 1
    ends = np.cumsum([len(starts) for starts, _ in found])[:-1]
    return [starts[t] for (starts, _), t in zip(found, np.split(twice, ends))]


def covered_spans(starts: np.ndarray, size: int, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by ``length`` bytes from each start, within ``size`` bytes."""
    starts = np.sort(starts)
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length)
    firsts, lasts = starts[np.concatenate(([0], cut + 1))], starts[np.concatenate((cut, [-1]))]
    return [(int(a), min(size, int(b) + length)) for a, b in zip(firsts, lasts)]


def _outcome(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, str]:
    """(removed bytes, removed runs, SHA-256 of what is left)."""
    left, end = hashlib.sha256(), 0
    for a, b in spans:
        left.update(text[end:a])
        end = b
    left.update(text[end:])
    return sum(b - a for a, b in spans), len(spans), left.hexdigest()


def _ask_sampled(parts: int):
    def ask(texts: pd.DataFrame) -> pd.DataFrame:
        return keycounts.ask(int(texts["block"].iat[0]), _joined([sampled_names(t) for t in texts["bytes"]]), parts)

    return ask


def _full_names_of(texts: pd.DataFrame, sampled: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    near = _repeated([sampled_names(t) for t in texts["bytes"]], sampled)
    return [full_names(t, n) for t, n in zip(texts["bytes"], near)]


def _ask_full(parts: int):
    def ask(texts: pd.DataFrame, sampled: pd.DataFrame) -> pd.DataFrame:
        return keycounts.ask(int(texts["block"].iat[0]), _joined(_full_names_of(texts, sampled)), parts)

    return ask


def _outcomes(texts: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
    starts = _repeated(_full_names_of(texts, answered[~answered["full"]]), answered[answered["full"]])
    rows = []
    for digest, text, copies, at in zip(texts["digest"], texts["bytes"], texts["copies"], starts):
        spans = [(0, len(text))] if copies > 1 else covered_spans(at, len(text), LENGTH)
        if spans:
            rows.append((digest, *_outcome(text, spans)))
    return pd.DataFrame(rows, columns=["digest", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every row of ``docs`` (doc_id, text).

    Texts are UTF-8 bytes (NULL: none); matches stay inside a document. Strings
    are judged on the input, so both places of a pair lose their bytes, and
    copies of a text of at least ``LENGTH`` bytes lose all.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("bytes")).withColumn("digest", F.unhex(F.sha2("bytes", 256)))
    long = keyed.where(F.octet_length("bytes") >= LENGTH)
    distinct = long.groupBy("digest").agg(F.first("bytes").alias("bytes"), F.count(F.lit(1)).alias("copies"))
    texts = written(distinct, JOB)
    blocks = (texts.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0) // BLOCK_BYTES + 1
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(blocks)))
    needed = dealt.select("block", "bytes")
    sampled = written(keycounts.answers(needed.groupBy("block").applyInPandas(_ask_sampled(blocks), keycounts.ASKED)), JOB)
    asked = needed.groupBy("block").cogroup(sampled.groupBy("block")).applyInPandas(_ask_full(blocks), keycounts.ASKED)
    full = written(keycounts.answers(asked), JOB)
    both = sampled.withColumn("full", F.lit(False)).unionByName(full.withColumn("full", F.lit(True)))
    outcomes = written(
        dealt.groupBy("block").cogroup(both.groupBy("block"))
        .applyInPandas(_outcomes, "digest binary, n_removed long, n_spans long, kept_sha256 string"), JOB,
    )
    sizes = keyed.select("doc_id", F.octet_length("bytes").cast("long").alias("n_bytes"), "digest")
    return sizes.join(outcomes, "digest", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", F.lower(F.hex("digest"))).alias("kept_sha256"),
    )
