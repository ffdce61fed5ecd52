"""Corpus-wide counts of hashed keys, asked for by blocks of documents.

A block lists each of its distinct keys once, in ascending order and cut into
parts by hash range; a part adds up the counts of all blocks and answers every
block in the order it asked. However common a key is, it is one entry per block.
Sorted keys travel as their gaps, with equal bytes side by side and compressed, so
that a few bytes of each are left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame

ASKED = "part long, block long, hashes binary, counts binary"
ANSWERED = "part long, block long, totals binary"


def _planes(values: np.ndarray) -> bytes:
    """Numbers with equal bytes side by side, in a frame that takes little more than their entropy."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T), 1)


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def ask(block: int, keys: np.ndarray, parts: int, bits: int = 64) -> pd.DataFrame:
    """The questions of one block about its ``keys`` (uint64 below ``2 ** bits``, any order, repeats counted)."""
    keys, counts = np.unique(keys, return_counts=True)
    edges = [(p << bits) // parts for p in range(1, parts)]
    cuts = [0, *np.searchsorted(keys, np.array(edges, np.uint64)).tolist(), len(keys)]
    return pd.DataFrame(
        [
            (part, block, _planes(np.diff(keys[a:b], prepend=np.uint64(0))), _planes(counts[a:b].astype(np.uint32)))
            for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b
        ],
        columns=["part", "block", "hashes", "counts"],
    )


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    keys = [np.cumsum(_from_planes(x, np.uint64), dtype=np.uint64) for x in asked["hashes"]]
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_from_planes(x, np.uint32) for x in asked["counts"]])
    total = np.bincount(place, weights=counts)[place].astype(np.int64)
    ends = np.cumsum([len(k) for k in keys])[:-1]
    return pd.DataFrame({"part": asked["part"], "block": asked["block"], "totals": [_planes(t) for t in np.split(total, ends)]})


def answers(asked: DataFrame) -> DataFrame:
    """Answer all questions (rows of :func:`ask`)."""
    return asked.groupBy("part").applyInPandas(_answer, ANSWERED)


def totals(answered: pd.DataFrame) -> np.ndarray:
    """The corpus count of each distinct key of a block, in ascending order of the keys."""
    parts = [_from_planes(x, np.int64) for x in answered.sort_values("part")["totals"]]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)
