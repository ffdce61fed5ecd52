"""Fluency scores of documents from the n-gram counts of the whole corpus.

Stupid backoff (Brants et al., 2007): a word scores the share of its longest
seen n-gram among the n-gram's contexts, times 0.4 for every word of context
given up. A document does not vouch for itself: its own occurrences are taken
off every count first.

The count tables are partitioned by n-gram hash and joined to the n-grams of
the documents in three steps. (1) Documents are dealt into blocks of bounded
size; a block lists its distinct n-grams once, with their counts. (2) Each
partition of the count tables adds up the counts of all blocks and answers
every block (:mod:`tidemark.llm.keycounts`). (3) The blocks look up their
n-grams and sum the scores of each document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import keycounts
from tidemark.sources.tables import written

ORDER = 3
BACKOFF = 0.4
BLOCK_CHARS = 2_500_000
JOB = "ngrams"
MIX = np.uint64(0x9E3779B97F4A7C15)
START = np.uint64(1)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ (a >> np.uint64(29))) * MIX + b
    return (x ^ (x >> np.uint64(32))) * MIX


def block_ngrams(texts: list[str], order: int, bits: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each place, shape (order + 1, places), and each place's text.

    Row 0 is the empty n-gram, whose count is the size of the corpus. Each text
    begins with ``order - 1`` start marks, so every word has full context.
    """
    words = [t.split() for t in texts]
    codes, names = pd.factorize(np.array([w for ws in words for w in ws], object))
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in names), np.uint64, len(names))
    sizes = np.array([len(ws) for ws in words])
    text_of = np.repeat(np.arange(len(texts)), sizes + order - 1)
    place = np.arange(len(codes)) + (order - 1) * (np.repeat(np.arange(len(texts)), sizes) + 1)
    words_at = np.full(len(text_of), START)
    words_at[place] = hashes[codes] if len(codes) else words_at[place]
    grams = np.zeros((order + 1, len(text_of)), np.uint64)
    grams[0] = ~np.uint64(0)  # start marks are no words of the corpus
    grams[0, place] = 0
    opening = np.concatenate(([True], text_of[1:] != text_of[:-1]))[: len(text_of)]
    for n in range(1, order + 1):
        context = np.roll(grams[n - 1] if n > 1 else np.zeros_like(grams[0]), 1)
        context[opening] = 0
        grams[n] = _mixed(context, words_at + np.uint64(n))
    return grams >> np.uint64(64 - bits), text_of


def _asked(order: int, parts: int, bits: int):
    def ask(pdf: pd.DataFrame) -> pd.DataFrame:
        grams, _ = block_ngrams(pdf["text"].tolist(), order, bits)
        return keycounts.ask(int(pdf["block"].iat[0]), grams.ravel(), parts, bits)

    return ask


def _scored(order: int, bits: int):
    def score(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        grams, text_of = block_ngrams(docs["text"].tolist(), order, bits)
        totals = keycounts.totals(answers)
        _, place = np.unique(grams, return_inverse=True)
        place = place.reshape(grams.shape)
        _, pair, own = np.unique(text_of * len(totals) + place, return_inverse=True, return_counts=True)
        others = (totals[place] - own[pair].reshape(place.shape)).astype(float)
        size = np.maximum(others[0], 1)  # at words; start marks are left out below
        value = np.log(BACKOFF**order / size)  # a word that no other document has
        for n in range(1, order + 1):
            context = np.concatenate(([1.0], others[n - 1, :-1])) if n > 1 else size
            seen = others[n] > 0
            value[seen] = np.log(BACKOFF ** (order - n) * others[n, seen] / np.maximum(context, others[n])[seen])
        first = np.concatenate(([True], text_of[1:] != text_of[:-1]))
        mark = np.zeros(len(text_of), bool)
        for i in range(order - 1):
            mark[np.flatnonzero(first) + i] = True
        words = np.bincount(text_of[~mark], minlength=len(docs))
        sums = np.bincount(text_of[~mark], weights=value[~mark], minlength=len(docs))
        return pd.DataFrame({
            "doc_id": docs["doc_id"], "n_words": words, "log_score": sums, "mean_log_score": sums / np.maximum(words, 1),
        })

    return score


def backoff_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) for every row of ``docs`` (doc_id, text).

    Words end at white space. Texts without words (NULL too) score 0. Rows that
    repeat an id and a text each count as a document. ``order`` is 2 or more.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    # Wide enough that fewer than one n-gram in a million shares its hash with another.
    bits = min(64, (order * size).bit_length() + 18)
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    asked = dealt.groupBy("block").applyInPandas(_asked(order, blocks, bits), keycounts.ASKED)
    answers = written(keycounts.answers(asked), JOB)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        _scored(order, bits), f"doc_id {kind}, n_words long, log_score double, mean_log_score double"
    )
