"""Quality rules: does a document read like the trusted part of the corpus?

A document's n-grams are pairs of endings of neighbouring words, hashed into a
fixed number of buckets: endings carry grammar, punctuation and layout, and few
of them cover any vocabulary. Two multinomials over the buckets are counted, one
of trusted documents and one of the whole raw corpus. A document's score is the
log-likelihood ratio of its n-grams between the two, divided by their number;
documents below the threshold are dropped, as are those that fail plain rules on
length and repetition. Everything runs as built-in column expressions.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import written

SPACE = " \t\n\x0b\f\r"
BUCKETS = 1 << 14
RUN = 5  # words of a run that counts as repeated
ENDING = 2  # characters of a word's ending
LOST = 0.005  # share of trusted documents that may fall below the threshold
BINS = 1000  # bins for each unit of the score, to find the threshold
JOB = "quality"


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[^ \x09-\x0D]+"), F.lit(0))


def run_hashes(words: Column, width: int = RUN) -> Column:
    """A hash of the ``width`` words from each place on."""
    return F.when(F.size(words) > width, F.transform(
        F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)])
    ))


def repeated_words(runs: Column, width: int = RUN) -> Column:
    """How many words lie in runs of ``width`` words that occur twice or more in the text, from :func:`run_hashes`."""
    placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    neighbours = F.zip_with(
        placed, F.slice(placed, 2, F.size(placed)),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(neighbours)))
    covered = F.aggregate(
        starts, F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(width), i - s["last"])).alias("n")),
        lambda s: s["n"],
    )
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered).otherwise(0).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def ending_pairs(words: Column) -> Column:
    """Buckets of the pairs of neighbouring word endings; the first word pairs with nothing."""
    ends = F.transform(words, lambda w: F.substring(w, -ENDING, ENDING))
    return F.zip_with(
        ends, F.concat(F.array(F.lit("")), ends),
        lambda a, b: F.pmod(F.xxhash64(b, a), F.lit(BUCKETS)).cast("int"),
    )


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> Column:
    """The log ratio of every bucket between trusted documents and all ``docs``, as one constant array."""
    # Two bytes a word are shuffled, not the text; the trusted documents may be too many to broadcast.
    # A plain explode would filter on the size of the buckets before the join and so work them out twice.
    short = docs.select("doc_id", ending_pairs(words_of(F.col("text"))).cast("array<smallint>").alias("buckets"))
    marked = short.join(trusted.withColumn("trusted", F.lit(1)).hint("shuffle_hash"), "doc_id", "left")
    pairs = marked.select(F.coalesce("trusted", F.lit(0)).alias("trusted"), F.explode_outer("buckets").alias("bucket"))
    counts = {
        r["bucket"]: (r["raw"], r["target"])
        for r in pairs.groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.sum("trusted").alias("target")).collect()
        if r["bucket"] is not None
    }
    raw, target = (sum(c[i] for c in counts.values()) + BUCKETS for i in (0, 1))
    ratio = lambda a, b: math.log((b + 1) / target) - math.log((a + 1) / raw)
    return F.split(F.lit(",".join(f"{ratio(*counts.get(i, (0, 0))):.6f}" for i in range(BUCKETS))), ",").cast("array<double>")


def percentile(scores: DataFrame, share: float) -> float | None:
    """The exact percentile of ``scores`` (score), between neighbours in proportion; None without rows.

    Counts by bin tell where it lies, so only the scores of one or two bins are gathered.
    """
    place = F.floor(F.col("score") * BINS)
    bins = sorted((r["bin"], r["count"]) for r in scores.groupBy(place.alias("bin")).count().collect())
    if not bins:
        return None
    at = share * (sum(n for _, n in bins) - 1)
    ends = list(accumulate(n for _, n in bins))
    first, last = bisect_right(ends, math.floor(at)), bisect_right(ends, math.ceil(at))
    near = sorted((r["score"], r["count"]) for r in scores.where(place.between(bins[first][0], bins[last][0])).groupBy("score").count().collect())
    ranks = list(accumulate((n for _, n in near), initial=ends[first] - bins[first][1]))[1:]
    low, high = (near[bisect_right(ranks, k)][0] for k in (math.floor(at), math.ceil(at)))
    return low + (at - math.floor(at)) * (high - low)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its counts, score and verdict.

    ``labels`` (doc_id, quality) names trusted documents by quality 1. The
    threshold is the score that all but a share ``LOST`` of these reach; without
    trusted documents only the plain rules decide.
    A NULL text is an empty one; a text without words scores 0 and fails.
    """
    trusted = written(labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct(), JOB)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ratios = likelihood_ratios(texts, trusted)
    split = texts.withColumn("words", words_of(F.col("text"))).withColumn("runs", run_hashes(F.col("words")))
    score = F.aggregate(ending_pairs(F.col("words")), F.lit(0.0), lambda s, b: s + F.get(ratios, b))
    measured = written(
        split.select(
            "doc_id", F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            repeated_lines(F.col("text")).alias("n_dup_lines"), repeated_words(F.col("runs")).alias("n_repeat_words"),
            (score / F.greatest(F.size("words"), F.lit(1))).alias("score"),
        ), JOB,
    )
    threshold = percentile(written(measured.join(trusted, "doc_id", "left_semi").select("score"), JOB), LOST)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    good = F.col("score") >= F.lit(-math.inf if threshold is None else threshold)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & good).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
