"""Phrases whose words occur together more often than their parts would suggest.

The tables of phrase counts follow the layout of external-memory n-gram
estimation: the counts are streams in sorted order, and all a phrase needs to
know about its parts comes from merging sorted streams. In prefix order a phrase
stands next to its first words, in suffix order next to its last words. Merge
joins of the frequent phrases, a small part of all, so give the count of every
left part, of every right part and of the longer phrases around them.

The streams begin in the tasks that read the texts. Each counts the phrases of
some megabytes of text by sorting numbers, so that a common phrase is one row
of a chunk, and Spark adds the chunks up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import written

CHUNK = 8_000_000  # bytes of text counted together
END = b"\xff"  # ends a piece; never part of UTF-8 text
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
# A-Z become a-z, tabs become spaces, and all that ends a piece becomes END.
FOLDED = bytes(END[0] if c in PIECE_ENDS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
COUNTS = pa.schema([("lang", pa.string()), ("head", pa.string()), ("tail", pa.string()), ("times", pa.int64())])
JOB = "collocations"


def chunks(texts: list[bytes], size: int = CHUNK) -> Iterator[bytes]:
    """Texts folded and joined, in chunks of about ``size`` bytes that end where a piece ends."""
    held, length = [], 0
    for text in texts:
        held.append(text.translate(FOLDED))
        length += len(text) + 1
        if length >= size:
            joined, at, held, length = END.join(held), 0, [], 0
            while len(joined) - at > size and (end := joined.find(END, at + size)) >= 0:
                yield joined[at:end]
                at = end + 1
            yield joined[at:]
    if held:
        yield END.join(held)


def phrase_counts(chunk: bytes, longest: int) -> Iterator[tuple[pa.Array, pa.Array | None, np.ndarray]]:
    """(heads, tails, counts) of the phrases in a folded chunk.

    Phrases of ``longest`` words come as their head, all words but one, and their
    last word; a NULL tail stands for a head that ends its piece. Shorter heads have
    no tails. A phrase is coded by the number of its first words and its last word,
    so that sorting brings equal ones together.
    """
    coded = pa.array(chunk.replace(END, b" " + END + b" ").split(), pa.binary()).dictionary_encode()
    names, words = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    end = pc.index(names, pa.scalar(END, pa.binary())).as_py()
    words = np.append(words, end if end >= 0 else len(names))
    inside = words != words[-1]
    phrase, at, text = words, np.flatnonzero(inside), names  # at: where phrases end
    for n in range(1, longest):
        if n > 1:
            at = at[inside[at + 1]] + 1
            keys, numbers = np.unique(phrase[at - 1] * len(names) + words[at], return_inverse=True)
            first, last = np.divmod(keys, len(names))
            text = pc.binary_join_element_wise(text.take(pa.array(first)), names.take(pa.array(last)), pa.scalar(b" ", pa.binary()))
            phrase = np.full(len(words), -1)
            phrase[at] = numbers
        following = words[at + 1] if n == longest - 1 else np.full(len(at), words[-1])
        keys, times = np.unique(phrase[at] * (len(names) + 1) + following, return_counts=True)
        head, tail = np.divmod(keys, len(names) + 1)
        yield text.take(pa.array(head)), names.take(pa.array(tail, mask=tail == words[-1])), times


def counted_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, phrase, times) of all phrases of up to ``longest`` words that ``docs`` (text, lang) hold ``least`` times.

    The phrase of no words, an empty text, counts all words of a language. The
    stream of the longest phrases is dealt out by their heads, so that each head's
    own count is the sum of what stands beside it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column("lang"), batch.column("text").cast(pa.binary())
            for lang in pc.unique(langs).to_pylist():
                for chunk in chunks(texts.filter(pc.equal(langs, lang)).to_pylist()):
                    words = len(chunk.replace(END, b" ").split())
                    yield pa.record_batch([[lang], [""], [None], [words]], schema=COUNTS)
                    for heads, tails, times in phrase_counts(chunk, longest):
                        same = pa.DictionaryArray.from_arrays(np.zeros(len(times), np.int32), [lang])
                        yield pa.record_batch([c.cast(t) for c, t in zip((same, heads, tails, pa.array(times)), COUNTS.types)], schema=COUNTS)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = texts.mapInArrow(count, "lang string, head string, tail string, times long").repartition("lang", "head")
    ends = F.col("tail").isNull()
    # Both tables read all columns of the stream, so Spark shuffles it once.
    heads = dealt.groupBy("lang", "head").agg(F.sum(F.when(ends, F.col("times")).otherwise(0)).alias("last"), F.sum(F.when(ends, 0).otherwise(F.col("times"))).alias("followed"))
    whole = dealt.groupBy("lang", "head", "tail").agg(F.sum(F.when(ends, 0).otherwise(F.col("times"))).alias("times"))
    return (
        heads.select("lang", F.col("head").alias("phrase"), (F.col("last") + F.col("followed")).alias("times"))
        .where((F.col("times") >= least) | (F.col("phrase") == ""))
        .unionByName(whole.where(F.col("times") >= least).select("lang", F.concat_ws(" ", "head", "tail").alias("phrase"), "times"))
    )


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, by how strongly their parts are bound.

    ``docs`` has the columns (text, lang). Texts are lower-cased (A-Z), cut into
    pieces at ``.,;:!?`` and line ends, and into words at spaces and tabs; NULL
    texts are empty and a NULL language is ``und``. A phrase needs ``least``
    occurrences. Cut in two, it scores a million times its count squared over the
    product of the parts' counts, rounded down; the weakest cut gives the phrase's
    score. A phrase goes if a longer one of its language holds it and has ``covered``
    percent of its occurrences or more.

    Returns (lang, rank, phrase, a, l, r, n, score): ``a`` counts the phrase, ``l``
    and ``r`` the parts of its weakest cut, ``n`` all words of the language. Ties go
    to the more frequent phrase, then to byte order.
    """
    counts = counted_phrases(docs, longest, least)
    stream = written(counts.withColumn("words", F.filter(F.split("phrase", " "), lambda w: w != "")), JOB)
    phrases = stream.where(F.size("words") >= 2).withColumnRenamed("times", "a")

    def part(start: str, length: str) -> F.Column:
        return F.expr(f"array_join(slice(words, {start}, {length}), ' ')")

    def counted(key: str, count: str) -> DataFrame:
        return stream.select("lang", F.col("phrase").alias(key), F.col("times").alias(count)).hint("merge")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    parts = cuts.select("lang", "phrase", "a", "k", part("1", "k").alias("prefix"), part("k + 1", "size(words) - k").alias("suffix"))
    bound = parts.join(counted("prefix", "l"), ["lang", "prefix"]).join(counted("suffix", "r"), ["lang", "suffix"])
    # Decimals, since the products may exceed 64 bits.
    score = F.expr("(1000000BD * cast(a AS decimal(19, 0)) * a) div (cast(l AS decimal(19, 0)) * r)")
    scored = bound.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where(F.size("words") > 2).select(
        "lang", "a", F.expr("""explode(array_distinct(flatten(transform(sequence(2, size(words) - 1), length ->
            transform(sequence(1, size(words) - length + 1), start -> array_join(slice(words, start, length), ' '))))))""").alias("phrase"),
    )
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = scored.join(around.hint("merge"), ["lang", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {covered} * a"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = left.withColumn("rank", rank).where(F.col("rank") <= top)
    sizes = stream.where("phrase = ''").select("lang", F.col("times").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
