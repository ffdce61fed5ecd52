"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Two sets of generators propose spans. Strict ones find well-formed data that
also passes its check (address parts, card checksum, digit count); these spans
always count. Loose ones propose, with high recall and overlaps, whatever looks
similar: numbers without a country code, cards that fail the checksum, addresses
written with "(at)". Boosted trees learn from the corpus itself how strict spans
look from outside, by coarse format and by the words around them, as opposed to
the bulk of loose ones. A loose span is taken if it scores above a threshold
calibrated on candidates that the trees have not seen. All steps are built-in
column expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import written

KINDS = ["email", "ip", "card", "phone"]

# What each kind looks like. A run of characters is tried once, from its start
# or from the end of the previous match, and never given back, so that long runs
# cost no more than short ones.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)*+",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:[.:][0-9]++){2,}+",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[ ./-]?[0-9]){10,}+",
    "phone": r"(?:(?<![0-9])|\G)(?:\+|00)?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
CONTEXT = 24  # characters on either side that the trees see
CUES = {
    "email": "mail|contact|write|@", "ip": "ip|host|server|address", "card": "card|visa|pay|credit",
    "phone": "phone|tel|call|mobile|fax",
}
PRECISION = 0.99
JOB = "privacy"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(number: Column) -> Column:
    """True if the digit string (at most 19 digits) has a valid check digit."""
    padded = F.lpad(number, 20, "0")
    total = F.lit(0)
    for i in range(20):
        digit = F.substring(padded, i + 1, 1).cast("int")
        total += digit if i % 2 else F.floor(digit / 5).cast("int") + (2 * digit) % 10
    return total % 10 == 0


CHECKS = {
    "email": lambda x: F.lit(True),
    "ip": lambda x: x.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}\z"),
    "card": lambda x: F.length(_digits(x)).between(12, 19) & _luhn(_digits(x)),
    "phone": lambda x: F.length(_digits(x)).between(9, 15),
}


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, found) of the leftmost matches that do not overlap."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), found.alias("found"))
    empty = F.array().cast("array<struct<start:int,end:int,found:string>>")
    joined = F.aggregate(
        F.filter(steps, lambda s: s["found"].isNotNull()),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda a, s: F.struct(
            (a["at"] + s["gap"] + F.length(s["found"])).alias("at"),
            F.concat(a["spans"], F.array(F.struct(
                (a["at"] + s["gap"]).alias("start"), (a["at"] + s["gap"] + F.length(s["found"])).alias("end"), s["found"].alias("found"),
            ))).alias("spans"),
        ),
        lambda a: a["spans"],
    )
    return F.when(text.rlike(pattern), joined).otherwise(empty)


def strict_spans(text: Column) -> Column:
    """Array of (start, kind, end): checked spans by start, then kind in the order of ``KINDS``."""

    def spans(number: int, kind: str) -> Column:
        return F.transform(
            F.filter(matches(text, STRICT[kind]), lambda s: CHECKS[kind](s["found"])),
            lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")),
        )

    return F.sort_array(F.concat(*[spans(i, k) for i, k in enumerate(KINDS)]))


def _candidates(text: Column) -> Column:
    """Array of (start, kind, end, found, before, after) of the loose generators."""

    def spans(number: int, kind: str) -> Column:
        return F.transform(matches(text, LOOSE[kind]), lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end"), s["found"].alias("found"),
            F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))).alias("before"),
            F.substring(text, s["end"] + 1, F.lit(CONTEXT)).alias("after"),
        ))

    return F.concat(*[spans(i, k) for i, k in enumerate(KINDS)])


def _features() -> dict[str, Column]:
    found, before, after = F.col("found"), F.lower("before"), F.lower("after")
    count = lambda pattern: F.length(F.regexp_replace(found, f"[^{pattern}]", "")).cast("double")
    cue = F.lit(False)
    for i, k in enumerate(KINDS):
        cue = cue | ((F.col("kind") == i) & before.rlike(CUES[k]))
    return {
        "f_kind": F.col("kind").cast("double"), "f_digits": count("0-9"), "f_letters": count("A-Za-z"),
        "f_dots": count("."), "f_dashes": count("-"), "f_spaces": count(" "), "f_brackets": count("()"), "f_at": count("@"),
        "f_cue": cue.cast("double"), "f_plus": (found.startswith("+") | before.endswith("+")).cast("double"),
        "f_joined": (before.rlike(r"[\p{L}0-9]\z") | after.rlike(r"^[\p{L}0-9]")).cast("double"),
        "f_numbers_near": F.length(F.regexp_replace(F.concat(before, after), "[^0-9]", "")).cast("double"),
    }


def _accepted(candidates: DataFrame) -> DataFrame | None:
    """(row_id, start, kind, end) of the loose candidates that the trees accept; None if there is nothing to learn.

    ``candidates`` has the features and ``strict``, whether a strict span lies there.
    Every candidate counts: three quarters teach the trees and the rest set the
    threshold. Candidates that look alike to the trees are one row with their number
    as its weight, so the rows grow with the kinds of spans and not with the corpus.
    """
    inputs = [c for c in candidates.columns if c.startswith("f_")]
    vectors = VectorAssembler(inputCols=inputs, outputCol="features")
    counted = written(
        candidates.groupBy(*inputs, F.col("strict").cast("double").alias("label"), (F.pmod(F.xxhash64("row_id", "start", "kind"), F.lit(4)) > 0).alias("teaches"))
        .agg(F.count(F.lit(1)).cast("double").alias("n")), JOB,
    )
    learn, check = (vectors.transform(counted.where(part)) for part in ("teaches", "NOT teaches"))
    if learn.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1, weightCol="n").fit(learn)
    chance = vector_to_array("probability")[1]
    # The lowest score from which on candidates are as pure as asked for.
    seen = model.transform(check).select(F.round(chance, 3).alias("p"), "label", "n").groupBy("p").agg(
        F.sum(F.col("label") * F.col("n")).alias("good"), F.sum("n").alias("n")
    ).orderBy(F.desc("p")).collect()  # at most 1001 rows
    good = n = 0.0
    threshold = 1.1
    for r in seen:
        good, n = good + r["good"], n + r["n"]
        if good >= PRECISION * n:
            threshold = r["p"]
    return model.transform(vectors.transform(candidates.where("NOT strict"))).where(F.round(chance, 3) >= threshold).select("row_id", "start", "kind", "end")


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def private_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, strict, spans) for every row of ``docs`` (doc_id, text).

    ``strict`` holds the checked spans and ``spans`` these with the accepted loose
    ones, as arrays of (start, kind, end) in code points, kinds numbered as in
    ``KINDS``. A NULL text is an empty one. ``text_hash`` tells rows with the same
    doc_id apart.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    near = texts.text.rlike(r"[0-9@]|\([aA][tT]\)|\[[aA][tT]\]")
    none = F.array()
    found = written(texts.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", F.xxhash64("text").alias("text_hash"),
        F.when(near, strict_spans(F.col("text"))).otherwise(none.cast("array<struct<start:int,kind:int,end:int>>")).alias("strict"),
        F.when(near, _candidates(F.col("text"))).otherwise(
            none.cast("array<struct<start:int,kind:int,end:int,found:string,before:string,after:string>>")).alias("loose"),
    ), JOB)
    apart = lambda a, b: (a["end"] <= b["start"]) | (b["end"] <= a["start"])
    candidates = found.where(F.size("loose") > 0).select("row_id", "strict", F.explode("loose").alias("c")).select(
        "row_id", "c.*", F.exists("strict", lambda s: ~apart(s, F.col("c"))).alias("strict")
    )
    added = _accepted(written(candidates.select("row_id", "start", "kind", "end", "strict", *[c.alias(n) for n, c in _features().items()]), JOB))
    plain = found.select("row_id", "doc_id", "text_hash", "strict")
    if added is None:
        return plain.select("doc_id", "text_hash", "strict", F.col("strict").alias("spans"))
    more = written(added.groupBy("row_id").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more")), JOB)
    return plain.join(more, "row_id", "left").select(
        "doc_id", "text_hash", "strict",
        F.when(F.col("more").isNull(), F.col("strict")).otherwise(F.sort_array(F.concat("strict", "more"))).alias("spans"),
    )


def report_private_data(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data for every row of ``docs``; see :func:`private_spans`."""
    count = lambda i: F.size(F.filter("strict", lambda s: s["kind"] == i)).cast("long")
    return private_spans(docs).select(
        "doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
        F.sha2(_listed(F.col("strict")).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with a tag such as ``<EMAIL>`` in place of each run of overlapping spans."""
    tags = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    done = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] < a["at"], a["parts"]).otherwise(F.concat(
                a["parts"], F.array(F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.get(tags, s["kind"]))
            )).alias("parts"),
        ),
        lambda a: F.concat(F.array_join(a["parts"], ""), F.substring(text, a["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, done).otherwise(text)


def without_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by tags; all rows and columns stay."""
    spans = written(
        private_spans(docs).where(F.size("spans") > 0).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.first("spans").alias("_spans")), JOB,
    )
    joined = docs.join(spans, docs["doc_id"].eqNullSafe(spans["_id"]) & (F.xxhash64(docs["text"]) == spans["_hash"]), "left")
    cleaned = F.when(spans["_spans"].isNull(), docs["text"]).otherwise(redacted(docs["text"], spans["_spans"]))
    return joined.select(*[cleaned.alias("text") if c == "text" else docs[c] for c in docs.columns])
