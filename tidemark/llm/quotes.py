"""Conversations from messages that quote each other.

Mail and forum messages repeat what they answer, behind one ``>`` for each level.
Quotes are parsed by level and compared, by a hash of the whole normalised
passage, with what messages wrote themselves; the latest earlier message that
wrote a reply's outermost quote, if possible below the same quote as there, is
the one it answers. Only quotes that are no message's whole text are compared
line by line. Following these links gives
the conversations: replies come after what they answer, and quotes are left out.
Everything runs as joins and groupings; the messages of a conversation are never
gathered in one place, the output is sorted over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.running import latest_before
from tidemark.sources.tables import written

QUOTE = r"^(?:[ \t]*>)+[ \t]?"
JOB = "quotes"


def _level(line: Column) -> Column:
    """Number of quote marks that ``line`` begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), "[^>]", ""))


def _normal(line: Column) -> Column:
    """Letters and digits of a line without its quote marks, in lower case and with single spaces."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE, "")), r"[^\p{L}\p{M}\p{N}]+", " "))


def own_text(text: Column) -> Column:
    """``text`` without quoted lines and without blank lines around the rest."""
    kept = F.filter(F.split(text, "\r?\n", -1), lambda x: _level(x) == 0)
    return F.regexp_replace(F.array_join(kept, "\n"), r"^\s+|\s+\z", "")


def _pool(messages: DataFrame) -> DataFrame:
    """``messages`` without exact repeats, each with a key ``me`` of its own, which sorts as its number does."""
    rows = messages.select("scope", "message", "role", "text").distinct()
    return written(rows.withColumn("me", F.struct("message", F.xxhash64(
        F.to_json(F.struct("scope", "role", "text"), {"ignoreNullFields": "false"})).alias("mark"))), JOB)


def _authors(passages: DataFrame) -> DataFrame:
    """(me, rank, parent): the latest earlier message that wrote a passage, for each one quoted.

    ``passages`` has (me, passage, rank), with a NULL rank for what ``me`` wrote itself.
    """
    sides = passages.select(
        "passage", "me", F.col("rank").isNull().alias("wrote"), "rank", F.when(F.col("rank").isNull(), F.col("me")).alias("author"),
        F.col("me.message").alias("message"),
    )
    # At one number, quoting sorts before writing: a message answers only those with smaller numbers.
    found = latest_before(sides, "author", ["message", "wrote", "me", "rank"], ["passage"])
    return found.where("NOT wrote AND author_before IS NOT NULL").select("me", "rank", F.col("author_before").alias("parent"))


def reply_links(pool: DataFrame) -> DataFrame:
    """(me, parent): what each quoting message of ``pool`` (scope, message, text, me) answers.

    Quotes are looked up within a scope, such as a mailbox, among messages with a
    smaller ``message`` number; a message without a number has no place in that
    order and no links. Of several messages with the quoted text, those that quote
    the same text above it go first, then the latest counts. A quote of parts of a
    message goes by its lines: the parent is the latest author of most of them.
    """
    line = lambda x: F.struct(_level(x).alias("level"), _normal(x).alias("normal"))
    parsed = pool.where("message IS NOT NULL AND text IS NOT NULL").select(
        "scope", "me", F.filter(F.transform(F.split("text", "\r?\n", -1), line), lambda x: x["normal"] != "").alias("lines")
    ).withColumn("outer", F.array_min(F.filter(F.transform("lines", lambda x: x["level"]), lambda n: n > 0)))
    at = lambda level: F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == level), lambda x: x["normal"]), " ")
    texts = parsed.select(
        "scope", "me", "outer", F.transform("lines", lambda x: F.struct(x["level"].alias("level"), F.xxhash64("scope", x["normal"]).alias("passage"))).alias("lines"),
        at(F.lit(0)).alias("own"), at(F.lit(1)).alias("above"), at(F.col("outer")).alias("quote"), at(F.col("outer") + 1).alias("before"),
    )
    alone = lambda text: F.when(F.col(text) != "", F.xxhash64("scope", text))
    below = lambda text, over: F.when((F.col(text) != "") & (F.col(over) != ""), F.xxhash64("scope", text, F.lit("below"), over))
    hashed = written(texts.select(
        "me", "outer", "lines", alone("own").alias("own"), below("own", "above").alias("own_below"),
        alone("quote").alias("quote"), below("quote", "before").alias("quote_below"),
    ), JOB)
    kind = lambda passage, rank: F.struct(F.col(passage).alias("passage"), F.lit(rank).cast("int").alias("rank"))
    whole = hashed.select("me", F.explode(F.array(kind("own", None), kind("own_below", None), kind("quote", 1), kind("quote_below", 2))).alias("p"))
    links = written(
        _authors(written(whole.select("me", "p.*").where("passage IS NOT NULL"), JOB))
        .groupBy("me").agg(F.max_by("parent", "rank").alias("parent")), JOB,
    )
    rest = written(hashed.where("outer IS NOT NULL").join(links, "me", "left_anti").select("me", "lines"), JOB)
    if rest.isEmpty():
        return links
    lines = lambda df: df.select("me", F.explode("lines").alias("l")).select("me", "l.passage", F.when(F.col("l.level") > 0, F.col("l.level")).alias("rank"))
    parts = written(lines(hashed).where("rank IS NULL").unionByName(lines(rest).where("rank IS NOT NULL")), JOB)
    votes = _authors(parts).groupBy("me", "rank", "parent").agg(F.count(F.lit(1)).alias("n"))
    best = F.max_by("parent", F.struct(-F.col("rank"), F.col("n"), F.col("parent")))
    return links.unionByName(votes.groupBy("me").agg(best.alias("parent")))


def conversations(messages: DataFrame) -> DataFrame:
    """Messages without quotes in reply order: (scope, thread, depth, message, parent, role, content).

    ``messages`` has (scope, message, role, text). ``thread`` is the message that
    a conversation began with and ``depth`` the number of answers in between; the
    rows are sorted by scope, thread, depth and message. Messages without text,
    or with nothing but quotes, keep their place with an empty content. Only rows
    equal in all columns count as one message: different rows with one number
    stay apart, and so do rows without a number or scope.
    """
    pool = _pool(messages)
    links = written(reply_links(pool), JOB)
    # Every link is followed to its end by doubling: up, the message reached so far, and the steps taken.
    # Messages that have reached the start of their thread are looked up by others but not followed again.
    path = written(
        pool.select("me").join(links, "me", "left").select(
            "me", "parent", F.coalesce("parent", "me").alias("up"), F.col("parent").isNotNull().cast("int").alias("depth"),
            F.col("parent").isNull().alias("done"),
        ), JOB,
    )
    while not path.where("NOT done").isEmpty():
        above = path.select(F.col("me").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("done").alias("ends"))
        longer = path.where("NOT done").join(above, "up").select(
            "me", "parent", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("done")
        )
        path = written(path.where("done").unionByName(longer), JOB)
    return (
        pool.join(path, "me")
        .select("scope", F.col("up.message").alias("thread"), "depth", "message", F.col("parent.message").alias("parent"), "role",
                F.coalesce(own_text(F.col("text")), F.lit("")).alias("content"))
        .orderBy("scope", "thread", "depth", "message")
    )
