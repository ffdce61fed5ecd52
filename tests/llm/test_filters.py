"""Toxicity, quality, decontamination, personal data and conversations on small made-up rows."""

import math
import os
import random
import re

from pyspark.ml.classification import GBTClassifier

import corpus_pipeline
from tidemark.llm import decontamination, privacy, quality, queries, quotes, toxicity


def test_toxicity_on_held_out_documents(spark, sf001):
    scores = queries.toxicity_scores(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.95 * len(rows)


def test_folding_finds_disguised_words(spark):
    rnd = random.Random(2)
    plain = lambda: " ".join(rnd.choice(["calm", "green", "river", "table", "seven"]) for _ in range(40))
    docs = [(i, plain() + (" rotten rotten" if i % 4 == 0 else "")) for i in range(80)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in docs], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(docs, "doc_id long, text string"), labels)
    new = spark.createDataFrame([(1, plain() + " r0tt3n rоtten"), (2, plain()), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r.s for r in new.select("doc_id", toxicity.toxicity_score(lexicon)("text").alias("s")).collect()}
    assert got[1] > 0.5 > max(got[2], got[3], got[4])


def test_every_labelled_document_teaches_the_lexicon(spark):
    # One toxic document in 300 has the rare word; words made up for the test.
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "CASE WHEN id % 300 = 0 THEN 'calm grimble' WHEN id % 3 = 0 THEN 'calm rotten' ELSE 'calm river' END AS text",
    )
    lexicon = toxicity.learn_lexicon(docs, docs.selectExpr("doc_id", "CAST(doc_id % 3 = 0 AND doc_id % 300 > 0 OR doc_id = 0 AS INT) AS toxic"))
    # 3,960 toxic documents hold "rotten", one holds "grimble": the weight is that of exact counts.
    assert lexicon.weights.keys() == {"rotten"}
    assert abs(lexicon.weights["rotten"] - math.log(3960.5 / 3962 / (0.5 / 8040))) < 1e-9


def test_few_labels_meet_the_texts_by_the_same_join_as_many(spark, capsys):
    docs = spark.range(60).selectExpr("id AS doc_id", "CASE WHEN id > 0 THEN 'calm river' END AS text")
    known = toxicity.labelled_texts(docs, docs.selectExpr("doc_id", "CAST(doc_id % 3 AS INT) AS toxic"))
    known.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()} == {0: 19, 1: 20}


def test_every_candidate_teaches_what_personal_data_looks_like(spark):
    # Made-up addresses: one in three is well formed.
    docs = spark.range(24_000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'mail a@b.org' ELSE 'mail a (at) b' END AS text")
    taught = []

    class Trees(GBTClassifier):
        def fit(self, rows, params=None):
            taught.append(rows.agg({"n": "sum"}).first()[0])
            return super().fit(rows, params)

    before, privacy.GBTClassifier = privacy.GBTClassifier, Trees
    try:
        assert privacy.private_spans(docs).count() == 24_000
    finally:
        privacy.GBTClassifier = before
    assert 17_500 < taught[0] < 18_500  # three quarters; the rest sets the threshold


def test_toxicity_without_labels_keeps_all(spark, corpus, nothing):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.without_toxic(corpus, none).count() == corpus.count()
    assert toxicity.score_documents(nothing, none).count() == 0


def test_quality_counts(spark, corpus, nothing):
    none = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judge_quality(corpus, none).collect()}
    assert (got[11].n_dup_lines, got[11].n_words, got[11].word_chars) == (2, 6, 28)
    assert (got[12].n_repeat_words, got[12].base_failed, got[12].kept) == (17, True, False)
    assert (got[3].n_words, got[3].kept, got[6].n_words) == (0, False, 1)
    assert quality.judge_quality(nothing, none).count() == 0


def test_quality_counts_all_trusted_documents(spark):
    docs = spark.range(10_500).selectExpr("id AS doc_id", "concat('w', id, ' of ', id * 7) AS text")
    got = quality.judge_quality(docs, docs.selectExpr("doc_id", "1 AS quality"))
    # Where every document is trusted, trusted and raw counts are equal.
    assert got.where("score != 0").count() == 0


def test_percentile_equals_sorting(spark):
    rnd = random.Random(5)
    for n in (0, 1, 2, 900):
        scores = spark.createDataFrame([(round(rnd.gauss(0, 0.01), 4),) for _ in range(n)], "score double")
        for share in (0.0, 0.005, 0.5, 1.0):
            want = scores.selectExpr(f"percentile(score, {share}D)").first()[0]
            got = quality.percentile(scores, share)
            assert got == want or abs(got - want) < 1e-12


def test_decontamination_equals_comparing_all(spark, corpus):
    text = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"
    part = " ".join(text.split()[:13])
    docs = [(1, f"before, {text.upper()}! after"), (2, part), (3, text[:40]), (4, None), (5, "short one"), (5, "short one"), (None, text)]
    items = [(1, text), (1, text), (2, "short one"), (3, None), (4, "?!"), (None, text)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontamination.contaminated_documents(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, round(r.containment, 3)) for r in found.collect()) == [(1, 1, 1.0), (2, 1, 0.818), (5, 2, 1.0)]
    left = decontamination.without_contaminated(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(r.doc_id for r in left.collect()) == [3, 4]


def test_leaks_equal_looking_for_every_item(spark, nothing):
    rnd = random.Random(8)
    draw = lambda n: [rnd.choice("abcdefgh") for _ in range(n)]
    items = [(i, draw(rnd.choice([1, 2, 3, 4, 5, 6, 9, 14]))) for i in range(60)]
    docs = []
    for i in range(80):
        words = draw(rnd.randint(0, 60))
        for _, item in rnd.sample(items, 2):
            at = rnd.randint(0, len(words))
            words[at:at] = [w if rnd.random() > 0.04 else "z" for w in item]
        docs.append((i // 2 * 2 if i % 8 else None, words))
    runs = lambda words, n: {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
    want, clean = {}, []
    for doc_id, words in docs:
        leaks = {}
        for item_id, item in items:
            n = min(5, len(item))
            share = len(runs(item, n) & runs(words, n)) / len(runs(item, n))
            if share >= 0.8:
                leaks[item_id] = share
        clean += [] if leaks else [(doc_id, " ".join(words))]
        if doc_id is not None:
            want.setdefault(doc_id, []).append(words)
    # Rows with one doc_id count as one document here; each row is judged alone when documents are dropped.
    shares = {}
    for doc_id, texts in want.items():
        for item_id, item in items:
            n = min(5, len(item))
            share = len(runs(item, n) & set().union(*(runs(t, n) for t in texts))) / len(runs(item, n))
            if share >= 0.8:
                shares[doc_id, item_id] = round(share, 6)
    frame = spark.createDataFrame([(d, ", ".join(w), 1) for d, w in docs], "doc_id long, text string, key int")
    tests = spark.createDataFrame([(i, " ".join(w).upper()) for i, w in items], "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.containment, 6) for r in decontamination.contaminated_documents(frame, tests).collect()}
    assert got == shares and any(len(item) < 5 for i, item in items for d in want if (d, i) in got)
    left = decontamination.without_contaminated(frame, tests)
    assert left.columns == frame.columns
    assert sorted((r.doc_id or -1, r.text.replace(",", "")) for r in left.collect()) == sorted((d or -1, t) for d, t in clean)
    assert decontamination.contaminated_documents(nothing, tests).count() == 0 == decontamination.contaminated_documents(frame, tests.limit(0)).count()


def test_personal_data_equals_plain_matching(spark, nothing):
    # Made-up addresses and numbers; the card numbers are public test numbers.
    texts = [
        "a@b.c_x@d.e a@b.c@d.e.f é a.b@c x@y.z.", "1.2.3.4.5.6.7.8 999.1.1.1 001.002.3.4", None, "",
        "+1 (23) 456-7890. +12345678 +1234567890123456", "4111-1111-1111-1111, 4111 1111 1111 1112; 4111  1111 378282246310005, 378282246310005",
        "1" * 3000 + " " + "a." * 3000 + "@ + 1 + 2-3 (4)",
    ]
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    digits = lambda x: re.sub("[^0-9]", "", x)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda x: 12 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in privacy.private_spans(docs).collect():
        want = sorted(
            (m.start(), k, m.end()) for k, (p, good) in enumerate(rules.values())
            for m in re.finditer(p, texts[r.doc_id] or "") if good(m[0])
        )
        assert [tuple(s) for s in r.strict] == want
        assert set(want) <= {tuple(s) for s in r.spans}
    clean = {r.doc_id: r.text for r in privacy.without_private_data(docs).collect()}
    assert clean[5].startswith("<CARD>, ") and clean[2] is None and clean[3] == ""
    assert privacy.report_private_data(nothing).count() == 0


def test_conversations_follow_quotes(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 1, "u", "Hello all\nWho comes?"), (1, 2, "a", "> Who comes?\nI do."), (1, 3, "u", ">> Who comes?\n> I do.\n\nFine!\n"),
        (1, 4, "u", "> hello ALL\nNo."), (1, 4, "u", "> hello ALL\nNo."), (1, 5, None, None), (2, 1, "u", "Who comes?"), (None, 1, "u", "x"),
    ]
    got = quotes.conversations(spark.createDataFrame(rows, "scope long, message long, role string, text string"))
    assert [(r.scope, r.thread, r.depth, r.message, r.parent, r.content) for r in got.collect()] == [
        (None, 1, 0, 1, None, "x"),
        (1, 1, 0, 1, None, "Hello all\nWho comes?"), (1, 1, 1, 2, 1, "I do."), (1, 1, 1, 4, 1, "No."), (1, 1, 2, 3, 2, "Fine!"),
        (1, 5, 0, 5, None, ""), (2, 1, 0, 1, None, "Who comes?"),
    ]


def test_conversations_keep_all_but_exact_repeats(spark):
    # Chat turns made up for the test.
    rows = [(1, 1, "u", "One"), (1, 1, "u", "One"), (1, 1, "a", "Two"), (1, 1, "a", None), (1, None, "u", "Three"), (1, None, "u", "Four"), (1, 2, "a", "> Two\nFive")]
    got = quotes.conversations(spark.createDataFrame(rows, "scope long, message long, role string, text string")).collect()
    assert sorted(r.content for r in got) == ["", "Five", "Four", "One", "Three", "Two"]
    assert [(r.thread, r.parent, r.depth) for r in got if r.content == "Five"] == [(1, 1, 1)]


def test_replies_go_to_the_latest_author_of_the_whole_quote(spark):
    # Chat turns made up for the test; two conversations share one pool.
    rows = [
        (1, "Tea?"), (2, "> Tea?\nYes"), (3, "Cake?"), (4, "> Cake?\nYes"), (5, ">> Tea?\n> Yes\nMilk?"), (6, ">> Cake?\n> Yes\nCream?"),
        (7, "> Yes\nGood"), (8, "Yes"), (9, "> Cream?\nNo\nthanks"), (10, "> thanks\nBye"), (11, "> Never said\nWhat?"),
    ]
    frame = spark.createDataFrame([(1, i, "u", t) for i, t in rows], "scope long, message long, role string, text string")
    got = {r.message: (r.parent, r.thread, r.depth) for r in quotes.conversations(frame).collect()}
    assert got == {
        1: (None, 1, 0), 2: (1, 1, 1), 3: (None, 3, 0), 4: (3, 3, 1), 5: (2, 1, 2), 6: (4, 3, 2),
        7: (4, 3, 2), 8: (None, 8, 0), 9: (6, 3, 3), 10: (9, 3, 4), 11: (None, 11, 0),
    }


def test_pipeline_stages_keep_their_columns(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns
    assert corpus_pipeline.run(spark, sf001).where("NOT restored").count() == 0


def test_redaction_keeps_columns_of_any_name(spark):
    # Made-up address.
    rows = spark.createDataFrame([(1, "to a@b.org now", 7), (None, None, 8)], "doc_id long, text string, _spans int")
    got = sorted(map(tuple, privacy.without_private_data(rows).collect()), key=str)
    assert got == [(1, "to <EMAIL> now", 7), (None, None, 8)]
