"""Held-out accuracy of the operators that learn from labelled texts."""

import random

from pyspark.sql import functions as F

from plantpulse.llm import language_id, quality

SCHEMA = "doc_id long, text string, lang string, quality int, score string"
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ter"], "cc": ["ñe", "ción", "ar", "os"]}


def rows(n: int, seed: int):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(20, 400))]
        good = rng.random() < 0.7
        out.append((i, " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words), lang, int(good), "x"))
    return out


def test_language_of_unseen_texts(spark):
    known = spark.createDataFrame(rows(600, 1) + [(900, None, "aa", 1, ""), (901, "12", "aa", 1, ""), (902, "text", None, 1, "")], SCHEMA)
    unseen = rows(200, 2)
    odd = [(900, None, "", 0, ""), (901, "", "", 0, ""), (902, "12 + 3 !", "", 0, ""), (903, "ka", "", 0, ""), (904, "schein " * 60_000, "", 0, "")]
    net = language_id.train(known)
    docs = spark.createDataFrame(unseen + odd, SCHEMA)
    got = {r.doc_id: r.found for r in docs.select("doc_id", language_id.identify(net, F.col("text")).alias("found")).collect()}
    assert sum(got[i].lang == lang for i, _, lang, _, _ in unseen) >= 190
    assert [got[i].lang for i in (900, 901, 902)] == ["und"] * 3 and got[904].lang == "bb"
    assert all(0 <= f.score <= 1 for f in got.values())


def test_without_labels_every_language_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, None)], SCHEMA)
    found = docs.select(language_id.identify(language_id.train(docs), F.col("text")).alias("f")).first().f
    assert (found.lang, found.score) == ("und", 0)


def test_quality_of_unseen_texts(spark):
    known = spark.createDataFrame(rows(600, 3), SCHEMA)
    labels = known.select("doc_id", "quality").unionByName(spark.createDataFrame([(None, 1), (5000, 0), (3, None)], "doc_id long, quality int"))
    ranker = quality.train(known, labels)
    unseen = rows(200, 4)
    docs = spark.createDataFrame(unseen + [(900, None, "", 0, ""), (901, "", "", 0, "")], SCHEMA)
    got = {r.doc_id: r.s for r in docs.select("doc_id", quality.score(ranker, F.col("text")).alias("s")).collect()}
    assert sum((got[i] >= 0.5) == bool(good) for i, _, _, good, _ in unseen) >= 190
    assert got[900] == got[901] and all(0 <= s <= 1 for s in got.values())


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "text", "", 1, "")], SCHEMA)
    assert docs.select(quality.score(quality.train(docs, docs.limit(0)), F.col("text")).alias("s")).first().s == 0.5
