import random

import pytest
from pyspark.sql import functions as F

from plantpulse.llm import repeated_passages

SCHEMA = "doc_id long, text string, row string, repeats string"
LENGTH = 40


def plain_repeats(texts: list[bytes], length: int) -> list[bytes]:
    """What is left of each text when every string is looked up in all those that start earlier."""
    seen, left = set(), []
    for text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            piece = text[at:at + length]
            if piece in seen:
                gone[at:at + length] = b"x" * length
            seen.add(piece)
        left.append(bytes(b for b, g in zip(text, gone) if not g))
    return left


def corpus() -> list[str | None]:
    rng = random.Random(3)
    words = ["the", "of", "é", "naïve", "\x00", "日本語", "\n"] + ["".join(rng.choice("abcde") for _ in range(rng.randrange(1, 9))) for _ in range(200)]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [make(12) for _ in range(6)] + ["ab" * 60, "z" * 90]
    texts: list[str | None] = [None, "", "short", "z" * 500, "ab" * 300]
    for _ in range(120):
        texts.append(" ".join(rng.choice([make(rng.randrange(1, 30)), rng.choice(passages)]) for _ in range(rng.randrange(1, 6))))
    for text in texts[5:40]:
        at = rng.randrange(len(text))
        texts.append(text[:at] + "#" + text[at + 1:])
    return texts + texts[5:15] + [make(30_000)]


@pytest.mark.parametrize("batch,per_bucket", [(10_000, 50_000), (7, 40)])
def test_equals_looking_up_every_string(spark, batch, per_bucket):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = repeated_passages.repeated_passages(docs, length=LENGTH, anchors_per_bucket=per_bucket)
        got = found.select("doc_id", repeated_passages.without(F.col("text"), F.col("repeats")).alias("cut")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = plain_repeats([(t or "").encode() for t in texts], LENGTH)
    assert {r.doc_id: bytes(r.cut.kept) for r in got} == dict(enumerate(want))


def test_odd_rows(spark):
    text = "".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, text, "", ""), (1, text, "", ""), (None, text, "", ""), (2, "é" * 60 + "a", "", ""), (3, "aé" + "é" * 60, "", "")], SCHEMA)
    found = repeated_passages.repeated_passages(docs, length=LENGTH)
    cut = repeated_passages.without(F.col("text"), F.col("repeats"), whole_characters=True)
    got = {(r.doc_id, r.kept.decode()) for r in found.select("doc_id", cut.kept.alias("kept")).collect()}
    assert got >= {(None, text), (1, "")} and all("�" not in k for _, k in got)
    assert repeated_passages.repeated_passages(docs.limit(0)).count() == 0


def test_merge_of_front_coded_runs():
    rng = random.Random(1)
    for runs in (1, 2, 3, 7):
        parts = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randrange(12))) for _ in range(rng.randrange(1, 60))) for _ in range(runs)]
        run, shared = repeated_passages.merged([repeated_passages.front_coded(p) for p in parts])
        heads = [iter(p) for p in parts]
        order = [next(heads[r]) for r in run]
        assert order == sorted(sum(parts, []))
        assert list(shared[1:]) == [repeated_passages.shared_prefix(a, b) for a, b in zip(order, order[1:])]


def test_filter_on_a_cut_text_does_not_cut_it_again(spark):
    docs = spark.createDataFrame([(1, "abc"), (2, None)], "doc_id long, text string")
    cut = repeated_passages.repeated_passages(docs).select("doc_id", repeated_passages.without(F.col("text"), F.col("repeats")).alias("cut")).where("cut.kept != ''").select("doc_id", "cut.kept")
    assert [(r.doc_id, bytes(r.kept)) for r in cut.collect()] == [(1, b"abc")]
    assert cut._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
