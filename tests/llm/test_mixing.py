import numpy as np
import pyarrow as pa
import pytest

from plantpulse.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, words long, probability string"


def test_rake_meets_every_marginal():
    cells = np.random.default_rng(1).integers(50, 100, (3, 4, 2)).astype(float)
    targets = [np.array([0.2, 0.3, 0.5]), np.full(4, 0.25), np.array([0.6, 0.4])]
    raked = cells * mixing.rake(cells, targets)
    for axis, target in enumerate(targets):
        assert raked.sum(tuple(i for i in range(3) if i != axis)) / cells.sum() == pytest.approx(target, abs=1e-6)


def test_rake_with_empty_cells_and_bounds():
    assert (mixing.rake(np.zeros((2, 2)), [np.full(2, 0.5)] * 2) == 1).all()
    factors = mixing.rake(np.diag([90.0, 10.0]), [np.array([0.5, 0.5]), np.array([0.9, 0.1])], most=2)
    assert factors.max() <= 2 and factors.min() >= 0.02


def drawn_rows(mixed):
    """Every draw as a row, so that repeated ones count."""
    return mixed.loc[mixed.index.repeat(mixed.draws)]


def test_mix_reaches_the_targets(spark):
    rows = [(i, "t", ["en", "en", "de", None][i % 4], "big" if i % 3 else f"s{i % 7}", 10, "old") for i in range(20_000)]
    docs = spark.createDataFrame(rows + [(None, None, None, None, None, None)], SCHEMA)
    mixed = mixing.mix(docs, {"source": {"big": 0.5}, "lang": {"en": 0.4, "de": 0.3}}, "words", keep=0.5)
    drawn = drawn_rows(mixed.toPandas())
    assert mixed.columns == [*docs.columns[:-1], "probability", "draws", "drawn"] and mixed.count() == len(rows) + 1
    assert len(drawn) / len(rows) == pytest.approx(0.5, abs=0.02)
    assert (drawn.source == "big").mean() == pytest.approx(0.5, abs=0.02)
    assert (drawn.lang == "en").mean() == pytest.approx(0.4, abs=0.02)
    assert drawn.lang.isna().mean() == pytest.approx(0.3, abs=0.02)
    assert mixing.mix(docs.limit(0), {"source": {"big": 0.5}}, "words").count() == 0


def test_no_source_has_more_than_the_largest_share(spark):
    rows = [(i, "t", ["en", "de"][i % 10 == 0], "web" if i % 2 else f"s{i // 2 % 8}" if i % 100 else None, 10, None) for i in range(40_000)]
    mixed = mixing.mix(spark.createDataFrame(rows, SCHEMA), {"source": 0.2, "lang": {"en": 0.6, "de": 0.4}}, "words").toPandas()
    drawn = drawn_rows(mixed)
    assert (drawn.source == "web").mean() == pytest.approx(0.2, abs=0.02)
    assert (drawn.lang == "de").mean() == pytest.approx(0.4, abs=0.02)
    assert mixed.probability.max() == pytest.approx(1) and drawn.source.isna().any()


def test_languages_without_a_target_keep_their_share(spark):
    rows = [(i, "t", {0: None, 1: "it", 2: "pt", 3: "de"}.get(i % 20, "en") if i % 500 else f"x{i % 3}", "s", 10, None) for i in range(40_000)]
    mixed = mixing.mix(spark.createDataFrame(rows, SCHEMA), {"source": 0.2, "lang": {"en": 0.8, "de": 0.1, "fr": 0.1}}, "words").toPandas()
    drawn = drawn_rows(mixed).lang.fillna("none").value_counts(normalize=True)
    assert [drawn["none"], drawn["it"], drawn["pt"]] == pytest.approx([0.05] * 3, abs=0.01)
    assert drawn["en"] / drawn["de"] == pytest.approx(8, rel=0.1) and "fr" not in drawn
    assert drawn[drawn.index.str.startswith("x")].sum() == pytest.approx(0.002, abs=0.0015)


def test_rare_documents_leave_the_draw_of_others_alone(spark):
    targets = {"source": 0.2, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}
    rows = [(i, "t", ["en", "en", "de", "es"][i % 4], f"s{i % 9}", 10, None) for i in range(20_000)]
    draws = [mixing.mix(spark.createDataFrame(rows + more, SCHEMA), targets, "words").toPandas()
             for more in ([], [(20_000 + i, "t", "fr", f"s{i % 9}", 10, None) for i in range(20)])]
    before, after = (drawn_rows(d)[lambda r: r.lang != "fr"].lang.value_counts() for d in draws)
    assert after.to_dict() == pytest.approx(before.to_dict(), rel=0.05)
    french = draws[1][draws[1].lang == "fr"]
    assert french.draws.min() >= 3 and draws[1].draws.max() <= 4


def test_targets_out_of_reach_go_to_the_others():
    assert mixing.reachable(np.array([0.5, 0.3, 0.2]), np.array([0.1, 1, 1])) == pytest.approx([0.1, 0.54, 0.36])
    assert mixing.reachable(np.array([0.5, 0.5]), np.array([0.1, 0.55])).sum() <= 1


def test_shares_that_others_cannot_take_stay():
    assert mixing.at_most(np.array([0.0, 1.0]), 0.2) == pytest.approx([0, 1])
    assert mixing.at_most(np.array([0.01, 0.99]), 0.2) == pytest.approx([0.04, 0.96])
    assert mixing.at_most(np.array([0.1, 0.5, 0.19, 0.11, 0.1]), 0.3) == pytest.approx([0.14, 0.3, 0.266, 0.154, 0.14])


def test_topics_tell_vocabularies_apart(spark):
    rng = np.random.default_rng(2)
    vocabulary = {(lang, kind): [f"{lang}{kind}{i}" for i in range(40)] for lang in "ab" for kind in "xy"}
    rows = [(i, " ".join(rng.choice(vocabulary[lang, kind], 80)), lang, kind, 0, None)
            for i, (lang, kind) in enumerate([(a, b) for a in "ab" for b in "xy"] * 40)]
    docs = spark.createDataFrame(rows + [(900, None, None, None, 0, None), (901, "", "c", None, 0, None)], SCHEMA)
    topics = mixing.find_topics(docs, topics=12)
    from pyspark.sql import functions as F
    found = docs.select("*", mixing.topic_and_words(topics, F.col("text"), F.col("lang")).alias("found")).toPandas()
    assert [f["words"] for f in found.found] == [80] * 160 + [0, 0]
    known = found[:160].assign(topic=[f["topic"] for f in found.found[:160]])
    assert (known.groupby(["lang", "topic"]).source.nunique() == 1).all()
    assert (mixing.find_topics(docs.limit(0), topics=3).centres == 0).all()


def test_topics_count_all_documents(spark):
    words = {"a": "one two three", "b": "four five six", "c": "seven eight"}
    rows = [(i, f"{words[lang]} {i}", lang, "s", 0, None) for i, lang in enumerate("a" * 300 + "b" * 99 + "c")]
    topics = mixing.find_topics(spark.createDataFrame(rows, SCHEMA), topics=2, rows=20)
    vectors, _ = mixing._vocabulary(pa.array([row[1] for row in rows]))
    assert topics.languages == ["a", "b", "c"]
    exact = [vectors[:300].mean(0), vectors[300:399].mean(0), vectors[399], vectors.mean(0)]
    assert np.allclose(topics.usual, exact, atol=1e-3)
