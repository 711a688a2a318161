import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from plantpulse.llm.phrases import PARTS, _STRIPE_NAMES, _added_up, _and_nulls, _counted, phrases, strongest

from .ranges import many_tasks

SCHEMA = "text string, lang string, n long, phrase string"


def counted(rows, least, covered=100, longest=5):
    """All phrases by listing every run of words."""
    runs, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]+", lambda found: found.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            piece = re.findall("[^ \t]+", piece)
            words[lang] += len(piece)
            for k in range(1, longest + 1):
                runs[lang].update(tuple(piece[i:i + k]) for i in range(len(piece) - k + 1))
    found = []
    for lang, f in runs.items():
        often = {run: a for run, a in f.items() if len(run) > 1 and a >= least}
        around = Counter()
        for run, a in often.items():
            for part in {run[i:j] for i in range(len(run)) for j in range(i + 1, len(run) + 1)} - {run}:
                around[part] = max(around[part], a)
        for run, a in often.items():
            if 100 * around[run] < covered * a:
                score, k = min((1000 * a * words[lang] // (f[run[:k]] * f[run[k:]]), k) for k in range(1, len(run)))
                found.append((lang, " ".join(run), a, f[run[:k]], f[run[k:]], words[lang], score))
    return sorted(found)


def made_up_texts():
    rng = np.random.default_rng(3)
    common = ["new york city", "in spite of", "the\tquick  Brown fox jumps", "a", "b", "ÉTÉ", "the", "of the", "x, y", "end.\nNext"]
    texts = [(" ".join(rng.choice(common, 60)), ["en", "de", None][i % 3]) for i in range(60)]
    return texts + [(None, "en"), ("", None), (" . ! ", "en"), ("the " * 3000, "en"), ("the quick", ""), ("of the", "only")]


def test_same_as_listing_all_runs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(text, lang, 1, "clash") for text, lang in rows], SCHEMA).repartition(4)
    assert sorted(map(tuple, phrases(docs, least=30).collect())) == counted(rows, 30)
    with many_tasks(spark):
        assert sorted(map(tuple, phrases(docs, least=12, covered=60, longest=3, counters=1 << 18).collect())) == counted(rows, 12, 60, 3)


def test_ranks_by_score_number_and_bytes(spark):
    rows = [("en", p, a, 1, 1, 9, s) for p, a, s in [("b a", 5, 7), ("a é", 5, 7), ("a z", 5, 7), ("c c", 6, 7), ("d d", 1, 8)]] + [("de", "x y", 1, 1, 1, 1, 1)]
    found = strongest(spark.createDataFrame(rows, "lang string, phrase string, a long, l long, r long, n long, score long"), 4)
    assert sorted((r.lang, r["rank"], r.phrase) for r in found.collect()) == [("de", 1, "x y"), ("en", 1, "d d"), ("en", 2, "c c"), ("en", 3, "a z"), ("en", 4, "a é")]


def test_products_beyond_64_bits(spark):
    rows = [("alpha beta " * 40_000, "en")] * 3
    found = phrases(spark.createDataFrame([(text, lang, 1, "") for text, lang in rows], SCHEMA), longest=2).collect()
    assert sorted(map(tuple, found)) == counted(rows, 100, longest=2)


def test_long_regular_words_are_told_apart(spark):
    # Made-up words: the parity of ones in each number, once as a and b, once the other way round.
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    rows = [(f"{one} first, {other} second. " * 60, "en")] * 2
    found = phrases(spark.createDataFrame([(text, lang, 1, "") for text, lang in rows], SCHEMA), longest=2).collect()
    assert sorted(map(tuple, found)) == counted(rows, 100, longest=2)


def test_no_texts(spark):
    assert phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tasks_pass_on_only_what_may_be_frequent():
    texts = pa.record_batch([pa.array(["en"] * 3), pa.array(["all these words, seldom. follow", "one another", None])], ["lang", "text"])
    none = SimpleNamespace(value=np.zeros(1 << 15, np.uint8))
    assert not list(_counted(1, 2, 100, 1 << 18, None, none)([texts]))
    every = SimpleNamespace(value=np.full(1 << 15, 255, np.uint8))
    (found,) = _counted(1, 2, 100, 1 << 18, None, every)([texts])
    assert sorted(zip(found["prefix"].to_pylist(), found["next"].to_pylist())) == [("all", ["these"]), ("one", ["another"]), ("these", ["words"])]


def test_stripes_that_go_on_in_the_next_rows_are_added_up():
    # Made-up words; each stripe comes from three tasks.
    rows = sorted((f"w{i % 4001}", i % 8, [f"n{j}" for j in range(i % 5 + 1)]) for i in range(9000) for _ in range(3))
    stripes = pa.table([["en"] * len(rows), [r[0] for r in rows], pa.array([r[1] for r in rows], pa.int32()), [r[2] for r in rows], [[1] * len(r[2]) for r in rows]], _STRIPE_NAMES)
    batches = [_and_nulls(b, "counters") for b in stripes.to_batches(max_chunksize=1000)]
    found = [r for batch in _added_up(100)(iter(batches)) for r in zip(batch["prefix"].to_pylist(), batch["part"].to_pylist(), batch["next"].to_pylist(), batch["n"].to_pylist())]
    want = defaultdict(Counter)
    for prefix, part, following in rows:
        want[prefix, part].update(following)
    assert len(found) == len(want)
    assert {(prefix, part): dict(zip(following, n)) for prefix, part, following, n in found} == want


def test_a_task_passes_on_one_stripe_for_all_phrases_that_begin_alike():
    texts = pa.record_batch([pa.array(["en"] * 40), pa.array([f"all of{i} these" for i in range(40)])], ["lang", "text"])
    every = SimpleNamespace(value=np.full(1 << 15, 255, np.uint8))
    (found,) = _counted(2, 3, 100, 1 << 18, every, every)([texts])
    assert set(found["prefix"].to_pylist()) == {"all"} and len(found) <= PARTS
    assert sorted(sum(found["next"].to_pylist(), [])) == sorted(f"of{i} these" for i in range(40))
