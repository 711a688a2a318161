import random
import re

from plantpulse.llm import decontamination

SCHEMA = "doc_id long, text string, item_id string, words string"


def words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(texts, items, width=10):
    out = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            i = words(item)
            n = min(width, len(i))
            windows = {tuple(i[k:k + n]) for k in range(len(i) - n + 1)} if i else set()
            for at in range(len(w) - n + 1 if i else 0):
                if tuple(w[at:at + n]) in windows:
                    hit |= set(range(at, at + n))
                    found.add(str(item_id))
        out.append((len(w), sorted(hit), sorted(found)))
    return out


def test_equals_comparing_all_windows(spark):
    rng = random.Random(4)
    vocabulary = ["the", "The", "Éa", "éa", "K", "K", "x1", "42"] + [f"w{i}" for i in range(30)]
    make = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, make(rng.choice([0, 1, 3, 9, 10, 11, 40]))) for i in range(25)] + [(90, None), (91, "...")]
    items += [(92, items[3][1]), (93, "the the the the the the the the the the the the")]
    texts = [None, "", "!?", "the " * 30]
    for _ in range(60):
        texts.append(make(rng.randrange(20)) + (rng.choice(items[:25])[1] or "").upper() + make(rng.randrange(20)))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(3, texts[3], "", "")], SCHEMA)
    got = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(texts) + 1
    want = plain(texts, items)
    assert {r.doc_id: (r.n_words, r.hits, r.item_ids) for r in got} == dict(enumerate(want))
    assert all(r.n_hit == len(r.hits) for r in got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words", None, None), (None, None, None, None)], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert sorted(r.n_words for r in decontamination.contamination(docs, items).collect()) == [0, 2]
    assert decontamination.contamination(docs.limit(0), items).collect() == []
