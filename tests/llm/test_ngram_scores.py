import math
import random
from collections import Counter

import pytest

from plantpulse.llm import ngram_scores

SCHEMA = "doc_id long, text string, words string, block string"


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_equals_counting_in_one_place(spark, block_bytes):
    rng = random.Random(6)
    words = ["the", "of", "été", "x"] + [f"w{i}" for i in range(60)]
    texts = [None, "", "...", "one", "The THE the"] + [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 80))) for _ in range(60)]
    texts += texts[-2:] + ["the of " * 5000]
    split = [(t or "").lower().replace(".", " ").split() for t in texts]
    one = Counter(w for t in split for w in t)
    two = Counter(p for t in split for p in zip(t, t[1:]))
    want = {}
    for i, t in enumerate(split):
        seen = [j > 0 and two[t[j - 1], t[j]] >= 2 for j in range(len(t))]
        want[i] = (len(t), len(t) - sum(seen), sum(math.log(two[t[j - 1], t[j]] / one[t[j - 1]] if seen[j] else 0.4 * one[t[j]] / one.total()) for j in range(len(t))))
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in ngram_scores.score(docs, block_bytes=block_bytes).collect()}
    assert {i: (r.words, r.backed_off) for i, r in got.items()} == {i: w[:2] for i, w in want.items()}
    assert all(got[i].log_score == pytest.approx(w[2]) for i, w in want.items())


def test_empty_table(spark):
    assert ngram_scores.score(spark.createDataFrame([], SCHEMA)).collect() == []
