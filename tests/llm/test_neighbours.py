import math

import numpy as np

from plantpulse.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, node string, score string"


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    x[700:900] = x[5]
    rows = [(i, [float(v) for v in row], "", "") for i, row in enumerate(x.astype(np.float32))]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    rows += [(2000 + i, v, "", "") for i, v in enumerate(odd)] + [(None, rows[0][1], "", ""), rows[3]]
    got = neighbours.nearest(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0", k=10).toPandas()
    exact = x.astype(np.float32).astype(float)
    hits = 0
    for query, found in got.groupby("query_id"):
        found = found.sort_values("rank")
        score = exact @ exact[query]
        assert list(found["rank"]) == list(range(1, 11)) and np.allclose(found["score"], score[found["vec_id"]], rtol=1e-12)
        score[query] = -np.inf
        hits += len(set(found["vec_id"]) & set(np.lexsort((np.arange(1500), -score.round(9)))[:10]))
    assert got["query_id"].nunique() == 75 and hits >= 0.95 * 750


def test_recall_beside_a_vector_far_longer_than_the_rest(spark):
    x = np.random.default_rng(5).normal(size=(4000, 16)).astype(np.float32)
    x[7] *= 1000
    docs = spark.createDataFrame([(i, [float(v) for v in row], "", "") for i, row in enumerate(x)], SCHEMA)
    hits = 0
    for query, found in neighbours.nearest(docs, "vec_id % 80 = 0", k=20).toPandas().groupby("query_id"):
        score = x.astype(float) @ x[query].astype(float)
        score[query] = -np.inf
        hits += len(set(found["vec_id"]) & set(np.argsort(-score)[:20]))
    assert hits >= 0.95 * 50 * 20


def test_few_vectors(spark):
    rows = [(0, [1.0, 0.0], "", ""), (1, [1.0, 0.0], "", ""), (2, [0.5, 0.0], "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [(r.query_id, r.vec_id, r.score) for r in neighbours.nearest(docs, "vec_id = 0").orderBy("rank").collect()] == [(0, 1, 1.0), (0, 2, 0.5)]
    assert neighbours.nearest(docs.limit(0), "vec_id = 0").collect() == []
