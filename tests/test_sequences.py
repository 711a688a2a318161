"""The bucketed previous/next-row scan equals a plain window over each whole
series, for any bucket width, with ties, NULL keys and sparse series."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plantpulse.operators.sequences import neighbours


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for _ in range(3000):
        series = rnd.choice(["a", "b", None, "hot", "hot", "hot"])
        day = rnd.choice([1, 2])
        minute = rnd.choice([rnd.randrange(0, 1440), rnd.randrange(0, 5)])
        state = rnd.choice(["x", "y", None])
        data.append((series, f"2025-10-{day:02d} {minute // 60:02d}:{minute % 60:02d}:"
                     f"{rnd.choice([0, 0, 30])}", state))
    df = spark.createDataFrame(data, "s string, t string, k string")
    return df.withColumn("ts", F.to_timestamp_ntz("t")).drop("t")


@pytest.mark.parametrize("width", [1, 60, 3600, 86400 * 7])
def test_matches_plain_window(spark, rows, width):
    got = neighbours(rows, ["s"], "ts", ["k"], width, prev=True, next_=True)
    w = Window.partitionBy("s").orderBy("ts", "k")
    o = F.struct(F.col("ts").alias("ts"), F.col("k").alias("k"))
    want = rows.withColumns({"_prev": F.lag(o).over(w), "_next": F.lead(o).over(w)})
    cols = ["s", "ts", "k", "_prev", "_next"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == \
        sorted(map(tuple, want.select(cols).collect()), key=repr)
