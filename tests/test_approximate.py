"""Approximate statistics stay within their stated error of exact values."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from plantpulse.functions.text import norm
from plantpulse.plans import catalog
from plantpulse.sources.files import read_table


def _rank_ok(values, got, q, n):
    values = np.sort(np.asarray(values))
    target = math.ceil(q * n)
    lo = np.searchsorted(values, got, "left") + 1
    hi = np.searchsorted(values, got, "right")
    return lo - 0.01 * n <= target + 1e-9 and hi + 0.01 * n >= target - 1e-9


def test_value_percentiles(spark, odd_dir):
    r = read_table(spark, odd_dir, "readings").where("ts is not null and value is not null "
                                                     "and not isnan(value)")
    exact = (r.groupBy(F.to_date("ts").alias("day"), norm("plant").alias("kp"),
                       norm("type").alias("kt"), norm("tag").alias("kg"))
             .agg(F.collect_list("value").alias("vals")).toPandas())
    got = catalog.approx_value_percentiles(spark, odd_dir)
    got = got.withColumns({"kp": norm("plant"), "kt": norm("type"), "kg": norm("tag")}).toPandas()
    merged = exact.merge(got, on=["day", "kp", "kt", "kg"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    for row in merged.itertuples():
        n = len(row.vals)
        assert row.n == n
        assert _rank_ok(row.vals, row.p50, 0.5, n)
        assert _rank_ok(row.vals, row.p95, 0.95, n)


def test_distinct_tags_within_five_percent(spark, odd_dir):
    r = read_table(spark, odd_dir, "readings").where("ts is not null")
    exact = (r.groupBy(F.to_date("ts").alias("day"), norm("plant").alias("kp"))
             .agg(F.count_distinct(norm("tag")).alias("exact"), F.count(F.lit(1)).alias("rows")))
    got = catalog.approx_distinct_tags(spark, odd_dir).withColumn("kp", norm("plant"))
    joined = exact.join(got, [exact.day == got.day, exact.kp.eqNullSafe(got.kp)], "full").toPandas()
    assert len(joined) == exact.count() == got.count()
    assert ((joined["tags"] - joined["exact"]).abs() <= 0.05 * joined["exact"]).all()
    assert (joined["rows"] == joined["readings"]).all()


def test_latency_percentiles(spark, odd_dir):
    r = read_table(spark, odd_dir, "readings").where("ts is not null")
    pdf = r.select(F.to_date("landed_at").alias("landed_day"), "ts", "landed_at").toPandas()
    pdf["delay"] = (pdf["landed_at"] - pdf["ts"]).dt.total_seconds()
    got = catalog.ingest_latency_percentiles(spark, odd_dir).toPandas()
    assert len(got) == pdf["landed_day"].nunique()
    for row in got.itertuples():
        vals = pdf.loc[pdf["landed_day"] == row.landed_day, "delay"].to_numpy()
        assert row.n == len(vals)
        assert abs(row.max_delay - vals.max()) < 1e-6
        assert _rank_ok(vals, row.p50, 0.5, len(vals))
        assert _rank_ok(vals, row.p99, 0.99, len(vals))
