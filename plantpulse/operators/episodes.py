"""Runs of consecutive readings per sensor series: health-status episodes,
alarm episodes and sampling gaps, across day boundaries.

Series can be hot, so runs are found per (series, time bucket) first.  Those that
touch neither edge of their bucket are complete.  Only the first and the last run
of each bucket are then put in the order of their series and joined to longer ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import MICROS_PER_SECOND, epoch_micros, exceeds, floor_div, is_real
from ..functions.text import norm, spelling
from .coding import coded
from .enrich import broadcast_if_small, join_master
from .sequences import bucket_seconds_for, neighbours

DEFAULT_SERIES_BUCKET_SECONDS = 3600
SERIES_KEYS = {"_kp": "plant", "_kt": "type", "_kg": "tag"}


def _series_spellings(d: DataFrame, series: list[str]) -> DataFrame:
    return (d.groupBy(F.struct(*series).alias("_sk"))
            .agg(spelling("plant"), spelling("type"), spelling("tag")))


def _numbered(rows: DataFrame, within: list[str], order: list[str], state: str, starts: str = "false") -> DataFrame:
    """Add ``_run``, the number of each row's run of equal ``state`` (NULL equals
    NULL) ``within`` the given columns; rows for which ``starts`` holds always begin one."""
    w = Window.partitionBy(*within).orderBy(*order)
    before = F.lag(F.struct(F.col(state).alias("s"))).over(w)
    begins = rows.withColumn("_begins", F.expr(starts) | before.isNull() | ~before["s"].eqNullSafe(F.col(state)))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return begins.withColumn("_run", F.sum(F.col("_begins").cast("long")).over(upto)).drop("_begins")


def state_runs(d: DataFrame, series: list[str], order: list[str], state: str, bucket_seconds: int,
               best, value: str) -> DataFrame:
    """Maximal runs of equal ``state`` (NULL equals NULL) in each series, ordered
    by ts then ``order``: ``(*series, state, start_ts, last_ts, next_ts, readings,
    value)``.  ``next_ts`` is the first ts of the following run, NULL at the
    series' end, and ``value`` the run's ``best`` (``F.min`` or ``F.max``) value.
    ``state`` must be determined by ts, ``order`` and the series."""
    bucket = floor_div(epoch_micros("ts"), bucket_seconds * MICROS_PER_SECOND)
    rows = d.select(*series, "ts", *dict.fromkeys([*order, state, value]), bucket.alias("_b"))
    parts = (_numbered(rows, [*series, "_b"], ["ts", *order], state).groupBy(*series, "_b", "_run", state)
             .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("last_ts"),
                  F.count(F.lit(1)).alias("readings"), best(value).alias("_best")))
    following = F.lead("start_ts").over(Window.partitionBy(*series, "_b").orderBy("_part"))
    parts = parts.withColumnRenamed("_run", "_part").withColumn("_following", following)
    # Runs inside a bucket stay with it; those at the edges of all buckets of a series meet.
    inside = (F.col("_part") > 1) & F.col("_following").isNotNull()
    parts = parts.withColumn("_at", F.when(inside, F.col("_b")))
    runs = (_numbered(parts, [*series, "_at"], ["_b", "_part"], state, "_part > 1")
            .groupBy(*series, "_at", "_run", state)
            .agg(F.min("start_ts").alias("start_ts"), F.max("last_ts").alias("last_ts"),
                 F.max("_following").alias("_following"), F.sum("readings").alias("readings"),
                 best("_best").alias("_best")))
    after = F.lead("start_ts").over(Window.partitionBy(*series, "_at").orderBy("_run"))
    return runs.select(*series, state, "start_ts", "last_ts", F.coalesce("_following", after).alias("next_ts"),
                       "readings", F.col("_best").alias(value))


def _spelled(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """``runs`` with the smallest raw spellings of their series."""
    names = texts.groupBy("_series").agg(spelling("plant"), spelling("type"), spelling("tag"))
    return runs.join(broadcast_if_small(names), "_series")


def status_episodes(readings: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Runs of consecutive readings with the same health status per series:
    start, last and next time and the row count."""
    bucket_seconds = bucket_seconds or bucket_seconds_for(readings, DEFAULT_SERIES_BUCKET_SECONDS)
    d, statuses = coded(readings.where(F.col("ts").isNotNull()), ("status",))
    d, texts = coded(d.withColumnsRenamed({"_text": "_status", "_series": "_state"}))
    runs = state_runs(d, ["_series"], ["_state"], "_state", bucket_seconds, F.min, "_status")
    statuses = broadcast_if_small(statuses.select(F.col("_text").alias("_status"), "status"))
    return (_spelled(runs, texts).join(statuses, "_status")
            .select("plant", "type", "tag", "status", "start_ts", "last_ts", "next_ts", "readings"))


def alarm_episodes(readings: DataFrame, master: DataFrame,
                   bucket_seconds: int | None = None) -> DataFrame:
    """Runs of consecutive readings above the alarm limit per series, each
    matching master row making its own series (plant, type, tag, limit)."""
    bucket_seconds = bucket_seconds or bucket_seconds_for(readings, DEFAULT_SERIES_BUCKET_SECONDS)
    joined = join_master(readings.where(F.col("ts").isNotNull()), master,
                         columns=("alert_limit",), how="inner")
    d, texts = coded(joined.withColumn("_v", F.when(is_real("value"), F.col("value"))))
    d = d.withColumn("_alarm", exceeds("_v", "alert_limit"))
    runs = state_runs(d, ["_series", "alert_limit"], ["_v"], "_alarm", bucket_seconds, F.max, "_v")
    return (_spelled(runs.where("_alarm"), texts)
            .select("plant", "type", "tag", "alert_limit", "start_ts", "last_ts", "readings",
                    F.col("_v").alias("peak_value")))


def data_gaps(readings: DataFrame, min_seconds: int = 3600,
              bucket_seconds: int | None = None) -> DataFrame:
    """Periods longer than ``min_seconds`` in which a series sent no reading."""
    bucket_seconds = bucket_seconds or bucket_seconds_for(readings, DEFAULT_SERIES_BUCKET_SECONDS)
    series = list(SERIES_KEYS)
    d = (readings.where(F.col("ts").isNotNull())
         .withColumns({k: norm(v) for k, v in SERIES_KEYS.items()}))
    n = neighbours(d.select("ts", *series), series, "ts", [], bucket_seconds, prev=True,
                   ts_only=True)
    secs = (epoch_micros("ts") - epoch_micros("_prev.ts")) / F.lit(1_000_000.0)
    gaps = (n.where(F.col("_prev").isNotNull() & (secs > min_seconds))
            .select(F.struct(*series).alias("_sk"), F.col("_prev.ts").alias("gap_start"),
                    F.col("ts").alias("gap_end"), secs.alias("gap_seconds")))
    names = _series_spellings(d, series)
    return (gaps.join(names, "_sk")
            .select("plant", "type", "tag", "gap_start", "gap_end", "gap_seconds"))
