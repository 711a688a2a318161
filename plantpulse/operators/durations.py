"""Time in state: minutes per day, plant, tag and state from gaps between readings.

Monitored readings of one tag on one calendar day are put in order (by time,
then plant, type and state keys, NULLs first).  Each reading is credited with
the whole seconds since the previous reading of that tag that day, both times
truncated to the second; the day's first reading gets NULL.  Seconds are summed
per day, plant, tag and state and floored to whole minutes; a group holding
only first readings reports NULL.  Time before a tag's first reading of the day
and after its last is not counted.

With ``by_series=True`` gaps are taken within each plant's and type's own
series of a tag instead of across all plants sharing the tag name.

The reports shuffle each reading once, with numbers for its texts: gaps are summed
within short buckets of time, and the gaps between buckets are added to these sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import (MICROS_PER_SECOND, alarm_label, epoch_micros, epoch_minutes,
                                     epoch_seconds, exceeds, floor_div, from_epoch_minutes)
from ..functions.text import norm, spelled_groups
from .coding import SERIES, coded
from .enrich import broadcast_if_small
from .sequences import bucket_seconds_for, neighbours

# One tag on one day is cut into buckets of this many seconds before ordering.
DEFAULT_GAP_BUCKET_SECONDS = 3600

KEYS = {"_kp": "plant", "_kt": "type", "_kg": "tag"}


def with_state(monitored: DataFrame, state: str) -> DataFrame:
    """Add the ``alarm`` label when ``state`` is ``alarm``; ``status`` is given."""
    if state == "alarm":
        return monitored.withColumn("alarm", alarm_label("value", "alert_limit"))
    return monitored


def reading_gaps(monitored: DataFrame, state: str = "status", by_series: bool = False,
                 bucket_seconds: int | None = None) -> DataFrame:
    """Each monitored reading with ``day``, ``prev_ts``, ``second_diff`` and
    ``minute_diff`` (minute boundaries crossed), plus the key columns used for
    grouping.  Rows with NULL ts are dropped."""
    bucket_seconds = bucket_seconds or bucket_seconds_for(monitored, DEFAULT_GAP_BUCKET_SECONDS)
    d = (with_state(monitored.where(F.col("ts").isNotNull()), state)
         .withColumns({"day": F.to_date("ts"), "_ks": norm(state),
                       **{k: norm(v) for k, v in KEYS.items()}}))
    if by_series:
        series, order = ["day", "_kp", "_kt", "_kg"], ["_ks"]
    else:
        series, order = ["day", "_kg"], ["_kp", "_kt", "_ks"]
    d = neighbours(d, series, "ts", order, bucket_seconds, prev=True, ts_only=True)
    prev_ts = F.col("_prev.ts")
    return d.withColumns({
        "prev_ts": prev_ts,
        "second_diff": epoch_seconds("ts") - epoch_seconds(prev_ts),
        "minute_diff": epoch_minutes("ts") - epoch_minutes(prev_ts),
    }).drop("_prev")


def _spelled_sum(rows, keys: list[str], spelled: list[str], value: str, out: str):
    """Sum ``value`` per ``keys``, showing the smallest raw spellings."""
    return spelled_groups(rows, keys, spelled, {"_part": F.sum(value)}, {out: F.sum("_part")})


def time_in_state(monitored: DataFrame, state: str = "status", by_series: bool = False,
                  bucket_seconds: int | None = None) -> DataFrame:
    """Minutes per day, plant, tag and ``state`` (``status`` or ``alarm``).

    Output: ``day, plant, tag, <state>, minutes``; text keys show the smallest
    raw spelling of their group.
    """
    return _minutes(seconds_in_state(monitored, state, by_series, bucket_seconds), state)


def health_and_alarm(monitored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``time_in_state`` for ``status`` and for ``alarm``, from one shuffle of the readings."""
    totals = _text_totals(monitored, ("status", "alarm")).checkpoint()
    return tuple(_minutes(_state_totals(totals, state), state) for state in ("status", "alarm"))


def seconds_in_state(monitored: DataFrame, state: str = "status", by_series: bool = False,
                     bucket_seconds: int | None = None, before: DataFrame | None = None) -> DataFrame:
    """``time_in_state`` in whole seconds, with the key columns used for grouping.

    ``before`` (``day, _kg, tail_ts``) may give the time of a tag's last reading
    before those in ``monitored``, from which its first gap of the day then counts."""
    return _state_totals(_text_totals(monitored, (state,), by_series, bucket_seconds, before), state)


def _minutes(totals: DataFrame, state: str) -> DataFrame:
    return totals.select("day", "plant", "tag", state, floor_div(F.col("seconds"), 60).alias("minutes"))


def _state_totals(totals: DataFrame, state: str) -> DataFrame:
    """Add up ``_text_totals`` per day, plant, tag and ``state``."""
    keyed = totals.withColumns({"_kp": norm("plant"), "_kg": norm("tag"), "_ks": norm(state)})
    return _spelled_sum(keyed, ["day", "_kp", "_kg", "_ks"], ["plant", "tag", state], f"_{state}_seconds", "seconds")


def _text_totals(monitored: DataFrame, states: tuple[str, ...], by_series: bool = False,
                 bucket_seconds: int | None = None, before: DataFrame | None = None) -> DataFrame:
    """Gap seconds per day, raw texts and alarm label: ``_<state>_seconds`` for
    each of ``states``, which differ in the order of readings of the same time."""
    bucket_seconds = bucket_seconds or bucket_seconds_for(monitored, DEFAULT_GAP_BUCKET_SECONDS)
    names = (*SERIES, "status") if "status" in states else SERIES
    rows = monitored.where(F.col("ts").isNotNull()).select(
        *names, F.to_date("ts").alias("day"), epoch_micros("ts").alias("_us"),
        *([(~exceeds("value", "alert_limit")).alias("_calm")] if "alarm" in states else []))
    d, texts = coded(rows, names, _site=SERIES, _of=SERIES if by_series else ("tag",))
    d = d.withColumn("_b", floor_div(F.col("_us"), bucket_seconds * MICROS_PER_SECOND))

    second = lambda micros: floor_div(F.col(micros), MICROS_PER_SECOND)
    order = {"status": ["_text"], "alarm": ["_site", "_calm"]}
    sums = [F.max("_us").alias("_last")]
    for s in states:
        w = Window.partitionBy("day", "_of", "_b").orderBy("_us", *order[s])
        d = d.withColumn(f"_{s}_prev", F.lag("_us").over(w))
        sums += [F.sum(second("_us") - second(f"_{s}_prev")).alias(f"_{s}_inside"),
                 F.max(F.when(F.col(f"_{s}_prev").isNull(), F.col("_us"))).alias(f"_{s}_first")]
    keys = ["day", "_of", "_text", *(["_calm"] if "alarm" in states else [])]
    parts = d.groupBy(*keys, "_b").agg(*sums)

    # The first reading of a bucket follows the last one of the buckets before it.
    earlier = Window.partitionBy("day", "_of").orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_earlier", F.max("_last").over(earlier))
    if before is not None:
        tails = (texts.select("_of", norm("tag").alias("_kg")).distinct().join(before, "_kg")
                 .select("day", "_of", epoch_micros("tail_ts").alias("_tail")))
        parts = (parts.join(broadcast_if_small(tails), ["day", "_of"], "left")
                 .withColumn("_earlier", F.coalesce("_earlier", "_tail")))
    totals = []
    for s in states:
        inside, between = F.col(f"_{s}_inside"), second(f"_{s}_first") - second("_earlier")
        totals.append(F.sum(F.coalesce(inside + between, inside, between)).alias(f"_{s}_seconds"))
    totals = (parts.groupBy(*keys).agg(*totals)
              .join(broadcast_if_small(texts.select("_text", *names)), "_text"))
    if "alarm" in states:
        totals = totals.withColumn("alarm", F.when(F.col("_calm"), "No Alarm").otherwise("Alarm"))
    return totals.drop("_text", "_of", "_calm")


def hourly_time_in_state(monitored: DataFrame, state: str = "status",
                         bucket_seconds: int | None = None) -> DataFrame:
    """Seconds and minutes per hour, plant, tag and ``state``: each gap is split
    at whole hours, so an hour gets the seconds that lie inside it.

    A reading always reaches the hour of its own time, with 0 seconds if its
    gap ends there and NULL if it has no gap.  The hours of a day add up to
    ``time_in_state``.  Gaps end with their day, so one spans 24 hours at most.
    """
    g = reading_gaps(monitored, state, False, bucket_seconds)
    end = epoch_seconds("ts")
    start = epoch_seconds("prev_ts")
    hours = F.sequence(floor_div(F.coalesce(start, end), 3600), floor_div(end, 3600))
    split = g.select("*", start.alias("_from"), end.alias("_to"), F.explode(hours).alias("_hour"))
    inside = (F.least(F.col("_to"), (F.col("_hour") + 1) * 3600)
              - F.greatest(F.col("_from"), F.col("_hour") * 3600))
    split = split.withColumn("_inside", F.when(F.col("_from").isNotNull(), inside))
    totals = _spelled_sum(split, ["_hour", "_kp", "_kg", "_ks"], ["plant", "tag", state],
                          "_inside", "seconds")
    return totals.select(from_epoch_minutes(F.col("_hour") * 60).alias("hour_start"), "plant", "tag",
                         state, "seconds", floor_div(F.col("seconds"), 60).alias("minutes"))


DAY_BUCKET_CONF = "plantpulse.sequence.dayBucketSeconds"


def previous_reading_any_tag(monitored: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """For each monitored reading, the time of the previous monitored reading of
    any tag on the same day, ordered by time, then plant, type, tag and status
    keys, NULLs first.  A whole day is one series, so the buckets are short
    (``plantpulse.sequence.dayBucketSeconds``, default 60)."""
    if bucket_seconds is None:
        bucket_seconds = int(monitored.sparkSession.conf.get(DAY_BUCKET_CONF, "60"))
    d = (monitored.where(F.col("ts").isNotNull())
         .withColumns({"day": F.to_date("ts"), "_kp": norm("plant"), "_kt": norm("type"),
                       "_kg": norm("tag"), "_ks": norm("status")}))
    d = neighbours(d, ["day"], "ts", ["_kp", "_kt", "_kg", "_ks"], bucket_seconds, prev=True,
                   ts_only=True)
    return d.select("day", "plant", "type", "tag", "status", "ts",
                    F.col("_prev.ts").alias("prev_any_ts"))
