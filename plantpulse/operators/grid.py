"""Sensor series on a regular time grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import (MICROS_PER_SECOND, epoch_micros, floor_div, from_epoch_minutes,
                                     is_real)
from ..functions.text import spelling
from .coding import coded
from .enrich import broadcast_if_small


def on_grid(readings: DataFrame, minutes: int = 10, marks: int = 6) -> DataFrame:
    """At every mark (whole ``minutes`` of the clock) the last reading of each
    series from the ``marks`` steps up to it; no row where there is none.

    Ties of a time go to the latest landing, then the greatest value (NULL and
    NaN lowest), then the smallest status.  Readings are first reduced to the
    last one of each step; each is shown at the marks before the next one's step.
    """
    step = minutes * 60 * MICROS_PER_SECOND
    value = F.when(is_real("value"), F.col("value"))
    # The smallest struct is the latest reading.
    latest = F.struct((-epoch_micros("ts")).alias("t"), (-epoch_micros("landed_at")).alias("l"),
                      value.isNull().alias("missing"), (-value).alias("v"), F.col("status"),
                      value.alias("value"), F.col("ts"))
    d, texts = coded(readings.where(F.col("ts").isNotNull()))
    slot = floor_div(epoch_micros("ts") + (step - 1), step)
    last = (d.select("_series", slot.alias("_slot"), latest.alias("_r"))
            .groupBy("_series", "_slot").agg(F.min("_r").alias("_r")))
    # A series has at most one row for each step of the calendar here.
    following = F.lead("_slot").over(Window.partitionBy("_series").orderBy("_slot"))
    until = F.least(F.col("_slot") + (marks - 1), following - 1)
    shown = (last.withColumn("_until", until)
             .select("_series", F.explode(F.sequence("_slot", "_until")).alias("_mark"), "_r"))
    names = texts.groupBy("_series").agg(spelling("plant"), spelling("type"), spelling("tag"))
    return (shown.join(broadcast_if_small(names), "_series")
            .select(from_epoch_minutes(F.col("_mark") * minutes).alias("mark"), "plant", "type", "tag",
                    "_r.value", "_r.status", F.col("_r.ts").alias("reading_ts")))
