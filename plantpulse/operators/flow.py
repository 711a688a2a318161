"""Quantities that passed flow sensors, from their hourly rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import epoch_seconds, is_real
from ..functions.text import is_word, norm, spelled_groups
from .durations import DEFAULT_GAP_BUCKET_SECONDS
from .enrich import broadcast_if_small
from .quality import dedup_readings
from .sequences import bucket_seconds_for, neighbours


def daily_flow_totals(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Per day, series and rate unit: the sum of rate times hours since the
    series' previous reading that day.

    Flow sensors are those whose master unit is a rate per hour (``.../h``).
    A resent reading counts once.  Readings that are not Good or have no value
    add nothing, but still end the gap of the reading after them.
    """
    units = broadcast_if_small(
        master.where(norm("unit").endswith("/h"))
        .groupBy(norm("type").alias("_kt"), norm("tag").alias("_kg"), norm("unit").alias("_ku"))
        .agg(F.min("unit").alias("unit")))
    keys = {"_kp": norm("plant"), "_kt": norm("type"), "_kg": norm("tag")}
    flow = readings.withColumns(keys).join(units, ["_kt", "_kg"], "left_semi").select(*readings.columns)
    kept = dedup_readings(flow).withColumns({"day": F.to_date("ts"), **keys})
    gaps = neighbours(kept, ["day", "_kp", "_kt", "_kg"], "ts", [],
                      bucket_seconds_for(readings, DEFAULT_GAP_BUCKET_SECONDS), ts_only=True)
    gap = epoch_seconds("ts") - epoch_seconds(F.col("_prev.ts"))
    counting = (gaps.withColumn("_gap", gap)
                .where(F.col("_gap").isNotNull() & is_word("status", "good") & is_real("value"))
                .join(units, ["_kt", "_kg"]))
    return spelled_groups(
        counting, ["day", "_kp", "_kt", "_kg", "_ku"], ["plant", "type", "tag", "unit"],
        {"_q": F.sum(F.col("value") * F.col("_gap") / 3600), "_s": F.sum("_gap")},
        {"quantity": F.sum("_q"), "measured_seconds": F.sum("_s")},
    ).select("day", "plant", "type", "tag", "unit", "quantity", "measured_seconds")
