"""Joining readings to the sensor master and the plant table.

Both dimensions are small and do not grow with the readings.  They are
broadcast after a bounded row count confirms it; past the bound the join falls
back to a shuffle join, where adaptive execution splits the hot tag.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import alarm_flag, alarm_label, is_monitored_subtype
from ..functions.text import norm

BROADCAST_ROWS_CONF = "plantpulse.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows, so the check stays cheap
    whatever the table's size.
    """
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_master(readings: DataFrame, master: DataFrame, columns=("sub_type", "alert_limit"),
                how: str = "left", monitored_only: bool = False) -> DataFrame:
    """Add master ``columns`` to each reading, matching type and tag ignoring case
    and trailing spaces.  A reading matching k master rows gives k rows; a NULL
    type never matches.  ``monitored_only`` keeps matched rows whose sub-type is
    present and not waste."""
    m = master
    if monitored_only:
        m = m.where(is_monitored_subtype("sub_type"))
        how = "inner"
    m = m.select(norm("type").alias("_jt"), norm("tag").alias("_jg"), *columns)
    m = broadcast_if_small(m)
    r = readings.withColumns({"_jt": norm("type"), "_jg": norm("tag")})
    return r.join(m, ["_jt", "_jg"], how).drop("_jt", "_jg")


READING_COLS = ["ts", "plant", "type", "tag", "value", "status"]


def enrich_readings(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Each reading with its master sub-type and alarm limit (NULL when unmatched)."""
    return join_master(readings, master).select(*READING_COLS, "sub_type", "alert_limit")


def monitored_readings(readings: DataFrame, master: DataFrame, keep=None) -> DataFrame:
    """Readings of monitored sensors: matched to the master, sub-type not waste."""
    out = join_master(readings, master, monitored_only=True)
    return out.select(*(keep or READING_COLS + ["sub_type", "alert_limit"]))


def day_range(ts: str, first: date, last: date | None = None):
    """Predicate for ``first <= day(ts) <= last`` written as a timestamp range so
    that it reaches the Parquet scan as a pushed filter."""
    last = last or first
    lo = F.lit(first.isoformat()).cast("timestamp_ntz")
    hi = F.lit((last + timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    return (F.col(ts) >= lo) & (F.col(ts) < hi)


def on_days(ts: str, days) -> F.Column:
    """Predicate for ``day(ts)`` in ``days`` as a union of timestamp ranges,
    which reaches the Parquet scan (``to_date(ts) IN (...)`` would not)."""
    days = sorted(set(days))
    starts = [d for d in days if d - timedelta(days=1) not in days]
    ends = [d for d in days if d + timedelta(days=1) not in days]
    # Days in a row are one range, so that few conditions are checked for each row.
    return reduce(or_, (day_range(ts, *ends_of) for ends_of in zip(starts, ends)), F.lit(False))


def readings_for_day(readings: DataFrame, day: date) -> DataFrame:
    """Readings whose ts falls on ``day`` (from midnight to the next midnight)."""
    return readings.where(day_range("ts", day))


def with_alarm_label(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("alarm", alarm_label("value", "alert_limit"))


def with_alarm_flag(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("alarm_flag", alarm_flag("value", "alert_limit"))


def plant_lookup(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Add plant abbreviation and numeric code, matching names ignoring case and
    trailing spaces.  Names that collide after normalising resolve to the
    smallest raw name, so every reading keeps exactly one row."""
    p = (plants.groupBy(norm("plant").alias("_jp"))
         .agg(F.min_by(F.struct("plant_abbr", "plant_code"), F.col("plant")).alias("_p"))
         .select("_jp", F.col("_p.plant_abbr").alias("plant_abbr"),
                 F.col("_p.plant_code").alias("plant_code")))
    p = broadcast_if_small(p)
    return (readings.withColumn("_jp", norm("plant")).join(p, "_jp", "left")
            .drop("_jp"))
