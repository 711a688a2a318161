"""Scalar column expressions: nulls, epoch text, record id, alarms, dates, log fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import norm

MICROS_PER_SECOND = 1_000_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_real(col: str | Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, read as UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _c(ts))


def floor_div(num: Column, den: int) -> Column:
    """Exact integer division of a bigint, rounding toward minus infinity."""
    return F.floor((num - F.pmod(num, F.lit(den))) / F.lit(den)).cast("long")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of ``ts`` (the timestamp truncated to the second)."""
    return floor_div(epoch_micros(ts), MICROS_PER_SECOND)


def epoch_minutes(ts: str | Column) -> Column:
    """Whole epoch minutes of ``ts`` (the timestamp truncated to the minute)."""
    return floor_div(epoch_micros(ts), 60 * MICROS_PER_SECOND)


def epoch_text(ts: str | Column) -> Column:
    """Epoch seconds as decimal text with microseconds, trailing fraction zeros
    removed but one fraction digit kept: ``1705277400.0``, ``1705305600.9``."""
    m = epoch_micros(ts)
    a = F.abs(m)
    whole = floor_div(a, MICROS_PER_SECOND)
    frac = F.lpad(F.pmod(a, F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0")
    frac = F.rtrim(frac, F.lit("0"))
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    sign = F.when(m < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(m.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(sign, whole.cast("string"), F.lit("."), frac))


def record_id(plant="plant", type_="type", tag="tag", ts="ts") -> Column:
    """``plant || type || tag || '|' || epoch text``; NULL when any part is NULL.

    The parts are used raw and without separators, so ids can collide; the id
    is informative and never used as a key.
    """
    return F.concat(_c(plant), _c(type_), _c(tag), F.lit("|"), epoch_text(ts))


def exceeds(value="value", limit="alert_limit") -> Column:
    """Value strictly above the limit, both present and not NaN; never NULL."""
    v, lim = _c(value), _c(limit)
    return F.coalesce(is_real(v) & is_real(lim) & (v > lim), F.lit(False))


def alarm_label(value="value", limit="alert_limit") -> Column:
    return F.when(exceeds(value, limit), F.lit("Alarm")).otherwise(F.lit("No Alarm"))


def alarm_flag(value="value", limit="alert_limit") -> Column:
    return F.when(exceeds(value, limit), F.lit(1)).otherwise(F.lit(0)).cast("int")


def previous_month_end(run_date: str | Column) -> Column:
    """Midnight at the start of the last day of the month before ``run_date``."""
    d = _c(run_date)
    return F.last_day(F.add_months(F.trunc(d, "month"), -1)).cast("timestamp_ntz")


def is_monitored_subtype(sub_type="sub_type") -> Column:
    """Monitored sensors: a sub-type present and not waste (any spelling)."""
    s = _c(sub_type)
    return s.isNotNull() & (norm(s) != F.lit("waste"))


def method_from_error_loc(error_loc="error_loc") -> Column:
    """Innermost frame's function: the last space-separated token of the frame
    list with its final two characters (``>]``) removed."""
    last = F.element_at(F.split(_c(error_loc), " ", -1), -1)
    return F.substring(last, F.lit(1), F.greatest(F.length(last) - 2, F.lit(0)))


def from_epoch_minutes(minutes: Column) -> Column:
    """The zone-less time that lies whole minutes after 1970-01-01 00:00."""
    zero = F.lit(0)
    return (F.lit("1970-01-01").cast("timestamp_ntz")
            + F.make_dt_interval(zero, zero, minutes.cast("int")))
