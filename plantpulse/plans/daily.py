"""The daily report job: health and alarm minutes of the day before each run
date, bound to the stored tables' columns and upserted into them; and the
re-run of days that received readings after their report."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.expressions import nan_to_null
from ..functions.text import norm
from ..operators import durations, enrich
from .runlog import StepLog, store_run_log
from .tables import PartitionedTable

REPORT_JOB = "daily_report"
REPORT_TIME = dt.time(6, 30)


def bind_to_target(result: DataFrame, target_columns: list[str]) -> DataFrame:
    """Rename the result's columns by position to the stored table's names.

    A different number of columns is an error raised before anything is
    written; types are left as they are.
    """
    if len(result.columns) != len(target_columns):
        raise ValueError(f"result has {len(result.columns)} columns but the target table has "
                         f"{len(target_columns)}")
    return result.toDF(*target_columns)


def report_key(state: str) -> F.Column:
    """Upsert key: day, plant, tag and state, text ignoring case and trailing
    spaces, NULL equal to NULL (a struct compares its fields null-safely)."""
    return F.struct("day", norm("plant").alias("p"), norm("tag").alias("g"),
                    norm(state).alias("s"))


def upsert_by_day(table: PartitionedTable, new_rows: DataFrame, state: str) -> None:
    """Upsert report rows: a new row replaces the stored row of its key, stored
    rows without a new row stay, new keys are added.  Only the days present
    in ``new_rows`` are rewritten.  The new rows are computed and written once."""
    upsert_staged(table, stage_report(table, new_rows), state)


def stage_report(table: PartitionedTable, new_rows: DataFrame) -> list[tuple[str, str]]:
    """Compute and write report rows without showing them in ``table`` yet."""
    return table.stage(new_rows.select(*table.schema.fieldNames()))


def upsert_staged(table: PartitionedTable, computed: list[tuple[str, str]], state: str) -> None:
    """Upsert the rows that ``stage_report`` wrote; they show together with the
    stored rows that stay, in one step."""
    days = [day for day, _ in computed]
    new_keys = table.staged(computed).select(report_key(state).alias("_key"))
    kept = (table.read_partitions(days).withColumn("_key", report_key(state))
            .join(new_keys, "_key", "left_anti").drop("_key"))
    table.put(computed + table.stage(kept), days)


@dataclass
class ReportStore:
    spark: SparkSession
    root: str

    @property
    def health(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.root}/tag_health", schemas.TAG_HEALTH, ("day",))

    @property
    def alarm(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.root}/tag_alarm", schemas.TAG_ALARM, ("day",))

    @property
    def run_log_path(self) -> str:
        return f"{self.root}/run_log"

    def stacked(self) -> DataFrame:
        """Both stored reports as ``day, plant, tag, report, state, minutes``."""
        h = self.health.read().select("day", "plant", "tag", F.lit("health").alias("report"),
                                      F.col("status").alias("state"), "minutes")
        a = self.alarm.read().select("day", "plant", "tag", F.lit("alarm").alias("report"),
                                     F.col("alarm").alias("state"), "minutes")
        return h.unionByName(a)


def monitored_days(readings: DataFrame, master: DataFrame,
                   first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Monitored readings of the days ``first_day`` to ``last_day``; the day
    filter reaches the Parquet scan.  Each day's report depends on that day's
    readings only, so a range equals the separate daily runs."""
    days = readings.where(enrich.day_range("ts", first_day, last_day))
    return enrich.monitored_readings(days, master)


def run_daily_report(spark: SparkSession, readings: DataFrame, master: DataFrame,
                     store: ReportStore, first_run_date: dt.date,
                     last_run_date: dt.date | None = None) -> StepLog:
    """Report the day before each run date from ``first_run_date`` to
    ``last_run_date`` and upsert both reports.  The run's step outcomes are
    stored in the run log under every run date, also when a step fails (the error
    is re-raised)."""
    last_run_date = last_run_date or first_run_date
    log = StepLog(REPORT_JOB, last_run_date)
    try:
        with log.step("bind_columns"):
            monitored = monitored_days(readings, master, first_run_date - dt.timedelta(days=1),
                                       last_run_date - dt.timedelta(days=1))
            health = bind_to_target(durations.time_in_state(monitored, "status"),
                                    store.health.schema.fieldNames())
            alarm = bind_to_target(durations.time_in_state(monitored, "alarm"),
                                   store.alarm.schema.fieldNames())
        with log.step("compute_health"):
            health = stage_report(store.health, health)
        with log.step("compute_alarm"):
            alarm = stage_report(store.alarm, alarm)
        with log.step("upsert_tag_health"):
            upsert_staged(store.health, health, store.health.schema.fieldNames()[3])
        with log.step("upsert_tag_alarm"):
            upsert_staged(store.alarm, alarm, store.alarm.schema.fieldNames()[3])
    finally:
        dates = [first_run_date + dt.timedelta(days=n)
                 for n in range((last_run_date - first_run_date).days + 1)]
        store_run_log(spark, store.run_log_path, None, log.frame(spark, dates))
    return log


def report_time_of(ts: str = "ts") -> F.Column:
    """When the report covering ``ts`` runs: 06:30 on the following day."""
    next_day = F.date_add(F.to_date(ts), 1)
    return F.make_timestamp_ntz(F.year(next_day), F.month(next_day), F.dayofmonth(next_day),
                                F.lit(REPORT_TIME.hour), F.lit(REPORT_TIME.minute), F.lit(0))


def published_report_changes(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Health figures that late readings added or changed after the day's report
    was published, with the published and the final minutes."""
    def report(rows: DataFrame) -> DataFrame:
        health = durations.time_in_state(enrich.monitored_readings(rows, master), "status")
        return health.withColumn("_key", report_key("status"))

    published = report(readings.where(F.col("landed_at") <= report_time_of("ts"))).select(
        "_key", F.lit(True).alias("was_published"), F.col("minutes").alias("published_minutes"))
    return (report(readings).join(published, "_key", "left")
            .where(F.col("was_published").isNull() | ~F.col("minutes").eqNullSafe(F.col("published_minutes")))
            .select("day", "plant", "tag", "status", F.coalesce("was_published", F.lit(False)).alias("was_published"),
                    "published_minutes", F.col("minutes").alias("final_minutes")))


def changed_tags(old_master: DataFrame, new_master: DataFrame) -> DataFrame:
    """Tags (``_kg``) whose master rows differ in what the reports use."""
    used = [m.select(norm("type").alias("_kt"), norm("tag").alias("_kg"), norm("sub_type").alias("_sub"),
                     nan_to_null("alert_limit").alias("_limit")) for m in (old_master, new_master)]
    return used[0].exceptAll(used[1]).unionByName(used[1].exceptAll(used[0])).select("_kg").distinct()


def restate_alarm_report(table: PartitionedTable, readings: DataFrame, old_master: DataFrame,
                         new_master: DataFrame) -> DataFrame:
    """Bring a stored alarm report, made with ``old_master``, to what
    ``new_master`` gives, and return every figure that was added, removed or changed.

    Only tags whose master rows changed are computed again: gaps run within a
    tag, so others can't differ.  Only days with a difference are rewritten, and
    rows that the new report lacks leave the table."""
    tags = enrich.broadcast_if_small(changed_tags(old_master, new_master))
    of_tags = lambda rows, how: rows.withColumn("_kg", norm("tag")).join(tags, "_kg", how).drop("_kg")
    monitored = enrich.monitored_readings(of_tags(readings, "left_semi"), new_master)
    computed = stage_report(table, durations.time_in_state(monitored, "alarm"))
    stored = table.read()
    rows = [r.select(report_key("alarm").alias("_key"), F.struct(*table.schema.fieldNames()).alias(side))
            for r, side in ((of_tags(stored, "left_semi"), "old"), (table.staged(computed), "new"))]
    both = rows[0].join(rows[1], "_key", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    days = [r[0] for r in both.select(F.coalesce("old.day", "new.day")).distinct().collect()]
    if days:
        current = of_tags(table.read(days), "left_anti").unionByName(table.staged(computed).where(F.col("day").isin(days)))
        table.rewrite(current, table.stored_partitions(days))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (both.where(F.col("old").isNull() | F.col("new").isNull() | ~F.col("old.minutes").eqNullSafe(F.col("new.minutes")))
            .select(F.coalesce("old.day", "new.day").alias("day"),
                    *(F.least(f"old.{c}", f"new.{c}").alias(c) for c in ("plant", "tag", "alarm")), change.alias("change"),
                    F.col("old.minutes").alias("old_minutes"), F.col("new.minutes").alias("new_minutes")))


def late_monitored(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Monitored readings that landed after the 06:30 report of their day."""
    monitored = enrich.monitored_readings(readings.where(F.col("ts").isNotNull()), master,
                                          keep=["ts", "landed_at"])
    return monitored.where(F.col("landed_at") > report_time_of("ts"))


def late_report_days(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Report days with monitored readings landed after their report."""
    return (late_monitored(readings, master).groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.max("landed_at").alias("last_landed_at")))


def rerun_late_days(spark: SparkSession, readings: DataFrame, master: DataFrame,
                    store: ReportStore) -> DataFrame:
    """Recompute and upsert both reports for every day with late readings.
    Returns the late days."""
    late = late_report_days(readings, master)
    days = [r[0] for r in late.select("day").collect()]
    if days:
        monitored = enrich.monitored_readings(readings.where(enrich.on_days("ts", days)), master)
        health, alarm = durations.health_and_alarm(monitored)
        upsert_by_day(store.health, health, "status")
        upsert_by_day(store.alarm, alarm, "alarm")
    return late
