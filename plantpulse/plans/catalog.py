"""Every report and job as a function of ``(spark, data_dir)``.

``data_dir`` is a folder of landed tables (``readings.parquet``,
``waste.parquet``, ``tag_master.parquet``, ``master_updates.parquet``,
``plants.parquet``, ``step_outcomes.parquet``).  Jobs that keep tables write
them to a new folder under the session's shared work folder
(``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.expressions import alarm_flag as alarm_flag_expr
from ..functions.expressions import previous_month_end as month_end_expr
from ..functions.expressions import record_id as record_id_expr
from ..operators import durations, enrich, episodes, flow, grid, quality, report_views, runlog, stats
from ..operators import ingest as shape
from ..operators import master as master_ops
from ..operators import waste as waste_ops
from ..session import configure, new_run_dir
from ..sources.csv import read_csv_snapshot, write_csv_snapshot
from ..sources.files import read_table
from . import daily
from .ingest import (IngestStore, append_batch, run_ingest_cycle, store_export, store_master,
                     store_waste)
from .maintenance import delete_emission_day as delete_day
from .maintenance import landed_readings_table
from .runlog import store_run_log
from .tables import PartitionedTable

# The day used by the single-day maintenance examples.
EXAMPLE_DAY = dt.date(2025, 11, 1)
# Upsert example: stored report from readings landed before this instant ...
UPSERT_STORED_BEFORE = dt.datetime(2025, 11, 1)
# ... and recomputed rows for the days from this one on.
UPSERT_FROM_DAY = dt.date(2025, 10, 25)
# Column names of a stored health table bound by position.
BOUND_HEALTH_COLUMNS = ["report_date", "plant_name", "sensor", "health_status", "duration_minutes"]


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, data_dir, n) for n in names]


def _monitored(spark, data_dir) -> DataFrame:
    readings, master = _tables(spark, data_dir, "readings", "tag_master")
    return enrich.monitored_readings(readings, master)


# Reports ---------------------------------------------------------------------

def tag_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per day, plant, tag and health status; gaps per tag and day."""
    return durations.time_in_state(_monitored(spark, data_dir), "status")


def tag_alarm_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per day, plant and tag in and out of alarm; gaps per tag and day."""
    return durations.time_in_state(_monitored(spark, data_dir), "alarm")


def tag_health_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health minutes with gaps taken within each plant's own series of a tag."""
    return durations.time_in_state(_monitored(spark, data_dir), "status", by_series=True)


def tag_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health minutes per sensor and hour; gaps are split at whole hours."""
    return durations.hourly_time_in_state(_monitored(spark, data_dir))


def published_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health figures that late readings changed after their publication."""
    readings, master = _tables(spark, data_dir, "readings", "tag_master")
    return daily.published_report_changes(readings, master)


def tag_alarm_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm minutes with gaps taken within each plant's own series of a tag."""
    return durations.time_in_state(_monitored(spark, data_dir), "alarm", by_series=True)


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monitored reading with the previous reading of its tag that day."""
    g = durations.reading_gaps(_monitored(spark, data_dir), "status")
    return g.select("day", "plant", "type", "tag", "status", "ts", "prev_ts", "second_diff",
                    "minute_diff")


def previous_reading_any_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monitored reading with the previous monitored reading of any tag that day."""
    return durations.previous_reading_any_tag(_monitored(spark, data_dir))


def report_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, plant and tag: gap seconds against the minutes of both reports."""
    monitored = _monitored(spark, data_dir)
    return report_views.report_totals_check(durations.seconds_in_state(monitored, "status"),
                                            durations.seconds_in_state(monitored, "alarm"))


def tag_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily health minutes per sensor with one column per common status."""
    return report_views.tag_status_pivot(tag_health_daily(spark, data_dir))


def tag_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each sensor's reported minutes per day spent Good."""
    return report_views.tag_availability(tag_health_daily(spark, data_dir))


def top_alarm_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and plant, the five sensors with the most minutes in alarm."""
    return report_views.top_alarm_tags(tag_alarm_daily(spark, data_dir))


def plant_monthly_alarm_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly alarm minutes per plant from the daily alarm report."""
    return report_views.plant_monthly_alarm_minutes(tag_alarm_daily(spark, data_dir))


def monthly_plant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and month: reported, good and alarm minutes and waste tonnes,
    with a row also for plants that sent nothing."""
    readings, waste, plants = _tables(spark, data_dir, "readings", "waste", "plants")
    month = F.trunc("ts", "month").alias("month")
    months = readings.select(month).union(waste.select(month)).where("month is not null").distinct()
    totals = waste_ops.waste_monthly_totals(waste_ops.latest_figures_of_month(waste))
    return report_views.monthly_plant_report(
        plants, sorted(r.month for r in months.collect()), tag_health_daily(spark, data_dir),
        tag_alarm_daily(spark, data_dir), totals)


def exceedance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, plant and monitored sensor: readings above the alarm limit."""
    return stats.exceedance_counts(_monitored(spark, data_dir))


def asof_exceedance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exceedance counts against the master version valid at each reading."""
    readings, master, updates = _tables(spark, data_dir, "readings", "tag_master",
                                        "master_updates")
    history = master_ops.master_history(master, updates)
    return master_ops.asof_exceedance_counts(readings, history)


# Enrichment and row-level views ----------------------------------------------

def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its master sub-type and alarm limit."""
    readings, master = _tables(spark, data_dir, "readings", "tag_master")
    return enrich.enrich_readings(readings, master)


def monitored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of monitored sensors (matched, sub-type not waste)."""
    return _monitored(spark, data_dir)


def readings_for_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings of one calendar day."""
    (readings,) = _tables(spark, data_dir, "readings")
    return enrich.readings_for_day(readings, EXAMPLE_DAY)


def alarm_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enriched reading labelled Alarm or No Alarm."""
    readings, master = _tables(spark, data_dir, "readings", "tag_master")
    e = enrich.join_master(readings, master, columns=("alert_limit",))
    return enrich.with_alarm_label(e).select("ts", "plant", "type", "tag", "value",
                                             "alert_limit", "alarm")


def alarm_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enriched reading flagged 1 above its limit, else 0."""
    readings, master = _tables(spark, data_dir, "readings", "tag_master")
    e = enrich.join_master(readings, master, columns=("alert_limit",))
    return e.select("ts", "plant", "type", "tag", "value", "alert_limit",
                    alarm_flag_expr("value", "alert_limit").alias("alarm_flag"))


def record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its record id."""
    (readings,) = _tables(spark, data_dir, "readings")
    return readings.select("ts", "plant", "type", "tag", "batch_id",
                           record_id_expr().alias("u_id"))


def plant_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its plant abbreviation and code."""
    readings, plants = _tables(spark, data_dir, "readings", "plants")
    return enrich.plant_lookup(readings, plants).select("ts", "plant", "tag", "plant_abbr",
                                                        "plant_code")


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with NaN turned into NULL."""
    (readings,) = _tables(spark, data_dir, "readings")
    return shape.normalize_nulls(readings)


def union_emission_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and waste stacked by column name."""
    readings, waste = _tables(spark, data_dir, "readings", "waste")
    return shape.stack_landed(readings, waste).select(
        "source", "ts", "plant", "type", "tag", "value", "unit", "status", "batch_id", "landed_at")


def intake_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows labelled with the frame (emission or waste) they go to."""
    readings, waste = _tables(spark, data_dir, "readings", "waste")
    stacked = shape.stack_landed(readings, waste, source=False)
    return shape.label_frames(stacked).select("frame", "ts", "plant", "type", "tag", "value",
                                              "unit", "status", "batch_id")


def previous_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each landing date, the month end a waste batch of that date addresses."""
    readings, waste = _tables(spark, data_dir, "readings", "waste")
    dates = (readings.select(F.to_date("landed_at").alias("run_date"))
             .union(waste.select(F.to_date("landed_at").alias("run_date"))).distinct())
    return dates.select("run_date", month_end_expr("run_date").alias("month_end"))


def run_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged step outcome as a run-log row."""
    (outcomes,) = _tables(spark, data_dir, "step_outcomes")
    return runlog.run_log_rows(outcomes)


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed readings that cannot get a record id or a report day, with the
    reason; passing rows go to storage and failing rows to a quarantine."""
    (readings,) = _tables(spark, data_dir, "readings")
    passing, failing = quality.split_valid(readings)
    root = new_run_dir(spark, "validate")
    failing.write.mode("overwrite").parquet(f"{root}/quarantine")
    passing.withColumn("day", F.to_date("ts")).write.mode("overwrite").partitionBy(
        "day").parquet(f"{root}/readings")
    return spark.read.schema(failing.schema).parquet(f"{root}/quarantine")


# Data quality ----------------------------------------------------------------

def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of every landed table."""
    names = ["readings", "waste", "tag_master", "master_updates", "plants", "step_outcomes"]
    return quality.null_counts(dict(zip(names, _tables(spark, data_dir, *names))))


def readings_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings stored more than once, identical in every column."""
    (readings,) = _tables(spark, data_dir, "readings")
    return quality.exact_duplicates(readings, ("plant", "type", "tag", "status"))


def resent_reading_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings sent more than once for one sensor and instant."""
    (readings,) = _tables(spark, data_dir, "readings")
    return quality.resent_reading_conflicts(readings)


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One version of each reading: the latest landed copy."""
    (readings,) = _tables(spark, data_dir, "readings")
    return quality.dedup_readings(readings)


def uid_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids shared by several readings."""
    (readings,) = _tables(spark, data_dir, "readings")
    return quality.uid_collisions(readings)


def orphan_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors sending readings but missing from the master."""
    readings, master = _tables(spark, data_dir, "readings", "tag_master")
    return quality.orphan_tags(readings, master)


def master_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master keys held by more than one row."""
    (master,) = _tables(spark, data_dir, "tag_master")
    return quality.master_duplicate_keys(master)


def waste_guard_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waste batches whose type spelling keeps the month replacement from running."""
    (waste,) = _tables(spark, data_dir, "waste")
    return quality.waste_guard_misses(waste)


def plant_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant spellings that are not exactly a plant name."""
    readings, waste, plants = _tables(spark, data_dir, "readings", "waste", "plants")
    return quality.plant_name_mismatches({"readings": readings, "waste": waste}, plants)


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings of tags spelled more than one way."""
    (readings,) = _tables(spark, data_dir, "readings")
    return quality.tag_spelling_variants(readings)


def ingest_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest cycle: rows landed per table and the worst reading delay."""
    readings, waste, updates = _tables(spark, data_dir, "readings", "waste", "master_updates")
    return quality.ingest_batch_summary(readings, waste, updates)


def missed_ingest_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of ingest cycles without a logged run and what landed in them."""
    outcomes, readings, waste = _tables(spark, data_dir, "step_outcomes", "readings", "waste")
    return quality.missed_ingest_cycles(outcomes, readings, waste)


def incremental_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest batch, the report days its readings touch."""
    (readings,) = _tables(spark, data_dir, "readings")
    return quality.incremental_report_days(readings)


# Statistics ------------------------------------------------------------------

def tag_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reading count and value statistics per series."""
    (readings,) = _tables(spark, data_dir, "readings")
    return stats.tag_daily_stats(readings)


def hourly_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly reading count, mean and max per series."""
    (readings,) = _tables(spark, data_dir, "readings")
    return stats.hourly_tag_stats(readings)


def readings_10min_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor series on a regular 10-minute grid, from its last hour's readings."""
    (readings,) = _tables(spark, data_dir, "readings")
    return grid.on_grid(readings)


def daily_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quantity that passed each flow sensor, from its hourly rates."""
    readings, master = _tables(spark, data_dir, "readings", "tag_master")
    return flow.daily_flow_totals(readings, master)


def plant_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and day: readings, distinct sensors and readings not Good."""
    (readings,) = _tables(spark, data_dir, "readings")
    return stats.plant_daily_coverage(readings)


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median and 95th percentile per series."""
    (readings,) = _tables(spark, data_dir, "readings")
    return stats.approx_value_percentiles(readings)


def approx_distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sensors per plant and day."""
    (readings,) = _tables(spark, data_dir, "readings")
    return stats.approx_distinct_tags(readings)


def ingest_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate landing delay percentiles per landing day."""
    (readings,) = _tables(spark, data_dir, "readings")
    return stats.ingest_latency_percentiles(readings)


def latest_reading_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent reading of every series."""
    (readings,) = _tables(spark, data_dir, "readings")
    return stats.latest_reading_per_tag(readings)


def status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of readings with the same health status per series."""
    (readings,) = _tables(spark, data_dir, "readings")
    return episodes.status_episodes(readings)


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of readings above the alarm limit per series."""
    readings, master = _tables(spark, data_dir, "readings", "tag_master")
    return episodes.alarm_episodes(readings, master)


def data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods over an hour without a reading, per series."""
    (readings,) = _tables(spark, data_dir, "readings")
    return episodes.data_gaps(readings)


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series that stopped sending while their plant kept reporting."""
    (readings,) = _tables(spark, data_dir, "readings")
    return stats.stale_series(readings)


# Waste, master and run log ---------------------------------------------------

def waste_latest_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest reported figure per plant, waste stream and month."""
    (waste,) = _tables(spark, data_dir, "waste")
    return waste_ops.latest_waste_figures(waste).drop("_kp")


def waste_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total waste in tonnes per plant and month from the latest figures."""
    (waste,) = _tables(spark, data_dir, "waste")
    return waste_ops.waste_monthly_totals(waste_ops.latest_waste_figures(waste))


def waste_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly waste tonnes per plant against the previous reported month."""
    (waste,) = _tables(spark, data_dir, "waste")
    by_month = waste.withColumn("ts", F.last_day("ts").cast("timestamp_ntz"))
    totals = waste_ops.waste_monthly_totals(waste_ops.latest_waste_figures(by_month))
    return waste_ops.waste_month_over_month(totals)


def waste_tonnes_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly waste tonnes per plant by the factors of the waste configuration."""
    waste, config = _tables(spark, data_dir, "waste", "waste_config")
    return waste_ops.waste_tonnes_by_config(waste, config)


def master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each master key with its validity period."""
    master, updates = _tables(spark, data_dir, "tag_master", "master_updates")
    return master_ops.master_history(master, updates)


def run_failures_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, job and step: failed and run steps."""
    (outcomes,) = _tables(spark, data_dir, "step_outcomes")
    return runlog.run_failures_daily(outcomes)


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive runs in which the same step failed."""
    (outcomes,) = _tables(spark, data_dir, "step_outcomes")
    return runlog.failure_streaks(outcomes)


# Jobs that keep tables -------------------------------------------------------

def ingest_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every landed batch; returns the stored readings table."""
    configure(spark)
    store = run_ingest_cycle(spark, data_dir, new_run_dir(spark, "ingest"))
    return store.stored_readings()


def replace_waste_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every landed waste batch to an empty waste table; returns it."""
    (waste,) = _tables(spark, data_dir, "waste")
    store = IngestStore(spark, new_run_dir(spark, "waste"))
    store_waste(store, waste)
    return store.stored_waste()


def upsert_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landed master changes to the master; returns the stored master."""
    master, updates = _tables(spark, data_dir, "tag_master", "master_updates")
    store = IngestStore(spark, new_run_dir(spark, "master"))
    store_master(store, master, updates)
    return store.master.read()


def quarantined_master_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landed master changes; returns those held back as contradictory."""
    master, updates = _tables(spark, data_dir, "tag_master", "master_updates")
    store = IngestStore(spark, new_run_dir(spark, "quarantine"))
    store_master(store, master, updates)
    return store.quarantine.read()


def replace_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the run log of all step outcomes; each job's last run of a day wins."""
    (outcomes,) = _tables(spark, data_dir, "step_outcomes")
    root = new_run_dir(spark, "run_log")
    store_run_log(spark, f"{root}/run_log", f"{root}/run_log_csv", outcomes)
    return (PartitionedTable(spark, f"{root}/run_log", schemas.RUN_LOG, ("day",)).read()
            .select(*schemas.RUN_LOG.fieldNames()))


def export_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every batch's emission and waste rows under its run date."""
    readings, waste = _tables(spark, data_dir, "readings", "waste")
    store = IngestStore(spark, new_run_dir(spark, "export"))
    store_export(store, readings, waste)
    return store.export.read().select(*shape.EXPORT_COLS)


def compact_daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every ingest cycle into files of its own, then merge those of each
    run date; returns rows, batches and the number of files before and after."""
    # Each task keeps the files of some dozens of the period's thousands of cycles open.
    readings, waste = (t.withColumn("batch_group", F.col("batch_id")).repartition(128, "batch_id")
                       for t in _tables(spark, data_dir, "readings", "waste"))
    store = IngestStore(spark, new_run_dir(spark, "compaction"))
    store_export(store, readings, waste)
    before = store.export.files().select("run_date", F.col("files").alias("files_before"))
    store.export.merge()
    after = store.export.files().select("run_date", F.col("files").alias("files_after"))
    rows = store.export.read().groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("batch_id").alias("batches"))
    return rows.join(before, "run_date").join(after, "run_date").select("run_date", "rows", "batches", "files_before", "files_after")


def append_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed readings and waste to their tables; returns both, stacked."""
    readings, waste = _tables(spark, data_dir, "readings", "waste")
    store = IngestStore(spark, new_run_dir(spark, "append"))
    append_batch(store, readings, "readings")
    append_batch(store, waste, "waste")
    cols = ["ts", "plant", "type", "tag", "value", "status", "u_id", "batch_id"]
    return (store.stored_readings().select(F.lit("readings").alias("target"), *cols)
            .unionByName(store.stored_waste().select(F.lit("waste").alias("target"), *cols)))


def delete_emission_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove one day's Emission readings from the stored landed readings."""
    (readings,) = _tables(spark, data_dir, "readings")
    table = landed_readings_table(spark, f"{new_run_dir(spark, 'landed')}/readings")
    table.write_new(readings.withColumn("day", F.to_date("ts")))
    delete_day(table, EXAMPLE_DAY)
    return table.read().select(*schemas.READINGS.fieldNames())


def _snapshots(spark: SparkSession, tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Write each table as a headed CSV snapshot and read it back."""
    root = new_run_dir(spark, "snapshot")
    for name, table in tables.items():
        write_csv_snapshot(table, f"{root}/{name}")
    return [read_csv_snapshot(spark, f"{root}/{name}", table.schema) for name, table in tables.items()]


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write emission, waste and master as headed CSV snapshots; returns the master read back."""
    names = ["readings", "waste", "tag_master"]
    return _snapshots(spark, dict(zip(names, _tables(spark, data_dir, *names))))[-1]


def emission_waste_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write emission and waste with their record ids as headed CSV snapshots; returns both, read back and stacked."""
    tables = dict(zip(["readings", "waste"], _tables(spark, data_dir, "readings", "waste")))
    readings, waste = _snapshots(spark, {n: t.withColumn("u_id", record_id_expr()) for n, t in tables.items()})
    stacked = (readings.withColumns({"unit": F.lit(None).cast("string"), "source": F.lit("readings")})
               .unionByName(waste.withColumn("source", F.lit("waste"))))
    return stacked.select("source", "ts", "plant", "type", "tag", "value", "unit", "status", "u_id",
                          "batch_id", "landed_at")


def scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings read with the declared schema."""
    (readings,) = _tables(spark, data_dir, "readings")
    return readings


def bind_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The health report bound by position to a stored table's column names."""
    return daily.bind_to_target(tag_health_daily(spark, data_dir), BOUND_HEALTH_COLUMNS)


def upsert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed health rows into a health report stored earlier."""
    readings, master = _tables(spark, data_dir, "readings", "tag_master")
    store = daily.ReportStore(spark, new_run_dir(spark, "upsert"))
    early = readings.where(F.col("landed_at") < F.lit(UPSERT_STORED_BEFORE))
    first = durations.time_in_state(enrich.monitored_readings(early, master), "status")
    store.health.write_new(first)
    recent = readings.where(F.col("ts") >= F.lit(UPSERT_FROM_DAY).cast("timestamp_ntz"))
    new = durations.time_in_state(enrich.monitored_readings(recent, master), "status")
    daily.upsert_by_day(store.health, new, "status")
    return store.health.read()


def daily_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily report for every run date the readings cover; returns both
    stored reports stacked."""
    readings, master = _tables(spark, data_dir, "readings", "tag_master")
    first, last = readings.select(F.min(F.to_date("ts")), F.max(F.to_date("ts"))).first()
    store = daily.ReportStore(spark, new_run_dir(spark, "reports"))
    if first is None:
        return store.stacked()
    daily.run_daily_report(spark, readings, master, store, first + dt.timedelta(days=1),
                           last + dt.timedelta(days=1))
    return store.stacked()


def alarm_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the alarm report, apply the landed master changes and restate the
    report with the new master; returns every figure that changed."""
    readings, master, updates = _tables(spark, data_dir, "readings", "tag_master", "master_updates")
    root = new_run_dir(spark, "restatement")
    reports, store = daily.ReportStore(spark, root), IngestStore(spark, root)
    reports.alarm.write_new(durations.time_in_state(enrich.monitored_readings(readings, master), "alarm"))
    store_master(store, master, updates)
    return daily.restate_alarm_report(reports.alarm, readings, store.first_master.read(), store.master.read())


def late_report_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each day's report as of 06:30 the next day, then re-run the days
    that received monitored readings later; returns those days."""
    readings, master = _tables(spark, data_dir, "readings", "tag_master")
    store = daily.ReportStore(spark, new_run_dir(spark, "late"))
    on_time = readings.where(F.col("landed_at") <= daily.report_time_of("ts"))
    health, alarm = durations.health_and_alarm(enrich.monitored_readings(on_time, master))
    store.health.write_new(health)
    store.alarm.write_new(alarm)
    return daily.rerun_late_days(spark, readings, master, store)


# Streams, run once through everything landed ---------------------------------

def _landing(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest cycle as streams over the landed tables; returns the stored readings."""
    from ..streaming.common import run_to_end
    from ..streaming.ingest import start_ingest_streams
    (master,) = _tables(spark, data_dir, "tag_master")
    root = new_run_dir(spark, "stream_ingest")
    store = IngestStore(spark, f"{root}/store")
    landing = {n: _landing(data_dir, n) for n in ("readings", "waste", "master_updates")}
    run_to_end(start_ingest_streams(spark, landing, master, store, f"{root}/_checkpoints",
                                    available_now=True))
    return store.stored_readings()


def stream_tag_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily health report maintained from the readings stream."""
    from ..streaming.common import run_to_end
    from ..streaming.reports import start_health_stream
    (master,) = _tables(spark, data_dir, "tag_master")
    root = new_run_dir(spark, "stream_health")
    run_to_end([start_health_stream(spark, _landing(data_dir, "readings"), master, root,
                                    f"{root}/_checkpoints/health", available_now=True)])
    return PartitionedTable(spark, f"{root}/tag_health", schemas.TAG_HEALTH, ("day",)).read()


def stream_tag_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily alarm report maintained from the readings stream."""
    from ..streaming.common import run_to_end
    from ..streaming.reports import report_table, start_health_stream
    (master,) = _tables(spark, data_dir, "tag_master")
    root = new_run_dir(spark, "stream_alarm")
    run_to_end([start_health_stream(spark, _landing(data_dir, "readings"), master, root,
                                    f"{root}/_checkpoints/alarm", available_now=True,
                                    state="alarm")])
    return report_table(spark, root, "alarm").read()


def stream_waste_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The waste month replacement run from the waste stream; returns the waste table."""
    from ..streaming.common import run_to_end
    from ..streaming.tables import start_waste_stream
    configure(spark)
    root = new_run_dir(spark, "stream_waste")
    store = IngestStore(spark, f"{root}/store")
    run_to_end([start_waste_stream(spark, _landing(data_dir, "waste"), store,
                                   f"{root}/_checkpoints/waste", available_now=True)])
    return store.stored_waste()


def stream_hourly_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly statistics per series maintained from the readings stream."""
    from ..streaming.common import run_to_end
    from ..streaming.reports import hourly_view, start_hourly_stream
    configure(spark)
    root = new_run_dir(spark, "stream_hourly")
    run_to_end([start_hourly_stream(spark, _landing(data_dir, "readings"), root,
                                    f"{root}/_checkpoints/hourly", available_now=True)])
    return hourly_view(spark, root)


def stream_alarm_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitored readings above their limit, appended as their batches land."""
    from ..streaming.common import run_to_end
    from ..streaming.reports import start_alarm_feed
    (master,) = _tables(spark, data_dir, "tag_master")
    root = new_run_dir(spark, "stream_alarms")
    run_to_end([start_alarm_feed(spark, _landing(data_dir, "readings"), master, f"{root}/alarms",
                                 f"{root}/_checkpoints/alarms", available_now=True)])
    return spark.read.parquet(f"{root}/alarms").select("ts", "plant", "type", "tag", "value",
                                                       "alert_limit", "batch_id")


def stream_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log maintained from the step-outcome stream."""
    from ..streaming.common import run_to_end
    from ..streaming.tables import start_run_log_stream
    configure(spark)
    root = new_run_dir(spark, "stream_run_log")
    run_to_end([start_run_log_stream(spark, _landing(data_dir, "step_outcomes"), root,
                                     f"{root}/_checkpoints/run_log", available_now=True)])
    return (PartitionedTable(spark, f"{root}/run_log", schemas.RUN_LOG, ("day",)).read()
            .select(*schemas.RUN_LOG.fieldNames()))
