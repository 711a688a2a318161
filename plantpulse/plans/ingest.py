"""The ingest cycle: store landed readings and waste with record ids, replace
the waste month, upsert the sensor master, export the batch, write CSV
snapshots and replace the day's run log.

Landed batches are applied as a group.  Applying a group of whole batches at
once gives the same stored tables as applying them one by one in ascending
``batch_id`` (the month replacement is resolved per month end, see
``operators.waste``), so a back-fill of thousands of cycles is a handful of
Spark jobs instead of thousands.

Stored readings, waste and export rows are partitioned by day (run date for
the export) and by ``batch_group``: the first batch id of the group that wrote
them or, in streams, a number for the landed file, so that a batch whose files
fall into two micro-batches keeps all its rows.  Every write replaces its group's partitions, so re-running a group after
a stop replaces its rows instead of adding them; a progress table records the
last batch of each completed group, and the next run starts after it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import ingest as shape
from ..operators import master as master_ops
from ..operators import waste as waste_ops
from ..sources.csv import write_csv_snapshot
from ..sources.files import read_table
from .runlog import StepLog, store_run_log
from .tables import PartitionedTable, PlainTable

INGEST_JOB = "ingest"
BATCH_SECONDS = 600


def batch_of(run_time: dt.datetime) -> int:
    """The ingest cycle (whole 10-minute periods since 1970-01-01) of a time."""
    epoch = dt.datetime(1970, 1, 1)
    return int((run_time - epoch).total_seconds() // BATCH_SECONDS)


@dataclass
class IngestStore:
    """The tables the ingest cycle keeps, all under one root folder."""

    spark: SparkSession
    root: str

    @property
    def readings(self) -> PartitionedTable:
        schema = schemas.with_columns(schemas.STORED_READINGS, "day date, batch_group bigint")
        return PartitionedTable(self.spark, f"{self.root}/readings", schema,
                                ("day", "batch_group"))

    @property
    def waste(self) -> PartitionedTable:
        schema = schemas.with_columns(schemas.STORED_WASTE, "day date, batch_group bigint")
        return PartitionedTable(self.spark, f"{self.root}/waste", schema, ("day", "batch_group"))

    @property
    def progress(self) -> PlainTable:
        return PlainTable(self.spark, f"{self.root}/_progress", schemas.INGEST_PROGRESS)

    @property
    def replaced_months(self) -> PlainTable:
        return PlainTable(self.spark, f"{self.root}/replaced_months", schemas.REPLACED_MONTHS)

    @property
    def first_master(self) -> PlainTable:
        """The master as it was before any change."""
        return PlainTable(self.spark, f"{self.root}/first_master", schemas.TAG_MASTER)

    @property
    def master_changes(self) -> PlainTable:
        """Every change that ever landed, each once."""
        return PlainTable(self.spark, f"{self.root}/master_changes", schemas.MASTER_UPDATES)

    @property
    def master(self) -> PlainTable:
        return PlainTable(self.spark, f"{self.root}/tag_master", schemas.TAG_MASTER)

    @property
    def quarantine(self) -> PlainTable:
        return PlainTable(self.spark, f"{self.root}/master_quarantine", schemas.MASTER_UPDATES)

    @property
    def export(self) -> PartitionedTable:
        schema = schemas.with_columns(schemas.EXPORT, "batch_group bigint")
        return PartitionedTable(self.spark, f"{self.root}/export", schema,
                                ("run_date", "source", "batch_group"))

    def last_applied_batch(self) -> int | None:
        if not self.progress.exists():
            return None
        return self.progress.read().agg(F.max("last_batch")).first()[0]

    @property
    def run_log_path(self) -> str:
        return f"{self.root}/run_log"

    @property
    def snapshot_dir(self) -> str:
        return f"{self.root}/snapshots"

    def stored_readings(self) -> DataFrame:
        return self.readings.read().select(*shape.READINGS_STORED)

    def stored_waste(self) -> DataFrame:
        return self.waste.read().select(*schemas.STORED_WASTE.fieldNames())


def first_batch(df: DataFrame) -> int | None:
    """The group id of a set of landed batches: its smallest batch id.  Rows that
    bring their ``batch_group`` along need none, so any of theirs is given."""
    if "batch_group" in df.columns:
        return next((r[0] for r in df.select("batch_group").take(1)), None)
    return df.agg(F.min("batch_id")).first()[0]


def with_group(rows: DataFrame, group: int | None) -> DataFrame:
    """``rows`` with the ``batch_group`` they bring along, else with ``group``."""
    if "batch_group" in rows.columns:
        return rows
    return rows.withColumn("batch_group", F.lit(group).cast("long"))


def store_readings(store: IngestStore, readings: DataFrame, group: int | None = None) -> DataFrame | None:
    """Append the batches' readings; their (day, group) partitions are their own.
    Returns them as stored, ``None`` if there are none."""
    group = first_batch(readings) if group is None else group
    if group is None:
        return None
    rows = (shape.stored_readings_rows(with_group(readings, group), "batch_group")
            .withColumn("day", F.to_date("ts")))
    return store.readings.write_new(rows)


def store_waste(store: IngestStore, waste: DataFrame, group: int | None = None) -> None:
    """Apply the month replacement of the batches, then append them.

    Only the partitions of the month ends being replaced and of the incoming
    rows are read and rewritten.  The store remembers the last batch that
    replaced each month end, so batches may come in any order.
    """
    group = first_batch(waste) if group is None else group
    if group is None:
        return
    table = store.waste
    guards = waste_ops.replaced_month_ends(waste)
    guard_days = [r[0].date() for r in guards.select("month_end").collect()]
    store.replaced_months.replace(waste_ops.last_replacements(store.replaced_months.read(), guards))
    incoming_days = [r[0] for r in waste.select(F.to_date("ts")).distinct().collect()]
    days = set(guard_days + incoming_days)
    stored, touched = table.read(days), table.stored_partitions(days)
    stored_rows = stored.select(*schemas.WASTE.fieldNames()[:-1], "batch_group")
    incoming = with_group(waste, group)
    kept = waste_ops.surviving_waste(stored_rows, incoming, extra=("batch_group",), applied="batch_group",
                                     replaced=store.replaced_months.read())
    rows = waste_ops.stored_waste_rows(kept, "batch_group").withColumn("day", F.to_date("ts"))
    table.rewrite(rows, touched)


def append_batch(store: IngestStore, batch: DataFrame, target: str) -> None:
    """Append landed rows as routed: ``target`` ``waste`` sends them to the waste
    table, anything else to the readings table.  Nothing is deduplicated: every
    call adds its rows, also those of a batch stored before.  An empty batch
    writes nothing."""
    if first_batch(batch) is None:
        return
    group = uuid.uuid4().int >> 65
    if target == "waste":
        rows = waste_ops.stored_waste_rows(batch).withColumns(
            {"day": F.to_date("ts"), "batch_group": F.lit(group).cast("long")})
        store.waste.write_new(rows)
    else:
        store_readings(store, batch, group)


def store_master(store: IngestStore, initial_master: DataFrame, updates: DataFrame) -> None:
    """Upsert the landed master changes by (type, tag); the latest landing wins.
    Changes that contradict each other are kept in the quarantine, each once.

    The store keeps the master it began with and every change, one row for
    each, and both results are taken from them.  They are the same whether
    changes come together, apart or in another order, and a change that was
    accepted goes to the quarantine once another one contradicts it."""
    if not store.first_master.exists():
        store.first_master.replace(initial_master)
    landed = updates.select(*schemas.MASTER_UPDATES.fieldNames())
    store.master_changes.replace(store.master_changes.read().unionByName(landed).distinct())
    changes = store.master_changes.read()
    store.quarantine.replace(master_ops.quarantined_updates(changes))
    store.master.replace(master_ops.upsert_master(store.first_master.read(), changes))


def store_export(store: IngestStore, readings: DataFrame | None, waste: DataFrame | None,
                 group: int | None = None) -> None:
    """Export each batch's emission and waste rows under its run date.

    Partitions are (run date, source, group), so the readings and the waste
    of a group can be exported together or by separate streams.
    """
    empty = store.spark.createDataFrame([], schemas.WASTE)
    r = readings if readings is not None else empty.drop("unit")
    w = waste if waste is not None else empty
    extra = ("batch_group",) if "batch_group" in r.columns + w.columns else ()
    rows = shape.export_rows(r, w, *extra)
    group = first_batch(rows) if group is None else group
    if group is None:
        return
    store.export.write_new(with_group(rows, group))


def write_snapshots(store: IngestStore, readings: DataFrame, waste: DataFrame) -> None:
    """Headed CSV snapshots of the cycle's emission and waste rows and of the master."""
    write_csv_snapshot(shape.stored_readings_rows(readings),
                       f"{store.snapshot_dir}/emission")
    write_csv_snapshot(waste_ops.stored_waste_rows(waste), f"{store.snapshot_dir}/waste")
    write_csv_snapshot(store.master.read(), f"{store.snapshot_dir}/master")


def apply_batches(spark: SparkSession, store: IngestStore, readings: DataFrame,
                  waste: DataFrame, updates: DataFrame, initial_master: DataFrame,
                  run_date: dt.date, log: StepLog | None = None) -> StepLog:
    """Run the cycle's writes for a group of whole landed batches."""
    log = log or StepLog(INGEST_JOB, run_date)
    try:
        with log.step("read_landed"):
            groups = (readings.select("batch_id").unionByName(waste.select("batch_id"))
                      .unionByName(updates.select("batch_id"))
                      .agg(F.min("batch_id"), F.max("batch_id")).first())
        group, last = groups
        if group is not None:
            with log.step("append_readings"):
                store_readings(store, readings, group)
            with log.step("replace_waste_month"):
                store_waste(store, waste, group)
            with log.step("upsert_master"):
                store_master(store, initial_master, updates)
            with log.step("export_daily"):
                store_export(store, readings, waste, group)
            with log.step("write_csv_snapshot"):
                write_snapshots(store, readings, waste)
            progress = spark.createDataFrame([(group, last, dt.datetime.now())],
                                             schemas.INGEST_PROGRESS)
            store.progress.replace(store.progress.read().where(F.col("batch_group") != group)
                                   .unionByName(progress))
    finally:
        store_run_log(spark, store.run_log_path, f"{store.root}/run_log_csv", log.frame(spark))
    return log


def pending(df: DataFrame, after: int | None, run_time: dt.datetime | None) -> DataFrame:
    """Landed batches not applied yet, up to the cycle of ``run_time``."""
    if after is not None:
        df = df.where(F.col("batch_id") > F.lit(after))
    if run_time is not None:
        df = df.where(F.col("batch_id") <= F.lit(batch_of(run_time)))
    return df


def run_ingest_cycle(spark: SparkSession, landing_dir: str, store_root: str,
                     run_time: dt.datetime | None = None) -> IngestStore:
    """Apply every landed batch up to ``run_time`` (all when None) to the
    stores under ``store_root``.  ``landing_dir`` holds the landed readings,
    waste, master updates and the initial sensor master."""
    store = IngestStore(spark, store_root)
    after = store.last_applied_batch()
    readings = pending(read_table(spark, landing_dir, "readings"), after, run_time)
    waste = pending(read_table(spark, landing_dir, "waste"), after, run_time)
    updates = pending(read_table(spark, landing_dir, "master_updates"), after, run_time)
    master = read_table(spark, landing_dir, "tag_master")
    run_date = (run_time or dt.datetime.now()).date()
    apply_batches(spark, store, readings, waste, updates, master, run_date)
    return store
