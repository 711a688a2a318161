"""The ingest cycle as three streams over the landed readings, waste and
master updates, applied with the same writes as the batch job.  Rows are stored
by landed file, so a batch may be split over files and micro-batches."""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..plans import ingest as job
from ..plans.runlog import StepLog, store_run_log
from ..sources.csv import write_csv_snapshot
from ..operators import ingest as shape
from ..operators import waste as waste_ops
from ..sources.files import stream_table
from .common import for_each_batch


def start_ingest_streams(spark: SparkSession, landing: dict[str, str], initial_master: DataFrame,
                         store: job.IngestStore, checkpoint_root: str,
                         available_now: bool = False,
                         max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the readings, waste and master-update streams.

    ``landing`` maps ``readings``, ``waste`` and ``master_updates`` to their
    landing folders (or single files).  Progress is checkpointed per stream
    under ``checkpoint_root``.
    """

    shared, lock = StepLog(job.INGEST_JOB, dt.date.today()), threading.Lock()

    def log_batch(steps: StepLog) -> None:
        """One run of all three streams per day: each step as it last went."""
        nonlocal shared
        with lock:
            if shared.run_date != steps.run_date:
                shared = StepLog(job.INGEST_JOB, steps.run_date)
            latest = {row[6]: row for row in shared.rows}
            latest |= {row[6]: (shared.run_id, *row[1:]) for row in steps.rows}
            shared.rows = list(latest.values())
            store_run_log(spark, store.run_log_path, f"{store.root}/run_log_csv", shared.frame(spark))

    def on_readings(df: DataFrame, epoch_id: int) -> None:
        steps = StepLog(job.INGEST_JOB, dt.date.today())
        try:
            with steps.step("read_landed"):
                group = job.first_batch(df)
            if group is None:
                return
            with steps.step("append_readings"):
                job.store_readings(store, df, group)
            with steps.step("export_daily"):
                job.store_export(store, df, None, group)
            with steps.step("write_csv_snapshot"):
                write_csv_snapshot(shape.stored_readings_rows(df), f"{store.snapshot_dir}/emission")
        finally:
            if steps.rows:
                log_batch(steps)

    def on_waste(df: DataFrame, epoch_id: int) -> None:
        steps = StepLog(job.INGEST_JOB, dt.date.today())
        try:
            with steps.step("read_landed"):
                group = job.first_batch(df)
            if group is None:
                return
            with steps.step("replace_waste_month"):
                job.store_waste(store, df, group)
            with steps.step("export_daily"):
                job.store_export(store, None, df, group)
            with steps.step("write_csv_snapshot"):
                write_csv_snapshot(waste_ops.stored_waste_rows(df), f"{store.snapshot_dir}/waste")
        finally:
            if steps.rows:
                log_batch(steps)

    def on_updates(df: DataFrame, epoch_id: int) -> None:
        steps = StepLog(job.INGEST_JOB, dt.date.today())
        try:
            if df.isEmpty():
                return
            with steps.step("upsert_master"):
                job.store_master(store, initial_master, df)
            with steps.step("write_csv_snapshot"):
                write_csv_snapshot(store.master.read(), f"{store.snapshot_dir}/master")
        finally:
            if steps.rows:
                log_batch(steps)

    handlers = {"readings": (schemas.READINGS, on_readings),
                "waste": (schemas.WASTE, on_waste),
                "master_updates": (schemas.MASTER_UPDATES, on_updates)}
    queries = []
    for name, (schema, handler) in handlers.items():
        stream = stream_table(spark, landing[name], schema, max_files_per_trigger,
                              with_group=name != "master_updates")
        queries.append(for_each_batch(stream, handler, f"{checkpoint_root}/{name}", available_now))
    return queries
