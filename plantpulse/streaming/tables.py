"""Streams that keep the waste table and the run log current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators.runlog import last_runs, run_log_rows
from ..plans import ingest as job
from ..plans.tables import PartitionedTable
from ..sources.files import stream_table
from .common import for_each_batch


def start_waste_stream(spark: SparkSession, waste_landing: str, store: job.IngestStore,
                       checkpoint: str, available_now: bool = False,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Apply the month replacement to each micro-batch of landed waste batches,
    in landing order.  A replayed micro-batch replaces its own rows."""

    def on_batch(df: DataFrame, epoch_id: int) -> None:
        job.store_waste(store, df)

    stream = stream_table(spark, waste_landing, schemas.WASTE, max_files_per_trigger, with_group=True)
    return for_each_batch(stream, on_batch, checkpoint, available_now)


OUTCOMES_STORED = schemas.with_columns(schemas.STEP_OUTCOMES, "batch_group bigint")


def start_run_log_stream(spark: SparkSession, outcomes_landing: str, root: str, checkpoint: str,
                         available_now: bool = False,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain ``root/run_log`` from streaming step outcomes.

    Each micro-batch stores its outcomes under ``root/outcomes`` (one partition
    per run date and landed file, so a replay rewrites it), then rebuilds the
    log of the run dates it touches: per job, only the run that started last
    survives.
    """
    outcomes = PartitionedTable(spark, f"{root}/outcomes", OUTCOMES_STORED, ("run_date", "batch_group"))
    log = PartitionedTable(spark, f"{root}/run_log", schemas.RUN_LOG, ("day",))

    def on_batch(df: DataFrame, epoch_id: int) -> None:
        days = [r[0] for r in df.select("run_date").distinct().collect()]
        if not days:
            return
        outcomes.write_new(df)
        stored = outcomes.read(days).drop("batch_group")
        keep = last_runs(stored)
        rows = run_log_rows(stored.join(keep, ["run_date", "job", "run_id"], "left_semi"))
        log.rewrite(rows, log.stored_partitions(days))

    stream = stream_table(spark, outcomes_landing, schemas.STEP_OUTCOMES, max_files_per_trigger,
                          with_group=True)
    return for_each_batch(stream, on_batch, checkpoint, available_now)
