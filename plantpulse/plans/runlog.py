"""Recording a job's own step outcomes and storing them in the run log."""

from __future__ import annotations

import datetime as dt
import threading
import traceback
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.runlog import run_log_rows
from ..sources.csv import write_csv_snapshot
from .tables import PartitionedTable


class StepLog:
    """Collects one outcome per step of a job run (a handful of rows)."""

    def __init__(self, job: str, run_date: dt.date, run_id: int | None = None,
                 batch_id: int | None = None):
        self.job, self.run_date, self.batch_id = job, run_date, batch_id
        self.run_id = run_id if run_id is not None else int(dt.datetime.now().timestamp() * 1e6)
        self.rows: list[tuple] = []

    def record(self, step: str, plant: str | None = None, error: BaseException | None = None):
        err = err_loc = None
        if error is not None:
            err = repr(error)
            err_loc = repr(traceback.extract_tb(error.__traceback__))
        self.rows.append((self.run_id, self.job, self.run_date, self.batch_id,
                          dt.datetime.now(), plant, step, None, None, err, err_loc))

    @contextmanager
    def step(self, name: str, plant: str | None = None):
        """Record the step as passed, or as failed and re-raise its error."""
        try:
            yield
        except BaseException as exc:
            self.record(name, plant, exc)
            raise
        self.record(name, plant)

    def frame(self, spark: SparkSession, run_dates: list[dt.date] | None = None) -> DataFrame:
        """The outcomes as rows; a run over several dates has them under each."""
        rows = [(*r[:2], d, *r[3:]) for d in run_dates or [self.run_date] for r in self.rows]
        return spark.createDataFrame(rows, schemas.STEP_OUTCOMES)


# Streams of one application run their micro-batch handlers on separate
# threads of the driver; they share the run log, which takes one writer.
_RUN_LOG_WRITER = threading.Lock()


def run_log_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, schemas.RUN_LOG, ("day",))


def store_run_log(spark: SparkSession, log_path: str, csv_dir: str | None,
                  outcomes: DataFrame) -> None:
    """Replace each (day, job) slice of the run log with the rows of the
    outcomes' latest run for it, in one partition rewrite per call; other jobs
    and days are kept.  ``csv_dir`` receives a headed CSV of each touched day."""
    with _RUN_LOG_WRITER:
        _store_run_log(spark, log_path, csv_dir, outcomes)


def _store_run_log(spark: SparkSession, log_path: str, csv_dir: str | None,
                   outcomes: DataFrame) -> None:
    from ..operators.runlog import last_runs

    table = run_log_table(spark, log_path)
    keep = last_runs(outcomes)
    new_rows = run_log_rows(outcomes.join(keep, ["run_date", "job", "run_id"], "left_semi"))
    slices = new_rows.select("day", "pipeline").distinct()
    days = sorted({r[0] for r in slices.select("day").distinct().collect()})
    kept = table.read(days).join(slices, ["day", "pipeline"], "left_anti")
    table.rewrite(kept.unionByName(new_rows), table.stored_partitions(days))
    if csv_dir:
        write_csv_snapshot(table.read(days), csv_dir,
                           partition_by=("day",))
