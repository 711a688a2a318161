"""The run log: step outcomes of job runs mapped to log rows, the latest run
of each job per day, and failure summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import method_from_error_loc

LOG_TYPE = "Process Log"
PASSED, FAILED, NOT_APPLICABLE = "passed", "Failed", "NA"


def run_log_rows(outcomes: DataFrame) -> DataFrame:
    """One log row per step outcome.  A NULL error is a success (``passed``,
    ``NA`` in both error fields, method name = step); anything else, an empty
    error included, is ``Failed`` with the method taken from the innermost
    stack frame of ``error_loc``."""
    ok = F.col("error").isNull()
    na = F.lit(NOT_APPLICABLE)
    return outcomes.select(
        F.col("run_date").alias("day"), F.lit(LOG_TYPE).alias("log_type"),
        F.col("job").alias("pipeline"), "plant",
        F.when(ok, F.col("step")).otherwise(method_from_error_loc("error_loc")).alias("method_name"),
        "sub_sections", "file",
        F.when(ok, na).otherwise(F.col("error")).alias("error"),
        F.when(ok, na).otherwise(F.col("error_loc")).alias("error_loc"),
        F.when(ok, F.lit(PASSED)).otherwise(F.lit(FAILED)).alias("status"),
        "processing_date")


def last_runs(outcomes: DataFrame) -> DataFrame:
    """Per run date and job, the run that started last (greatest earliest
    ``processing_date``, then greatest ``run_id``): one row per surviving run."""
    runs = (outcomes.groupBy("run_date", "job", "run_id")
            .agg(F.min("processing_date").alias("_start")))
    return (runs.groupBy("run_date", "job")
            .agg(F.max(F.struct("_start", "run_id")).alias("_last"))
            .select("run_date", "job", F.col("_last.run_id").alias("run_id")))


def replace_run_log(outcomes: DataFrame) -> DataFrame:
    """The run log after every run replaced its job's earlier log rows of the
    day: only the last run's rows survive per run date and job."""
    keep = last_runs(outcomes)
    return run_log_rows(outcomes.join(keep, ["run_date", "job", "run_id"], "left_semi"))


def run_failures_daily(outcomes: DataFrame) -> DataFrame:
    """Per run date, job and step: runs, steps, failed steps and failed runs."""
    failed = F.col("error").isNotNull()
    return (outcomes.groupBy("run_date", "job", "step")
            .agg(F.count_distinct("run_id").alias("runs"), F.count(F.lit(1)).alias("steps"),
                 F.count_if(failed).alias("failures"),
                 F.count_distinct(F.when(failed, F.col("run_id"))).alias("failed_runs")))


def failure_streaks(outcomes: DataFrame) -> DataFrame:
    """Runs of consecutive job runs in which the same step failed, per job,
    step and plant (text compared exactly, NULL plant a group of its own).

    Runs of a job are ordered by their earliest ``processing_date``, then
    ``run_id``.  A step's history holds one row per run, so the ordered window
    per (job, step, plant) grows with time, not with the readings.
    """
    starts = outcomes.groupBy("run_id").agg(F.min("processing_date").alias("_start"))
    failed = F.col("error").isNotNull()
    per_run = (outcomes.groupBy("job", "step", "plant", "run_id")
               .agg(F.max(failed).alias("_failed"),
                    F.min(F.when(failed, F.col("processing_date"))).alias("_ff"),
                    F.max(F.when(failed, F.col("processing_date"))).alias("_fl"))
               .join(starts, "run_id"))
    w = (Window.partitionBy(F.struct("job", "step", "plant"))
         .orderBy("_start", "run_id").rowsBetween(Window.unboundedPreceding, 0))
    streaks = per_run.withColumn("_streak", F.sum(F.when(~F.col("_failed"), 1).otherwise(0)).over(w))
    order = F.struct("_start", "run_id")
    return (streaks.where("_failed")
            .groupBy("job", "step", "plant", "_streak")
            .agg(F.min_by("run_id", order).alias("first_run_id"),
                 F.max_by("run_id", order).alias("last_run_id"),
                 F.count(F.lit(1)).alias("runs"),
                 F.min_by("_ff", order).alias("started_at"),
                 F.max_by("_fl", order).alias("ended_at"))
            .drop("_streak"))
