"""Streams equal their batch jobs, and a restart from the checkpoint neither
loses nor repeats a batch."""

import tempfile

import pytest
from pyspark.sql import functions as F

from plantpulse import schemas
from plantpulse.plans import catalog, ingest
from plantpulse.sources.files import read_table
from plantpulse.streaming.common import run_to_end
from plantpulse.streaming.ingest import start_ingest_streams
from plantpulse.streaming.reports import start_alarm_feed


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _land_in_files(spark, src_dir, name, folder):
    """Copy a landed table into a folder of files, one group of batches each,
    written in batch order, as an ingest landing folder receives them."""
    df = read_table(spark, src_dir, name)
    groups = [r[0] for r in df.select((F.col("batch_id") / 1000).cast("long").alias("g"))
              .distinct().orderBy("g").collect()]
    for g in groups:
        part = df.where((F.col("batch_id") / 1000).cast("long") == g)
        part.coalesce(1).write.mode("append").parquet(folder)
    return len(groups)


def test_ingest_stream_restart_equals_batch(spark, sf_small):
    root = tempfile.mkdtemp(prefix="plantpulse-stream-")
    landing = {n: f"{root}/landing/{n}" for n in ("readings", "waste", "master_updates")}
    for n, path in landing.items():
        _land_in_files(spark, sf_small, n, path)
    master = read_table(spark, sf_small, "tag_master")
    store = ingest.IngestStore(spark, f"{root}/store")
    run_to_end(start_ingest_streams(spark, landing, master, store, f"{root}/ck",
                                    available_now=True, max_files_per_trigger=1))
    first = _sorted(store.stored_readings())
    run_to_end(start_ingest_streams(spark, landing, master, store, f"{root}/ck",
                                    available_now=True, max_files_per_trigger=1))
    assert _sorted(store.stored_readings()) == first
    batch = ingest.run_ingest_cycle(spark, sf_small, f"{root}/batch")
    assert _sorted(batch.stored_readings()) == first
    assert _sorted(batch.stored_waste()) == _sorted(store.stored_waste())
    assert _sorted(batch.master.read()) == _sorted(store.master.read())
    cols = ["run_date", "source", "ts", "plant", "type", "tag", "value", "unit", "status", "u_id",
            "batch_id"]
    assert _sorted(batch.export.read().select(cols)) == _sorted(store.export.read().select(cols))


def test_ingest_job_rerun_changes_nothing(spark, sf_small):
    root = tempfile.mkdtemp(prefix="plantpulse-ingest-")
    store = ingest.run_ingest_cycle(spark, sf_small, root)
    first = (_sorted(store.stored_readings()), _sorted(store.stored_waste()))
    ingest.run_ingest_cycle(spark, sf_small, root)
    assert (_sorted(store.stored_readings()), _sorted(store.stored_waste())) == first


def test_alarm_feed_restart_adds_nothing(spark, sf_small):
    root = tempfile.mkdtemp(prefix="plantpulse-alarms-")
    master = read_table(spark, sf_small, "tag_master")
    src = f"{sf_small}/readings.parquet"
    for _ in range(2):
        run_to_end([start_alarm_feed(spark, src, master, f"{root}/out", f"{root}/ck",
                                     available_now=True)])
    assert _sorted(spark.read.parquet(f"{root}/out")) == _sorted(
        catalog.stream_alarm_feed(spark, sf_small))


@pytest.mark.parametrize("state", ["status", "alarm"])
def test_live_report_in_many_micro_batches_equals_batch_report(spark, sf_small, state):
    """Micro-batches hold batches in landing order, so later ones carry both
    in-order readings (added incrementally) and late ones (recomputed)."""
    from plantpulse.streaming.reports import report_table, start_health_stream
    root = tempfile.mkdtemp(prefix="plantpulse-health-")
    files = _land_in_files(spark, sf_small, "readings", f"{root}/landing")
    assert files > 2
    master = read_table(spark, sf_small, "tag_master")
    for _ in range(2):
        run_to_end([start_health_stream(spark, f"{root}/landing", master, f"{root}/out",
                                        f"{root}/ck", available_now=True, max_files_per_trigger=1,
                                        state=state)])
    got = report_table(spark, f"{root}/out", state).read()
    batch = catalog.tag_health_daily if state == "status" else catalog.tag_alarm_daily
    assert _sorted(got) == _sorted(batch(spark, sf_small))


def test_waste_and_run_log_streams_in_many_micro_batches(spark, sf_small):
    from plantpulse.streaming.tables import start_run_log_stream, start_waste_stream
    root = tempfile.mkdtemp(prefix="plantpulse-tables-")
    _land_in_files(spark, sf_small, "waste", f"{root}/landing/waste")
    outcomes = read_table(spark, sf_small, "step_outcomes")
    for day in sorted(r[0] for r in outcomes.select("run_date").distinct().collect())[:12]:
        outcomes.where(F.col("run_date") == day).coalesce(1).write.mode("append").parquet(
            f"{root}/landing/outcomes")
    outcomes.where(F.col("run_date") >= sorted(
        r[0] for r in outcomes.select("run_date").distinct().collect())[12]).coalesce(1) \
        .write.mode("append").parquet(f"{root}/landing/outcomes")
    store = ingest.IngestStore(spark, f"{root}/store")
    run_to_end([start_waste_stream(spark, f"{root}/landing/waste", store, f"{root}/ck/w",
                                   available_now=True, max_files_per_trigger=1),
                start_run_log_stream(spark, f"{root}/landing/outcomes", f"{root}/log",
                                     f"{root}/ck/l", available_now=True, max_files_per_trigger=1)])
    assert _sorted(store.stored_waste()) == _sorted(catalog.replace_waste_month(spark, sf_small))
    log = spark.read.parquet(f"{root}/log/run_log").select(*schemas.RUN_LOG.fieldNames())
    assert _sorted(log) == _sorted(catalog.replace_run_log(spark, sf_small))


def test_live_report_replayed_epoch_changes_nothing(spark, sf_small):
    from plantpulse.streaming.reports import live_report_handler, report_table
    root = tempfile.mkdtemp(prefix="plantpulse-replay-")
    readings = read_table(spark, sf_small, "readings")
    cut = readings.agg(F.expr("percentile(batch_id, 0.5)")).first()[0]
    first, second = readings.where(F.col("batch_id") <= cut), readings.where(F.col("batch_id") > cut)
    handle = live_report_handler(spark, read_table(spark, sf_small, "tag_master"), root)
    handle(first, 0)
    handle(second, 1)
    once = _sorted(report_table(spark, root).read())
    handle(second, 1)
    assert _sorted(report_table(spark, root).read()) == once
    assert once == _sorted(catalog.tag_health_daily(spark, sf_small))
