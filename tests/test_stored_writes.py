"""Streams keep every row however landed files are split and grouped, and whatever checkpoint they start from."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from plantpulse import schemas
from plantpulse.operators.episodes import status_episodes
from plantpulse.plans import catalog, ingest
from plantpulse.plans.runlog import run_log_table
from plantpulse.sources.files import read_table
from plantpulse.streaming.common import run_to_end
from plantpulse.streaming.ingest import start_ingest_streams
from plantpulse.streaming.reports import report_table, start_health_stream


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def landing(spark, sf_small):
    """Tables as folders named like files, every batch split over the files."""
    root = tempfile.mkdtemp(prefix="plantpulse-split-")
    for name in ("readings", "waste", "master_updates"):
        for part in range(3):
            (read_table(spark, sf_small, name).where(F.pmod(F.xxhash64("*"), F.lit(3)) == part)
             .coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet"))
    return root


def test_split_batches_and_a_new_checkpoint(spark, sf_small, landing):
    root = tempfile.mkdtemp(prefix="plantpulse-stream-")
    store = ingest.IngestStore(spark, f"{root}/store")
    paths = {n: f"{landing}/{n}.parquet" for n in ("readings", "waste", "master_updates")}
    master = read_table(spark, sf_small, "tag_master")
    batch = ingest.run_ingest_cycle(spark, sf_small, f"{root}/batch")
    want = rows(batch.stored_readings())
    for checkpoint, files in (("a", 1), ("b", 2)):
        run_to_end(start_ingest_streams(spark, paths, master, store, f"{root}/{checkpoint}",
                                        available_now=True, max_files_per_trigger=files))
        assert rows(store.stored_readings()) == want
        assert rows(store.stored_waste()) == rows(batch.stored_waste())
    logged = [run_log_table(spark, p).read().count() for p in (store.run_log_path, batch.run_log_path)]
    assert logged[0] == logged[1] > 0
    assert rows(store.quarantine.read()) == rows(batch.quarantine.read())
    assert rows(store.master.read()) == rows(batch.master.read())


def test_contradicting_master_changes_are_kept_once(spark):
    at = dt.datetime(2025, 11, 1)
    changes = spark.createDataFrame([(1, at, "Emission", tag, "Stack", limit, "mg", None)
                                     for tag, limit in (("A", 1.0), ("a", 2.0), ("B", 3.0))], schemas.MASTER_UPDATES)
    store = ingest.IngestStore(spark, tempfile.mkdtemp(prefix="plantpulse-master-"))
    for _ in range(2):
        ingest.store_master(store, spark.createDataFrame([], schemas.TAG_MASTER), changes)
        assert sorted(r.tag for r in store.quarantine.read().collect()) == ["A", "a"]
        assert [r.tag for r in store.master.read().collect()] == ["B"]


def test_live_report_from_a_new_checkpoint(spark, sf_small, landing):
    root = tempfile.mkdtemp(prefix="plantpulse-health-")
    master = read_table(spark, sf_small, "tag_master")
    for checkpoint, files in (("a", 2), ("b", 1)):
        run_to_end([start_health_stream(spark, f"{landing}/readings.parquet", master, f"{root}/out",
                                        f"{root}/{checkpoint}", available_now=True,
                                        max_files_per_trigger=files)])
    assert rows(report_table(spark, f"{root}/out").read()) == rows(catalog.tag_health_daily(spark, sf_small))


def test_appending_parts_of_a_batch_keeps_both(spark, sf_small):
    store = ingest.IngestStore(spark, tempfile.mkdtemp(prefix="plantpulse-append-"))
    part = read_table(spark, sf_small, "readings").limit(20)
    ingest.append_batch(store, part, "readings")
    ingest.append_batch(store, part, "readings")
    assert store.stored_readings().count() == 40


def test_month_over_month_compares_calendar_months(spark):
    land = dt.datetime(2025, 12, 1)
    figures = [(dt.datetime(2025, 10, 31), 5.0, 1), (dt.datetime(2025, 10, 31, 23, 59, 59), 7.0, 2),
               (dt.datetime(2025, 11, 30), 10.0, 3)]
    waste = spark.createDataFrame([(ts, "P", "waste", "W", v, "t", "Good", n, land + dt.timedelta(n))
                                   for ts, v, n in figures], schemas.WASTE)
    path = tempfile.mkdtemp(prefix="plantpulse-months-")
    waste.write.parquet(f"{path}/waste.parquet")
    got = catalog.waste_month_over_month(spark, path).orderBy("ts").collect()
    assert [(r.total_tonnes, r.previous_tonnes, r.change_tonnes) for r in got] == [(7.0, None, None), (10.0, 7.0, 3.0)]


def test_repeated_rows_stay_in_their_episode(spark):
    start = dt.datetime(2025, 11, 1)
    data = [(start + dt.timedelta(minutes=i), "P", "Emission", "T", 1.0, "Good" if i // 5 % 2 else "Bad", 1, start)
            for i in range(40) for _ in range(3)]
    got = status_episodes(spark.createDataFrame(data, schemas.READINGS))
    assert {r.readings for r in got.collect()} == {15}
