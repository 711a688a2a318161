"""What keeps jobs within their limits on tables of very many readings."""

import datetime as dt
import re

from pyspark.sql import functions as F

from plantpulse import schemas
from plantpulse.functions.text import norm
from plantpulse.operators import durations, enrich, episodes, grid, quality
from plantpulse.plans import ingest, tables
from plantpulse.session import configure
from plantpulse.sources import csv
from plantpulse.streaming import common, reports


def readings(spark):
    start = dt.datetime(2024, 5, 1)
    rows = [(start + dt.timedelta(minutes=i % 40), "North", "Emission", ["SO2", "so2 "][i % 2], float(i), "Good", 1, start) for i in range(45)]
    return spark.createDataFrame(rows, schemas.READINGS)


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def shuffle_keys(df, capsys):
    """Keys by which rows are shuffled beyond the few texts of the sensors."""
    return re.findall(r"Exchange hashpartitioning\((.*?)\)", plan(df, capsys))


def test_grid_shows_readings_at_their_marks_after_the_last_shuffle(spark, capsys):
    assert "Exchange hash" not in plan(grid.on_grid(readings(spark)), capsys).split("Generate")[0]


def test_latest_copies_are_shuffled_without_texts(spark, capsys):
    keys = shuffle_keys(quality.dedup_readings(readings(spark)), capsys)
    assert keys and not any("plant" in k for k in keys)


def test_resent_readings_are_shuffled_without_texts(spark, capsys):
    keys = shuffle_keys(quality.resent_reading_conflicts(readings(spark)), capsys)
    assert keys and not any("plant" in k for k in keys)


def test_duplicates_are_shuffled_without_texts(spark, capsys):
    keys = shuffle_keys(quality.exact_duplicates(readings(spark), ("plant", "type", "tag", "status")), capsys)
    assert keys and not any("plant" in k for k in keys)


def test_merged_files_are_small_enough_for_one_task():
    assert tables.FILE_BYTES <= 64 << 20


def test_snapshot_of_one_task_has_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    csv.write_csv_snapshot(readings(spark).coalesce(1), f"{tmp_path}/s")
    found = csv.read_csv_snapshot(spark, f"{tmp_path}/s", schemas.READINGS)
    assert len(found.inputFiles()) == 5
    assert sorted(found.collect()) == sorted(readings(spark).collect())


def test_snapshots_are_compressed(spark, tmp_path):
    csv.write_csv_snapshot(readings(spark), f"{tmp_path}/s")
    assert all(f.endswith(".csv.gz") for f in csv.read_csv_snapshot(spark, f"{tmp_path}/s", schemas.READINGS).inputFiles())


def test_stored_readings_are_read_again_only_for_late_ones(spark, tmp_path, monkeypatch):
    master = spark.createDataFrame([("Emission", "SO2", "Stack", 20.0, "mg", "")], schemas.TAG_MASTER)
    monkeypatch.setattr(reports.durations, "reading_gaps", None)
    read = tables.PartitionedTable.read
    monkeypatch.setattr(tables.PartitionedTable, "read",
                        lambda table, *days: None if table.path.endswith("/readings") else read(table, *days))
    reports.live_report_handler(spark, master, str(tmp_path))(readings(spark), 0)
    assert reports.report_table(spark, str(tmp_path)).read().agg({"minutes": "sum"}).first()[0] == 39


def test_episodes_shuffle_each_reading_once_without_texts(spark, capsys):
    keys = shuffle_keys(episodes.status_episodes(readings(spark)), capsys)
    assert len([k for k in keys if "_b#" in k]) == 1 and all(k.startswith("_series#") for k in keys)


def test_episodes_go_on_over_time_buckets(spark):
    # Made-up statuses at one reading a minute, in buckets of four minutes.
    states = "ggggggbgggbbbbbbbbbbbgbgbggg"
    start = dt.datetime(2024, 5, 1)
    rows = [(start + dt.timedelta(minutes=i), "North", "Emission", "SO2", 1.0, {"g": "Good", "b": None}[s], 1, start) for i, s in enumerate(states)]
    found = episodes.status_episodes(spark.createDataFrame(rows, schemas.READINGS), 240).orderBy("start_ts").collect()
    runs = [(m.start(), m.end(), m.group()[0]) for m in re.finditer("g+|b+", states)]
    at = lambda i: start + dt.timedelta(minutes=i)
    assert [(r.status, r.start_ts, r.last_ts, r.next_ts, r.readings) for r in found] == [
        ({"g": "Good", "b": None}[s], at(a), at(b - 1), at(b) if b < len(states) else None, b - a) for a, b, s in runs]


def test_hourly_stream_aggregates_readings_without_sorting_them(spark, tmp_path, capsys):
    for part in range(2):
        readings(spark).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landed")
    stream = reports.start_hourly_stream(spark, f"{tmp_path}/landed", str(tmp_path), f"{tmp_path}/c", available_now=True, max_files_per_trigger=1)
    common.run_to_end([stream])
    capsys.readouterr()
    stream.explain()
    told = capsys.readouterr().out
    assert "StateStoreSave" in told and "SortAggregate" not in told
    (found,) = reports.hourly_view(spark, str(tmp_path)).collect()
    values = [float(i) for i in range(45)]
    assert (found.tag, found.readings, found.mean_value, found.max_value) == ("SO2", 90, sum(values) / 45, 44.0)


def test_one_task_stores_readings_of_many_files_and_days_without_sorting_them(spark, tmp_path):
    configure(spark)
    files, days = 18, 11
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= files * days
    store = ingest.IngestStore(spark, str(tmp_path))
    ingest.store_readings(store, readings(spark))
    assert all(f.endswith(".zstd.parquet") for f in store.stored_readings().inputFiles())
    assert store.stored_readings().count() == 45


def test_micro_batches_of_landed_files_are_not_kept_in_memory(spark, tmp_path):
    readings(spark).write.parquet(f"{tmp_path}/landed")
    stream, kept = spark.readStream.schema(schemas.READINGS).parquet(f"{tmp_path}/landed"), []
    common.run_to_end([common.for_each_batch(stream, lambda df, _: kept.append(df.storageLevel.useMemory), f"{tmp_path}/c", True)])
    assert kept == [False]


def monitored(spark):
    """Made-up readings of three plants that share a tag, some at the same time."""
    start = dt.datetime(2024, 5, 1, 22)
    rows = [(start + dt.timedelta(minutes=7 * (i // 3)), ["North", "south", "South ", None][i * i % 4], "Emission", ["SO2", "so2 "][i % 2],
             float(i % 5), ["Good", "bad", "Bad", None][i // 2 % 4], 1, start) for i in range(90)]
    master = spark.createDataFrame([("Emission", "SO2", "Stack", 2.0, "mg", "")], schemas.TAG_MASTER)
    return enrich.monitored_readings(spark.createDataFrame(rows, schemas.READINGS), master)


def test_reports_shuffle_each_reading_once_without_texts(spark, capsys):
    keys = [k for k in shuffle_keys(durations.time_in_state(monitored(spark)), capsys) if "_b#" in k]
    assert len(keys) == 1 and keys[0].startswith("day#")


def test_both_reports_add_up_the_gaps_of_single_readings(spark):
    rows = monitored(spark)
    for state, report in zip(("status", "alarm"), durations.health_and_alarm(rows)):
        gaps = (durations.reading_gaps(rows, state).groupBy("day", norm("plant"), norm("tag"), norm(state))
                .agg(F.min("plant"), F.min("tag"), F.min(state), F.floor(F.sum("second_diff") / 60)))
        want = [(r[0], *r[4:]) for r in gaps.collect()]
        assert sorted(map(tuple, report.collect()), key=repr) == sorted(want, key=repr)


def test_first_gap_counts_from_the_reading_before(spark):
    rows = readings(spark).where(F.minute("ts") == 20).limit(1)
    master = spark.createDataFrame([("Emission", "SO2", "Stack", 20.0, "mg", "")], schemas.TAG_MASTER)
    start = dt.datetime(2024, 5, 1)
    before = spark.createDataFrame([(start.date(), "so2", start)], "day date, _kg string, tail_ts timestamp_ntz")
    found = durations.seconds_in_state(enrich.monitored_readings(rows, master), before=before)
    assert [r.seconds for r in found.collect()] == [1200]
