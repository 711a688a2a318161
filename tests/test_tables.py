"""Stored tables: month replacement, day deletes, upserts, run-log slices,
replays and CSV round trips, each written to a fresh folder and read back."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from plantpulse import schemas
from plantpulse.operators.master import upsert_master
from plantpulse.plans import daily, ingest, maintenance, runlog
from plantpulse.sources.csv import read_csv_snapshot, write_csv_snapshot

from .rows import ts


def fresh() -> str:
    return tempfile.mkdtemp(prefix="plantpulse-test-")


def waste_rows(spark, rows):
    """(ts, plant, type, batch_id, landed_at) waste rows."""
    return spark.createDataFrame(
        [(ts(t), p, ty, "WST-ASH", 1.0, "t", "Good", b, ts(landed)) for t, p, ty, b, landed in rows],
        schemas.WASTE)


STORED = [("2023-12-31 00:00:00", "P0", "waste", 1, "2024-01-02 10:00:00"),
          ("2023-12-31 00:00:00", "P1", "waste", 1, "2024-01-02 10:00:00"),
          ("2023-11-30 00:00:00", "P0", "waste", 1, "2024-01-02 10:00:00")]


def stored_keys(store):
    return sorted((str(r.ts), r.plant, r.batch_id) for r in store.stored_waste().collect())


def test_month_replacement_deletes_all_plants(spark):
    store = ingest.IngestStore(spark, fresh())
    ingest.store_waste(store, waste_rows(spark, STORED))
    ingest.store_waste(store, waste_rows(spark, [("2023-12-31 00:00:00", "P0", "waste", 2,
                                                  "2024-01-20 10:00:00")]))
    assert stored_keys(store) == [("2023-11-30 00:00:00", "P0", 1), ("2023-12-31 00:00:00", "P0", 2)]


def test_month_replacement_guard_is_exact(spark):
    store = ingest.IngestStore(spark, fresh())
    ingest.store_waste(store, waste_rows(spark, STORED))
    ingest.store_waste(store, waste_rows(spark, [("2023-12-31 00:00:00", "P0", "Waste", 2,
                                                  "2024-01-20 10:00:00")]))
    assert len(stored_keys(store)) == 4


def test_month_replacement_in_one_group_equals_one_by_one(spark):
    batches = STORED + [("2023-12-31 00:00:00", "P0", "waste", 2, "2024-01-20 10:00:00"),
                        ("2023-12-31 00:00:00", "P2", "WASTE", 3, "2024-01-21 10:00:00"),
                        ("2024-01-31 00:00:00", "P0", "waste", 4, "2024-02-03 10:00:00"),
                        ("2023-12-31 00:00:00", "P0", "waste", 5, "2024-01-25 10:00:00")]
    one_by_one = ingest.IngestStore(spark, fresh())
    for b in sorted({r[3] for r in batches}):
        ingest.store_waste(one_by_one, waste_rows(spark, [r for r in batches if r[3] == b]))
    grouped = ingest.IngestStore(spark, fresh())
    ingest.store_waste(grouped, waste_rows(spark, batches))
    assert stored_keys(one_by_one) == stored_keys(grouped)


def test_replayed_waste_group_is_not_repeated(spark):
    store = ingest.IngestStore(spark, fresh())
    batch = waste_rows(spark, STORED)
    ingest.store_waste(store, batch)
    ingest.store_waste(store, batch)
    assert len(stored_keys(store)) == 3


def test_delete_emission_day_keeps_other_rows_and_empties_partitions(spark):
    rows = [("2025-11-01 01:00:00", "P0", "T", 1.0, "Good", "Emission"),
            ("2025-11-01 02:00:00", "P0", "T", 1.0, "Good", "EMISSION "),
            ("2025-11-01 03:00:00", "P0", "T", 1.0, "Good", "Energy"),
            ("2025-11-01 04:00:00", "P0", "T", 1.0, "Good", None),
            ("2025-11-02 01:00:00", "P0", "T", 1.0, "Good", "Emission"),
            (None, "P0", "T", 1.0, "Good", "Emission")]
    from .rows import readings
    table = maintenance.landed_readings_table(spark, f"{fresh()}/readings")
    table.write_new(readings(spark, rows).withColumn("day", F.to_date("ts")))
    maintenance.delete_emission_day(table, dt.date(2025, 11, 1))
    maintenance.delete_emission_day(table, dt.date(2025, 11, 1))
    left = sorted((str(r.ts), r.type) for r in table.read().collect())
    assert left == [("2025-11-01 03:00:00", "Energy"), ("2025-11-01 04:00:00", None),
                    ("2025-11-02 01:00:00", "Emission"), ("None", "Emission")]
    only_emission = maintenance.landed_readings_table(spark, f"{fresh()}/readings")
    only_emission.write_new(readings(spark, rows[:2]).withColumn("day", F.to_date("ts")))
    maintenance.delete_emission_day(only_emission, dt.date(2025, 11, 1))
    assert only_emission.read().count() == 0


def test_master_upsert(spark):
    master = spark.createDataFrame([("Emission", "A", "Stack", 1.0, None, None),
                                    ("Emission", "B", "Stack", 2.0, None, None),
                                    ("Emission", "A", "Stack", 1.0, None, None)], schemas.TAG_MASTER)
    updates = spark.createDataFrame(
        [(1, ts("2025-01-01 00:00:00"), "Emission", "b", "Stack", 3.0, None, None),
         (1, ts("2025-01-01 00:00:00"), "Emission", "C", "Water", float("nan"), None, None),
         (2, ts("2025-01-02 00:00:00"), "Emission", "A", "Stack", 9.0, None, None),
         (2, ts("2025-01-02 00:00:00"), "Emission", "A", "Stack", 8.0, None, None)],
        schemas.MASTER_UPDATES)
    once = upsert_master(master, updates)
    got = sorted((r.tag, r.alert_limit) for r in once.collect())
    assert got == [("A", 1.0), ("A", 1.0), ("C", None), ("b", 3.0)]
    assert sorted(map(tuple, upsert_master(once, updates).collect()), key=repr) == \
        sorted(map(tuple, once.collect()), key=repr)


def test_report_upsert_keeps_unmatched_rows_and_is_repeatable(spark):
    store = daily.ReportStore(spark, fresh())
    day = dt.date(2025, 11, 1)
    old = spark.createDataFrame([(day, "P0", "A", "Good", 5), (day, "P0", "B", "Good", 7)],
                                schemas.TAG_HEALTH)
    new = spark.createDataFrame([(day, "p0 ", "b", "good", 9), (day, "P0", "C", "Bad", 1)],
                                schemas.TAG_HEALTH)
    store.health.write_new(old)
    daily.upsert_by_day(store.health, new, "status")
    daily.upsert_by_day(store.health, new, "status")
    got = sorted((r.tag, r.minutes) for r in store.health.read().collect())
    assert got == [("A", 5), ("C", 1), ("b", 9)]


def _outcomes(spark, rows):
    return spark.createDataFrame(
        [(rid, job, dt.date(2025, 11, 1), None, ts(at), None, step, None, None, err, None)
         for rid, job, at, step, err in rows], schemas.STEP_OUTCOMES)


def test_run_log_keeps_only_the_last_run_of_each_job(spark):
    root = fresh()
    path = f"{root}/run_log"
    runlog.store_run_log(spark, path, f"{root}/csv", _outcomes(spark, [
        (1, "ingest", "2025-11-01 00:10:00", "append", None),
        (2, "daily_report", "2025-11-01 06:30:00", "compute", None)]))
    runlog.store_run_log(spark, path, f"{root}/csv", _outcomes(spark, [
        (3, "ingest", "2025-11-01 00:20:00", "append", "ValueError()")]))
    got = sorted((r.pipeline, r.status) for r in runlog.run_log_table(spark, path).read().collect())
    assert got == [("daily_report", "passed"), ("ingest", "Failed")]
    csv = read_csv_snapshot(spark, f"{root}/csv", schemas.RUN_LOG)
    assert sorted(r.pipeline for r in csv.collect()) == ["daily_report", "ingest"]


def test_failing_report_stores_a_failed_step_and_raises(spark):
    store = daily.ReportStore(spark, fresh())
    bad_master = spark.createDataFrame([], "type string")
    from .rows import GOLDEN_READINGS, readings
    try:
        daily.run_daily_report(spark, readings(spark, GOLDEN_READINGS), bad_master, store,
                               dt.date(2024, 1, 16))
        raised = False
    except Exception:
        raised = True
    assert raised
    log = runlog.run_log_table(spark, store.run_log_path).read().collect()
    assert [r.status for r in log] == ["Failed"]
    assert log[0].method_name


def test_csv_snapshot_round_trip(spark):
    # Made-up master rows with awkward free text.
    rows = [("Emission", "T1", "Stack", 0.1 + 0.2, "mg", 'says "hi", then\nnew line'),
            ("Emission", "T2 ", "Waste ", float("nan"), None, None),
            ("Emission", "T3", None, 1e-300, "", "x" * 5000)]
    df = spark.createDataFrame(rows, schemas.TAG_MASTER)
    path = f"{fresh()}/master"
    write_csv_snapshot(df, path)
    write_csv_snapshot(df, path)
    back = sorted(map(tuple, read_csv_snapshot(spark, path, schemas.TAG_MASTER).collect()), key=repr)
    want = [("Emission", "T1", "Stack", 0.1 + 0.2, "mg", 'says "hi", then\nnew line'),
            ("Emission", "T2 ", "Waste ", None, None, None),
            ("Emission", "T3", None, 1e-300, "", "x" * 5000)]
    for b, w in zip(back, sorted(want, key=repr)):
        assert b[:4] == w[:4] and b[5] == w[5] and b[4] in (w[4], None)


def test_routed_append_skips_empty_batches(spark):
    from plantpulse.plans.tables import path_exists

    from .rows import GOLDEN_READINGS, readings
    store = ingest.IngestStore(spark, fresh())
    ingest.append_batch(store, spark.createDataFrame([], schemas.READINGS), "emission")
    ingest.append_batch(store, spark.createDataFrame([], schemas.WASTE), "waste")
    assert not path_exists(spark, store.readings.path)
    assert not path_exists(spark, store.waste.path)
    batch = readings(spark, GOLDEN_READINGS)
    ingest.append_batch(store, batch, "emission")
    ingest.append_batch(store, waste_rows(spark, STORED), "waste")
    assert store.stored_readings().count() == len(GOLDEN_READINGS)
    assert store.stored_waste().count() == len(STORED)
