"""Hourly minutes, the time grid, flow totals, missed cycles, configured waste factors,
changes after publication, monthly plant reports, quarantined master changes and snapshots.  All rows are invented."""

import datetime as dt

from plantpulse import schemas
from plantpulse.operators import durations, enrich, flow, grid, quality
from plantpulse.plans import catalog, daily
from plantpulse.plans.ingest import IngestStore, store_master
from plantpulse.plans.tables import PartitionedTable
from plantpulse.session import new_run_dir

from .rows import master, readings, ts


def test_gaps_are_split_at_whole_hours(spark):
    r = readings(spark, [("2024-01-15 08:50:00", "P0", "SO2", 1.0, "Good"),
                         ("2024-01-15 10:05:00", "p0 ", "SO2", 1.0, "good"),
                         ("2024-01-15 11:00:00", "P0", "SO2", 1.0, "Bad"),
                         ("2024-01-16 07:00:00", "P0", "SO2", 1.0, None),
                         (None, "P0", "SO2", 1.0, "Good")])
    found = durations.hourly_time_in_state(enrich.monitored_readings(r, master(spark, [("SO2", "Stack", 5.0)])))
    assert {(x.hour_start.day, x.hour_start.hour, x.status, x.seconds, x.minutes) for x in found.collect()} == {
        (15, 8, "Good", 600, 10), (15, 9, "good", 3600, 60), (15, 10, "good", 300, 5),
        (15, 10, "Bad", 3300, 55), (15, 11, "Bad", 0, 0), (16, 7, None, None, None)}


def test_grid_shows_the_last_reading_of_the_hour(spark):
    r = readings(spark, [("2024-01-15 00:00:00.000001", "P0", "SO2", 1.0, "Good"),
                         ("2024-01-15 00:20:00", "p0", "SO2", float("nan"), None),
                         ("2024-01-15 00:20:00", "P0", "so2 ", 2.0, "Bad")])
    found = grid.on_grid(r).orderBy("mark").collect()
    assert [(x.mark.hour * 60 + x.mark.minute, x.value) for x in found] == [
        (10, 1.0), *((m, 2.0) for m in range(20, 80, 10))]
    assert {(x.plant, x.tag) for x in found} == {("P0", "SO2")}
    assert grid.on_grid(r.limit(0)).count() == 0


def test_flow_counts_good_readings_over_their_gap(spark):
    m = spark.createDataFrame([("Energy", "STEAM", "Boiler", None, "t/h", None)] * 2
                              + [("Energy", "HEAT", "Boiler", None, "C", None)], schemas.TAG_MASTER)
    r = readings(spark, [("2024-01-15 00:00:00", "P0", "STEAM", 5.0, "Good"),
                         ("2024-01-15 00:30:00", "P0", "STEAM", 10.0, "Good"),
                         ("2024-01-15 00:30:00", "P0", "STEAM", 10.0, "Good"),
                         ("2024-01-15 01:00:00", "P0", "STEAM", 99.0, "Bad"),
                         ("2024-01-15 02:00:00", "P0", "STEAM", 4.0, "Good"),
                         ("2024-01-15 02:00:00", "P0", "HEAT", 4.0, "Good")], type_="Energy")
    (row,) = flow.daily_flow_totals(r, m).collect()
    assert (row.tag, row.unit, row.quantity, row.measured_seconds) == ("STEAM", "t/h", 9.0, 5400)


def test_missed_cycles_lie_between_logged_runs(spark):
    run = lambda batch, job="ingest": (1, job, dt.date(2024, 1, 15), batch, None, None, "s", None, None, None, None)
    outcomes = spark.createDataFrame([run(10), run(10), run(11), run(14), run(13, "daily_report"), run(None)], schemas.STEP_OUTCOMES)
    r = readings(spark, [("2024-01-15 00:00:00", "P0", "SO2", 1.0, "Good")] * 2, batch_id=12)
    r = r.unionByName(readings(spark, [("2024-01-15 00:00:00", "P0", "SO2", 1.0, "Good")], batch_id=20))
    (row,) = quality.missed_ingest_cycles(outcomes, r, spark.createDataFrame([], schemas.WASTE)).collect()
    assert tuple(row) == (12, 13, dt.datetime(1970, 1, 1, 2), 2, 2, 0)


def test_late_readings_change_the_published_report(spark):
    early = readings(spark, [("2024-01-15 00:00:00", "P0", "SO2", 1.0, "Good"), ("2024-01-15 00:10:00", "P0", "SO2", 1.0, "Good"),
                             ("2024-01-15 00:00:00", "P0", "CO", 1.0, "Good")], landed_at="2024-01-16 06:30:00")
    late = readings(spark, [("2024-01-15 00:04:00", "P0", "SO2", 1.0, "Bad")], landed_at="2024-01-16 06:30:01")
    found = daily.published_report_changes(early.unionByName(late), master(spark, [("SO2", "Stack", 5.0), ("CO", "Stack", 5.0)]))
    assert {tuple(x)[2:] for x in found.collect()} == {("SO2", "Good", True, 10, 6), ("SO2", "Bad", False, None, 4)}


def test_contradicting_master_changes_are_stored_once(spark):
    change = lambda tag, limit, landed: (1, ts(landed), "Emission", tag, "Stack", limit, None, None)
    updates = spark.createDataFrame([change("SO2", 1.0, "2024-01-15"), change("so2", 2.0, "2024-01-15"),
                                     change("SO2", 3.0, "2024-01-16"), change("CO", 4.0, "2024-01-15")], schemas.MASTER_UPDATES)
    store = IngestStore(spark, new_run_dir(spark, "quarantine"))
    for _ in range(2):
        store_master(store, master(spark, [("SO2", "Stack", 5.0)]), updates)
    assert sorted(x.alert_limit for x in store.quarantine.read().collect()) == [1.0, 2.0]
    assert sorted(x.alert_limit for x in store.master.read().collect()) == [3.0, 4.0]


def test_report_over_several_dates_is_logged_under_each(spark):
    r = readings(spark, [("2024-01-15 00:00:00", "P0", "SO2", 1.0, "Good"), ("2024-01-16 00:00:00", "P0", "SO2", 1.0, "Good")])
    store = daily.ReportStore(spark, new_run_dir(spark, "reports"))
    daily.run_daily_report(spark, r, master(spark, [("SO2", "Stack", 5.0)]), store, dt.date(2024, 1, 16), dt.date(2024, 1, 17))
    log = PartitionedTable(spark, store.run_log_path, schemas.RUN_LOG, ("day",)).read()
    assert {tuple(x) for x in log.groupBy("day").count().collect()} == {(dt.date(2024, 1, 16), 5), (dt.date(2024, 1, 17), 5)}


def test_snapshots_keep_every_row(spark, odd_dir):
    stored = catalog.emission_waste_snapshots(spark, odd_dir)
    for name in ("readings", "waste"):
        rows = catalog._tables(spark, odd_dir, name)[0]
        keys = ["ts", "plant", "tag", "batch_id", "landed_at"]
        back = stored.where(f"source = '{name}'").select(keys)
        assert back.count() == rows.count()
        assert rows.select(keys).exceptAll(back).count() == 0
