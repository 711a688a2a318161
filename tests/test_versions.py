"""Stored tables show whole writes only, and don't depend on the order in which batches arrive."""

import datetime as dt
import itertools
import tempfile

import pytest
from pyspark.sql import functions as F

from plantpulse import schemas
from plantpulse.plans import catalog, ingest
from plantpulse.plans.tables import PartitionedTable, PlainTable
from plantpulse.sources.files import read_table

SCHEMA = schemas._schema("n bigint, day date, part bigint")
DAYS = [dt.date(2025, 11, 1), dt.date(2025, 11, 2), None]


def fresh() -> str:
    return tempfile.mkdtemp(prefix="plantpulse-versions-")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def table(spark):
    found = PartitionedTable(spark, fresh(), SCHEMA, ("day", "part"))
    for part in range(4):
        found.write_new(numbers(spark, part))
    return found


def numbers(spark, part, add=0):
    return spark.createDataFrame([(n + add, day, part) for n, day in enumerate(DAYS * 2)], SCHEMA)


class Stopped(Exception):
    pass


@pytest.mark.parametrize("step", ["stage", "_publish"])
@pytest.mark.parametrize("job", ["rewrite", "merge", "write_new"])
def test_a_stop_shows_the_old_rows_and_a_second_run_the_new(spark, table, monkeypatch, step, job):
    before = rows(table.read())
    doubled = table.read(DAYS[:1]).withColumn("n", F.col("n") * 2)
    run = {"rewrite": lambda: table.rewrite(doubled, table.stored_partitions(DAYS[:2])), "merge": table.merge,
           "write_new": lambda: table.write_new(numbers(spark, 3, add=7))}[job]
    original = getattr(PartitionedTable, step)

    def stop(*args):
        if step == "stage":
            original(*args)
        raise Stopped

    if (job, step) != ("merge", "stage"):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(PartitionedTable, step, stop)
            run()
        assert rows(table.read()) == before
        assert table.unused_folders()
    want = {"rewrite": [(2 * n, d, p) for n, d, p in before if d == DAYS[0]] + [r for r in before if r[1] is None], "merge": before,
            "write_new": [r for r in before if r[2] != 3] + list(map(tuple, numbers(spark, 3, add=7).collect()))}[job]
    run()
    assert rows(table.read()) == sorted(want, key=repr)


def test_merged_files_hold_the_same_rows_and_can_be_replaced(spark, table):
    before, open_reader = rows(table.read()), table.read()
    files = {r.day: r.files for r in table.files().collect()}
    table.merge(DAYS[:1])
    table.merge()
    table.merge()
    assert rows(table.read()) == before == rows(open_reader)
    assert min(files.values()) >= 4 and {r.files for r in table.files().collect()} == {1}
    table.write_new(numbers(spark, 2, add=50))
    assert rows(table.read()) == sorted([r for r in before if r[2] != 2] + rows(numbers(spark, 2, add=50)), key=repr)
    assert rows(table.read([None])) == [r for r in rows(table.read()) if r[1] is None]


def test_replacing_a_whole_table(spark, monkeypatch):
    table = PlainTable(spark, fresh(), SCHEMA)
    assert table.read().count() == 0 and not table.exists()
    table.replace(numbers(spark, 1))
    table.replace(table.read().where("n > 1"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(PartitionedTable, "_publish", lambda *args: (_ for _ in ()).throw(Stopped()))
        table.replace(table.read().limit(0))
    assert {r.n for r in table.read().collect()} == {2, 3, 4, 5}
    table.replace(table.read().limit(0))
    assert table.exists() and table.read().count() == 0


def test_master_changes_in_any_order(spark):
    """Two limits landed at one instant, one sensor changed twice, and one change sent again."""
    at = lambda day: dt.datetime(2025, 11, day)
    change = lambda batch, day, tag, limit: (batch, at(day), "Emission", tag, "Stack", limit, "mg", None)
    landings = [[change(1, 1, "A", 1.0), change(1, 1, "B", 5.0)], [change(1, 1, "a", 2.0)], [change(2, 2, "B", 6.0), change(1, 1, "B", 5.0)]]
    first = spark.createDataFrame([("Emission", "A", "Stack", 9.0, "mg", None), ("Emission", "C", "Stack", 3.0, "mg", None)], schemas.TAG_MASTER)
    for order in [[sum(landings, [])], *map(list, itertools.permutations(landings))]:
        store = ingest.IngestStore(spark, fresh())
        for landing in order:
            ingest.store_master(store, first, spark.createDataFrame(landing, schemas.MASTER_UPDATES))
        assert sorted((r.tag, r.alert_limit) for r in store.master.read().collect()) == [("A", 9.0), ("B", 6.0), ("C", 3.0)]
        assert sorted((r.tag, r.alert_limit) for r in store.quarantine.read().collect()) == [("A", 1.0), ("a", 2.0)]


def test_waste_batches_in_any_order(spark):
    month, landed = dt.datetime(2025, 10, 31), dt.datetime(2025, 11, 3)
    batch = lambda n, kind: [(month, p, kind, "W", float(n), "t", "Good", n, landed + dt.timedelta(n)) for p in ("P0", "P1")]
    batches = [batch(1, "waste"), batch(2, "waste"), batch(3, "Waste")]
    for order in [[sum(batches, [])], *map(list, itertools.permutations(batches))]:
        store = ingest.IngestStore(spark, fresh())
        for rows_ in order:
            ingest.store_waste(store, spark.createDataFrame(rows_, schemas.WASTE))
        assert sorted(r.batch_id for r in store.stored_waste().collect()) == [2, 2, 3, 3]


def test_restated_alarm_report(spark, odd_dir, monkeypatch):
    tables = []
    original = catalog.daily.restate_alarm_report
    monkeypatch.setattr(catalog.daily, "restate_alarm_report", lambda table, *args: tables.append((table, args)) or original(table, *args))
    found = rows(catalog.alarm_report_restatement(spark, odd_dir))
    (table, (readings, old_master, new_master)), = tables
    key = lambda r: (r.day, *((c or "\0").rstrip().lower() for c in (r.plant, r.tag, r.alarm)))
    report = lambda master: catalog.durations.time_in_state(catalog.enrich.monitored_readings(readings, master), "alarm")
    old, new = ({key(r): r for r in report(master).collect()} for master in (old_master, new_master))
    smaller = lambda a, b, c: min((r[c] for r in (a, b) if r and r[c] is not None), default=None)
    want = []
    for k in old.keys() | new.keys():
        a, b = old.get(k), new.get(k)
        if not (a and b and a.minutes == b.minutes):
            change = "changed" if a and b else "added" if b else "removed"
            want.append((k[0], *(smaller(a, b, c) for c in ("plant", "tag", "alarm")), change, a and a.minutes, b and b.minutes))
    assert found == sorted(want, key=repr) and {r[4] for r in want} == {"added", "removed", "changed"}
    assert rows(table.read()) == sorted(map(tuple, new.values()), key=repr)


def test_empty_tables_give_an_empty_report(spark, sf_small):
    folder = fresh()
    for name in ("readings", "tag_master"):
        read_table(spark, sf_small, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert catalog.daily_report_run(spark, folder).count() == 0
