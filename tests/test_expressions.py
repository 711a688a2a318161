"""Scalar expressions: record ids, month ends, NaN handling, log fields."""

import datetime as dt

from pyspark.sql import functions as F

from plantpulse.functions import expressions as X


def test_record_id_text(spark):
    df = spark.createDataFrame(
        [("P0", "Emission", "SO2", dt.datetime(2024, 1, 15, 0, 10)),
         ("P0", "Emission", "SO2", dt.datetime(2024, 1, 15, 8, 0, 0, 900000)),
         ("P0", "Emission", "SO2", dt.datetime(2024, 1, 15, 8, 0, 0, 123456)),
         (None, "Emission", "SO2", dt.datetime(2024, 1, 15)),
         ("P0", "Emission", "SO2", None)],
        "plant string, type string, tag string, ts timestamp_ntz")
    assert [r[0] for r in df.select(X.record_id()).collect()] == [
        "P0EmissionSO2|1705277400.0", "P0EmissionSO2|1705305600.9",
        "P0EmissionSO2|1705305600.123456", None, None]


def test_epoch_text_matches_python_float_text(spark):
    stamps = [dt.datetime(2025, 10, 15, 3, 4, 5, us) for us in (0, 1, 10, 500000, 999999, 120000)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    got = [r[0] for r in df.select(X.epoch_text("ts")).collect()]
    want = [str(s.replace(tzinfo=dt.timezone.utc).timestamp()) for s in stamps]
    assert got == want


def test_previous_month_end(spark):
    days = [dt.date(2024, 1, 15), dt.date(2024, 3, 31), dt.date(2023, 3, 1), dt.date(2024, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(X.previous_month_end("d")).collect()] == [
        dt.datetime(2023, 12, 31), dt.datetime(2024, 2, 29), dt.datetime(2023, 2, 28),
        dt.datetime(2024, 11, 30)]


def test_nan_to_null_keeps_other_values(spark):
    vals = [float("nan"), float("inf"), -float("inf"), 0.0, -3.5, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(X.nan_to_null("v")).collect()]
    assert got[0] is None and got[1:5] == vals[1:5] and got[5] is None


def test_method_from_error_loc(spark):
    # Made-up stack frame lists, as a job would log them.
    locs = ["[<FrameSummary file /srv/a.py, line 9 in fetch_plant>]",
            "[<FrameSummary file a.py, line 1 in main>, <FrameSummary file b.py, line 2 in load>]",
            "", "x", None]
    df = spark.createDataFrame([(x,) for x in locs], "error_loc string")
    assert [r[0] for r in df.select(X.method_from_error_loc()).collect()] == [
        "fetch_plant", "load", "", "", None]


def test_seconds_and_minutes_count_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 15, 8, 0, 0, 900000),
                                 dt.datetime(2024, 1, 15, 8, 1, 0, 100000))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(X.epoch_seconds("b") - X.epoch_seconds("a"),
                  X.epoch_minutes("b") - X.epoch_minutes("a")).first()
    assert tuple(r) == (60, 1)
