"""The health and alarm reports on a worked example and on edge cases."""

import datetime as dt

from plantpulse.operators import durations, enrich

from .rows import DAY, GOLDEN_MASTER, GOLDEN_READINGS, master, readings


def report(spark, rows, master_rows, state, by_series=False, bucket_seconds=None):
    monitored = enrich.monitored_readings(readings(spark, rows), master(spark, master_rows))
    out = durations.time_in_state(monitored, state, by_series, bucket_seconds)
    return {(r["plant"], r["tag"], r[state]): r["minutes"]
            for r in out.where(out.day == DAY).collect()}


def test_health_worked_example(spark):
    assert report(spark, GOLDEN_READINGS, GOLDEN_MASTER, "status") == {
        ("P0", "SO2", "Good"): 20, ("P0", "SO2", "Bad"): 189, ("P0", "PH", "Good"): 1,
        ("P0", "PM", "Good"): 6, ("P1", "PM", "Good"): 4, ("P1", "CO", "Bad"): None}


def test_alarm_worked_example(spark):
    assert report(spark, GOLDEN_READINGS, GOLDEN_MASTER, "alarm") == {
        ("P0", "SO2", "No Alarm"): 19, ("P0", "SO2", "Alarm"): 190,
        ("P0", "PH", "No Alarm"): 1, ("P0", "PM", "No Alarm"): 6,
        ("P1", "PM", "Alarm"): 4, ("P1", "CO", "Alarm"): None}


def test_series_of_each_plant(spark):
    got = report(spark, GOLDEN_READINGS, GOLDEN_MASTER, "status", by_series=True)
    assert got[("P0", "PM", "Good")] == 10
    assert got[("P1", "PM", "Good")] is None


def test_bucket_width_does_not_change_the_report(spark):
    base = report(spark, GOLDEN_READINGS, GOLDEN_MASTER, "status")
    for width in (1, 60, 600, 86400):
        assert report(spark, GOLDEN_READINGS, GOLDEN_MASTER, "status", bucket_seconds=width) == base


def test_equal_times_credit_the_first_in_order(spark):
    rows = [("2024-01-15 09:00:00", "P0", "T", 1.0, "Good"),
            ("2024-01-15 09:10:00", "P1", "T", 1.0, "Good"),
            ("2024-01-15 09:10:00", "P0", "T", 1.0, "Good")]
    got = report(spark, rows, [("T", "Stack", 5.0)], "status")
    assert got == {("P0", "T", "Good"): 10, ("P1", "T", "Good"): 0}


def test_duplicate_master_key_multiplies_readings(spark):
    got = report(spark, GOLDEN_READINGS, GOLDEN_MASTER + [("CO", "Stack", 5.0)], "status")
    assert got[("P1", "CO", "Bad")] == 0


def test_keys_ignore_case_and_trailing_spaces(spark):
    rows = [("2024-01-15 09:00:00", "P0", "so2", 1.0, "Good"),
            ("2024-01-15 09:10:00", "P0 ", "SO2", 1.0, "good"),
            ("2024-01-15 09:20:00", "P0", "WST", 1.0, "Good")]
    got = report(spark, rows, [("SO2", "Stack", 5.0), ("WST", "waste ", 1.0)], "status")
    assert got == {("P0", "SO2", "Good"): 10}


def test_nan_value_or_limit_is_no_alarm(spark):
    from plantpulse.functions.expressions import alarm_flag
    cases = [(6.0, 5.0, 1), (5.0, 5.0, 0), (6.0, None, 0), (None, 5.0, 0),
             (float("nan"), 5.0, 0), (6.0, float("nan"), 0)]
    df = spark.createDataFrame([(v, lim) for v, lim, _ in cases], "value double, alert_limit double")
    assert [r[0] for r in df.select(alarm_flag()).collect()] == [c[2] for c in cases]


def test_day_range_equals_separate_days(spark):
    monitored = enrich.monitored_readings(readings(spark, GOLDEN_READINGS),
                                          master(spark, GOLDEN_MASTER))
    whole = durations.time_in_state(monitored, "status")
    day = durations.time_in_state(
        monitored.where(enrich.day_range("ts", DAY)), "status")
    assert sorted(map(tuple, whole.where(whole.day == DAY).collect())) == \
        sorted(map(tuple, day.collect()))
    assert whole.where(whole.day == dt.date(2024, 1, 14)).count() == 1


def test_report_minutes_never_exceed_the_gaps(spark, odd_dir):
    from pyspark.sql import functions as F

    from plantpulse.plans import catalog
    checked = catalog.report_totals_check(spark, odd_dir)
    bound = F.floor(F.col("gap_seconds") / 60)
    broken = checked.where((F.col("health_minutes") > bound) | (F.col("alarm_minutes") > bound)
                           | (F.col("gap_seconds").isNull() & F.col("health_minutes").isNotNull()))
    assert checked.count() > 0 and broken.count() == 0
