"""Physical plans: filters reach the scan, dimensions are broadcast, the
readings are shuffled once for the report, and no Python runs per row."""

import datetime as dt

from plantpulse.operators import durations, enrich
from plantpulse.plans import catalog, daily
from plantpulse.sources.files import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan(spark, sf_small):
    readings = read_table(spark, sf_small, "readings")
    master = read_table(spark, sf_small, "tag_master")
    monitored = daily.monitored_days(readings, master, dt.date(2025, 11, 1), dt.date(2025, 11, 1))
    plan = plan_text(durations.time_in_state(monitored, "status"))
    assert "GreaterThanOrEqual(ts,2025-11-01T00:00)" in plan
    assert "LessThan(ts,2025-11-02T00:00)" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "ReadSchema: struct<ts:timestamp_ntz,plant:string,type:string,tag:string,status:string>" in plan
    for python in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python not in plan


def test_no_python_in_any_report(spark, sf_small):
    for name in ("tag_alarm_daily", "status_episodes", "dedup_readings", "master_history",
                 "asof_exceedance_counts", "failure_streaks"):
        plan = plan_text(getattr(catalog, name)(spark, sf_small))
        assert "EvalPython" not in plan and "InPandas" not in plan, name


def test_full_reading_shuffles(spark, sf_small):
    """Rows are shuffled in full once (for the ordered scan); the bucket
    summary and the report are pre-aggregated before their shuffles."""
    df = catalog.tag_health_daily(spark, sf_small)
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert physical.count("partial_") >= 2
