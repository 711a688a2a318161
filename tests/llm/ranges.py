"""Sessions in which even small tables are dealt over several tasks."""

from contextlib import contextmanager


@contextmanager
def many_tasks(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
