"""Maintenance of the stored landed readings: removing one day of a type."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import is_word
from .tables import PartitionedTable

EMISSION = "emission"


def landed_readings_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Landed readings kept as they arrived, partitioned by day."""
    return PartitionedTable(spark, path, schemas.with_columns(schemas.READINGS, "day date"),
                            ("day",))


def delete_emission_day(table: PartitionedTable, day: dt.date, type_word: str = EMISSION) -> None:
    """Remove the day's rows whose type is ``type_word`` ignoring case and
    trailing spaces; other types (NULL included), other days and NULL times
    are kept.  Only that day's partitions are rewritten, also when they end
    empty, so running it twice gives the same table."""
    touched = table.stored_partitions([day])
    if not touched:
        return
    kept = table.read([day]).where(~F.coalesce(is_word("type", type_word), F.lit(False)))
    table.rewrite(kept, touched)
