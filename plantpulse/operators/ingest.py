"""Shaping landed batches for storage: record ids, NaN handling, the split into
emission and waste frames, and the stacked export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import nan_to_null, record_id
from ..functions.text import norm

READINGS_STORED = ["ts", "plant", "type", "tag", "value", "status", "u_id", "batch_id"]


def normalize_nulls(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every floating column; other columns keep their
    values and types (timestamps stay timestamps)."""
    from pyspark.sql.types import DoubleType, FloatType
    return df.select([nan_to_null(f.name).alias(f.name)
                      if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
                      for f in df.schema.fields])


def with_record_id(df: DataFrame) -> DataFrame:
    """Add ``u_id``: plant, type and tag run together, ``|``, then epoch text."""
    return df.withColumn("u_id", record_id())


def stored_readings_rows(readings: DataFrame, *extra: str) -> DataFrame:
    """Landed readings as the readings table stores them."""
    return with_record_id(normalize_nulls(readings)).select(*READINGS_STORED, *extra)


def stack_landed(readings: DataFrame, waste: DataFrame, source: bool = True) -> DataFrame:
    """Readings and waste stacked by column name; ``unit`` is NULL for readings."""
    r = readings.withColumn("source", F.lit("readings")) if source else readings
    w = waste.withColumn("source", F.lit("waste")) if source else waste
    return r.unionByName(w, allowMissingColumns=True)


def is_waste_frame():
    return F.coalesce(norm("type") == "waste", F.lit(False))


def label_frames(landed: DataFrame) -> DataFrame:
    """Add ``frame``: waste when type is ``waste`` in any spelling, emission
    otherwise, NULL type included."""
    return landed.withColumn("frame", F.when(is_waste_frame(), F.lit("waste"))
                             .otherwise(F.lit("emission")))


EXPORT_COLS = ["run_date", "source", "ts", "plant", "type", "tag", "value", "unit", "status",
               "u_id", "batch_id"]


def export_rows(readings: DataFrame, waste: DataFrame, *extra: str) -> DataFrame:
    """Emission and waste rows of each batch as exported under its run date
    (the landing date): stacked by name, NaN as NULL, with record ids."""
    stacked = stack_landed(readings, waste)
    return (with_record_id(normalize_nulls(stacked))
            .withColumn("run_date", F.to_date("landed_at")).select(*EXPORT_COLS, *extra))
