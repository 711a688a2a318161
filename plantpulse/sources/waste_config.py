"""The headed CSV of waste configuration read beside the monthly figures.

One row per plant and waste stream: the unit its figures arrive in and the
factor converting them to tonnes.  Keys are matched like every text key
(ignoring case and trailing spaces); rows without a plant or stream, or with
a factor that is not a positive number, cannot be applied and are set apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.expressions import is_real
from .csv import read_csv_snapshot


def load_waste_config(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(usable rows, rejected rows with a ``reason``) of the CSV at ``path``."""
    raw = read_csv_snapshot(spark, path, schemas.WASTE_CONFIG)
    reason = (F.when(F.col("plant").isNull(), F.lit("no_plant"))
              .when(F.col("tag").isNull(), F.lit("no_stream"))
              .when(~F.coalesce(is_real("to_tonnes") & (F.col("to_tonnes") > 0), F.lit(False)),
                    F.lit("bad_factor")))
    d = raw.withColumn("reason", reason)
    return d.where(F.col("reason").isNull()).drop("reason"), d.where(F.col("reason").isNotNull())
