"""Headed CSV snapshots and configuration files, read back with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from ..functions.expressions import nan_to_null

# Options shared by writer and reader so that commas, quotes and line breaks in
# free text survive the round trip.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# A file with line breaks in its texts is read by one task, so files stay small.
ROWS_PER_FILE = 1_000_000


def write_csv_snapshot(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite the headed CSV snapshot at ``path`` (a folder of gzipped part files).

    Floating columns are written with NaN as NULL; the snapshot has no index
    column.  Every task writes its own parts of at most ``ROWS_PER_FILE`` rows, so no data
    passes through one task.
    With ``partition_by``, one sub-folder per value is replaced and others kept.
    """
    cols = [nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, DoubleType) else f.name
            for f in df.schema.fields]
    writer = (df.select(cols).write.mode("overwrite").options(**_CSV_OPTIONS)
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .option("maxRecordsPerFile", ROWS_PER_FILE).option("compression", "gzip"))
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.csv(path)


def read_csv_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV snapshot with a declared schema; nothing is inferred."""
    return (spark.read.schema(schema).options(**_CSV_OPTIONS)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST").csv(path))
