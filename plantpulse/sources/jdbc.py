"""Database tables through JDBC, read in parallel ranges of a timestamp column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_jdbc(spark: SparkSession, url: str, table: str, schema: StructType, *,
              partition_column: str | None = None, lower_bound: str | None = None,
              upper_bound: str | None = None, num_partitions: int = 8,
              properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a table with a declared schema, split into ``num_partitions`` range
    queries on ``partition_column`` (a timestamp) between the two bounds.

    The bounds only decide the split points; rows outside them are still read
    by the first and last ranges.  Columns are selected and cast to the
    declared types so that the result never depends on the driver's type
    mapping.  Database timestamps arrive in the session time zone (UTC, see
    ``session.configure``) and are cast to zone-less timestamps; range
    partitioning needs them zoned on the way in.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and lower_bound is not None and upper_bound is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    df = reader.load()
    by_lower = {c.lower(): c for c in df.columns}
    return df.select([F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def write_jdbc(df: DataFrame, url: str, table: str, *, mode: str = "append",
               batch_size: int = 10_000, num_partitions: int | None = None,
               properties: dict | None = None) -> None:
    """Append rows to a database table with batched inserts from each task."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()
