"""Parquet tables read with declared schemas, in batch or as a file stream."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read a landed table ``<data_dir>/<name>.parquet`` with its declared schema."""
    schema = schema or schemas.LANDED[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p)) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None, with_group: bool = False) -> DataFrame:
    """Read a landing location as a file stream with a declared schema.

    ``path`` is a folder that receives one Parquet file per ingest cycle, or a
    single Parquet file, which is streamed as the one file of its folder.
    ``with_group`` adds ``batch_group``, a number for the landed file of each
    row: what is stored under it is the same however files are grouped into
    micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
        path = folder
    stream = reader.parquet(path)
    if with_group:
        stream = stream.select("*", F.xxhash64("_metadata.file_path").alias("batch_group"))
    return stream
