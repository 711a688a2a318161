"""Stored Parquet tables that jobs keep current by rewriting only the
partitions they touch.

Every write goes to a new folder of its own inside the table.  Which folders
hold the rows of which partition is said by a list, and a write counts once a
new version of that list is put in place, in one step.  A job that stops before
leaves the table as it was; readers see the old or the new rows, never a
mixture, and keep the version they began with.

Rows that a later write replaced stay on disk, since readers may still use
them.  ``unused_folders`` names them for the deployment's own clean-up.  One
application writes a table at a time.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
VERSIONS = "_versions"
MERGED = "merged="
# Size of the files that merging aims at.  One task gathers the rows of a file, which are many times larger unpacked.
FILE_BYTES = 64 << 20
# Record ids are long, and nearly every row has its own: zstd finds the parts that they share.
COMPRESSION = "zstd"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def _partition_value(v) -> str:
    if v is None:
        return NULL_PARTITION
    if isinstance(v, (dt.date, int, str)):
        return str(v)
    raise TypeError(f"partition values must be dates, integers or words, not {type(v).__name__}")


def _names_under(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []


# Streams of one application write from several threads; lists change one at a time.
_CHANGING = threading.RLock()

# Versions of lists written by this process, which it may remove again.
_WRITTEN: dict[str, list[str]] = {}


@dataclass
class PartitionedTable:
    """A Parquet table at ``path`` partitioned by ``partition_cols`` (dates,
    integers or words), with ``schema`` giving the data and partition columns."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_cols: tuple[str, ...]

    # Which folders count ----------------------------------------------------

    def exists(self) -> bool:
        return self._latest() is not None

    def _latest(self) -> str | None:
        return max((n for n in _names_under(self.spark, f"{self.path}/{VERSIONS}") if n.isdigit()), default=None)

    def _entries(self) -> list[tuple[str, str]]:
        """``(partition, folder)`` pairs: each partition's rows are those in its folders."""
        latest = self._latest()
        if latest is None:
            return []
        fs, p = _fs_path(self.spark, f"{self.path}/{VERSIONS}/{latest}")
        stream = fs.open(p)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return [tuple(line.split("\t")) for line in text.splitlines()]

    def _publish(self, entries: list[tuple[str, str]]) -> None:
        """Put a new version of the list in place by renaming a finished file."""
        version = f"{int(self._latest() or 0) + 1:012d}"
        folder = f"{self.path}/{VERSIONS}"
        fs, unfinished = _fs_path(self.spark, f"{folder}/_{uuid.uuid4().hex}")
        stream = fs.create(unfinished)
        stream.write("".join(f"{partition}\t{source}\n" for partition, source in sorted(entries)).encode())
        stream.close()
        _, finished = _fs_path(self.spark, f"{folder}/{version}")
        if fs.exists(finished) or not fs.rename(unfinished, finished):
            raise RuntimeError(f"another writer changed {self.path}")
        written = _WRITTEN.setdefault(self.path, [])
        written.append(f"{folder}/{version}")
        # The version before stays for readers that are just opening it.
        while len(written) > 2:
            fs.delete(_fs_path(self.spark, written.pop(0))[1], False)

    def _spec(self, values: tuple) -> str:
        return "/".join(f"{c}={_partition_value(v)}" for c, v in zip(self.partition_cols, values))

    def _of(self, entries: list[tuple[str, str]], first_values) -> list[tuple[str, str]]:
        """The entries whose first partition column has one of ``first_values``."""
        wanted = {self._spec((v,)) for v in first_values}
        return [e for e in entries if e[0].split("/")[0] in wanted]

    def unused_folders(self) -> list[str]:
        """Folders of writes that were replaced as a whole or never finished."""
        used = {folder for _, folder in self._entries()}
        return [f"{self.path}/{n}" for n in _names_under(self.spark, self.path) if "=" in n and n not in used]

    # Reading ------------------------------------------------------------------

    def read(self, first_values=None) -> DataFrame:
        """All rows, or those whose first partition column has one of
        ``first_values``; other partitions' folders are then not even listed."""
        entries = self._entries()
        return self._rows(entries if first_values is None else self._of(entries, first_values))

    def _rows(self, entries: list[tuple[str, str]], *more) -> DataFrame:
        # Merged folders keep all but the first partition column in their files.
        merged = {f"{self.path}/{folder}/{partition.split('/')[0]}" for partition, folder in entries if folder.startswith(MERGED)}
        plain = {f"{self.path}/{folder}/{partition}" for partition, folder in entries if not folder.startswith(MERGED)}
        found = [self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*sorted(paths)).select(*self.schema.fieldNames(), *more)
                 for paths in (plain, merged) if paths]
        return reduce(DataFrame.unionByName, found) if found else self.spark.createDataFrame([], self.schema)

    def read_partitions(self, partitions: list[str]) -> DataFrame:
        wanted = set(partitions)
        return self._rows([e for e in self._entries() if e[0] in wanted])

    def stored_partitions(self, first_values) -> list[str]:
        """Stored partitions whose first partition column is in ``first_values``."""
        return sorted({partition for partition, _ in self._of(self._entries(), first_values)})

    # Writing ------------------------------------------------------------------

    def stage(self, rows: DataFrame) -> list[tuple[str, str]]:
        """Write ``rows`` once without making them part of the table; returns
        the entries of the partitions they fill, for ``staged`` and ``put``."""
        folder = f"write=w{uuid.uuid4().hex}"
        columns = [c for c in self.schema.fieldNames() if c not in self.partition_cols]
        writer = rows.select(*columns, *self.partition_cols).write.option("compression", COMPRESSION)
        (writer.partitionBy(*self.partition_cols) if self.partition_cols else writer).parquet(f"{self.path}/{folder}")
        if not self.partition_cols:
            return [("", folder)]
        files = self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}").inputFiles()
        found = {"/".join(file.split("/")[-1 - len(self.partition_cols):-1]) for file in files}
        return [(partition, folder) for partition in sorted(found)]

    def staged(self, new: list[tuple[str, str]]) -> DataFrame:
        """All rows that ``stage`` wrote; their folder is listed as a whole."""
        if not new:
            return self._rows([])
        folders = sorted({f"{self.path}/{folder}" for _, folder in new})
        return (self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)
                .select(*self.schema.fieldNames()))

    def put(self, new: list[tuple[str, str]], replaced: list[str]) -> None:
        """Make staged rows part of the table and drop what the ``replaced``
        partitions held, in one step."""
        with _CHANGING:
            entries, gone = self._entries(), set(replaced)
            kept = [e for e in entries if e[0] not in gone]
            # A merged folder may hold other partitions beside the replaced ones.
            part_of = lambda entry: (entry[1], entry[0].split("/")[0])
            cut = {part_of(e) for e in entries if e[0] in gone and e[1].startswith(MERGED)}
            rest = [e for e in kept if part_of(e) in cut]
            if rest:
                partition = F.concat_ws("/", *(F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(NULL_PARTITION)))
                                               for c in self.partition_cols))
                new = new + self.stage(self._rows(rest).where(~partition.isin(sorted(gone))))
                kept = [e for e in kept if e not in rest]
            self._publish(kept + new)

    def write_new(self, rows: DataFrame) -> DataFrame:
        """Write rows whose partitions they replace entirely (for example a
        batch's own ``batch_id`` partitions); a replay rewrites the same
        partitions, so it never duplicates rows.  Returns the rows as stored."""
        new = self.stage(rows)
        self.put(new, [partition for partition, _ in new])
        return self.staged(new)

    def rewrite(self, rows: DataFrame, touched: list[str]) -> None:
        """Replace the ``touched`` partitions with ``rows`` (which may be
        derived from this table); touched partitions without rows end empty."""
        new = self.stage(rows)
        self.put(new, [*touched, *(partition for partition, _ in new)])

    # Merging small files ------------------------------------------------------

    def files(self, first_values=None) -> DataFrame:
        """``(<first partition column>, files, bytes)`` of the table's data files."""
        first = self.partition_cols[0]
        entries = self._entries()
        rows = self._rows(entries if first_values is None else self._of(entries, first_values),
                          *([F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size")] if entries else []))
        if not entries:
            rows = rows.withColumns({"_file": F.lit(""), "_size": F.lit(0)})
        return (rows.groupBy(first, "_file").agg(F.max("_size").alias("_size"))
                .groupBy(first).agg(F.count(F.lit(1)).alias("files"), F.sum("_size").cast("long").alias("bytes")))

    def merge(self, first_values=None, file_bytes: int = FILE_BYTES) -> None:
        """Merge the files of each value of the first partition column into as
        few as ``file_bytes`` allows.  No row changes, and partitions can still
        be replaced one by one.  Values that have no more files than that are left alone."""
        first = self.partition_cols[0]
        target = {r[first]: -(-r["bytes"] // file_bytes) for r in self.files(first_values).collect()
                  if r["files"] > -(-r["bytes"] // file_bytes)}
        if not target:
            return
        entries = set(self._of(self._entries(), list(target)))
        folder = f"{MERGED}m{uuid.uuid4().hex}"
        files = self.spark.createDataFrame([(v, int(n)) for v, n in target.items()], f"_value {self.schema[first].dataType.simpleString()}, _files int")
        rows = self._rows(list(entries))
        part = F.pmod(F.xxhash64(*rows.columns), F.col("_files"))
        # With more tasks than files, few tasks gather several.
        (rows.join(F.broadcast(files), F.col(first).eqNullSafe(F.col("_value")))
         .repartition(4 * sum(target.values()), first, part).select(*rows.columns)
         .write.option("compression", COMPRESSION).partitionBy(first).parquet(f"{self.path}/{folder}"))
        with _CHANGING:
            now = set(self._entries())
            # Rows that were replaced meanwhile must not come back; the next run merges them.
            if entries <= now:
                self._publish([*(now - entries), *{(partition, folder) for partition, _ in entries}])


class PlainTable(PartitionedTable):
    """A small unpartitioned Parquet table replaced as a whole (the master)."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema, ())

    def replace(self, rows: DataFrame) -> None:
        self.rewrite(rows, [""])
