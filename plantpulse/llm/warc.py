"""Web archives (WARC) written and read with Spark's own readers and writers, so they can lie in any store.

Reading splits files at the words that open a record. These may also stand inside a page, so each is only a candidate, and
tasks state for each where the next record would begin. Starting at the beginning of a file, pointer jumping follows these links
in steps that double each round; what is not reached is part of a payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .frames import checkpointed, small_side

MAGIC = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def write(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 100, date: str = "2025-01-01T00:00:00Z") -> None:
    """Writes one record for each page. Of pages with equal payloads of at least ``least_bytes``, that with the smallest
    id is a response and the others revisit it, without the payload. Null pages are empty; a null url is left out. Pages without an id
    are responses without one."""
    data = pages.select(F.col(page_id).alias("page_id"), F.regexp_replace(F.col(url), r"\s", "%20").alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    digest = F.sha2(F.col("html").cast("binary"), 256)
    long = data.where(F.octet_length("html") >= least_bytes).select("page_id", digest.alias("digest"))
    first = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    again = long.join(first, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct()
    records = data.join(small_side(checkpointed(again)), "page_id", "left").withColumn("revisit", F.col("refers_to").isNotNull())
    block = F.concat(F.lit(HTTP), F.when(F.col("revisit"), F.lit("")).otherwise(F.col("html")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    head = F.concat(F.lit(MAGIC), line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")), line("WARC-Record-ID", name("page_id")),
                    F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")), line("WARC-Date", F.lit(date)),
                    F.when(F.col("revisit"), F.concat(line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), line("WARC-Refers-To", name("refers_to")))).otherwise(""),
                    line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)), line("Content-Type", F.lit("application/http; msgtype=response")),
                    line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    # The two line ends that close a record are the writer's separator.
    records.select(F.concat(head, block).alias("value")).write.option("lineSep", BLANK).text(path)


def _field(head: Column, name: str) -> Column:
    value = F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}: *([^\r\n]*)", 1)
    return F.when(value != "", value)


def reachable(candidates: DataFrame) -> DataFrame:
    """The rows of ``(file, at, next)`` that are reached from ``at`` 0 of their file over ``next``. Every round doubles
    the length of the jumps, so the rounds grow with the logarithm of the records in a file."""
    jumps = checkpointed(candidates.select("file", "at", "next"))
    reached = jumps.where("at = 0").select("file", "at")
    while True:
        landed = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = checkpointed(reached.unionByName(landed).distinct())
        jumps = checkpointed(jumps.join(jumps.select("file", F.col("at").alias("next"), F.col("next").alias("further")), ["file", "next"])
                             .select("file", "at", F.col("further").alias("next")))
        if jumps.isEmpty():
            return candidates.join(reached, ["file", "at"], "left_semi")


def _joined_pieces(pieces: DataFrame) -> DataFrame:
    """``(nth, record)`` for the pieces that don't make up a record alone: those with an opening inside their
    payload, and the pieces that follow it."""
    text = F.col("data").cast("string")
    head = F.substring_index(text, BLANK, 1)
    found = checkpointed(pieces.select("file", "block", "nth", (F.octet_length("data") + len(MAGIC)).alias("size"),
                                       (F.octet_length(head) + len(MAGIC) + len(BLANK) + _field(head, "Content-Length").cast("long") + len(BLANK)).alias("record_size")))
    blocks = found.groupBy("file", "block").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = F.sum("size").over(Window.partitionBy("file", "block").orderBy("nth")) - F.col("size")
    # A file's first piece is the nothing before its first opening, so places count from one opening less.
    placed = checkpointed(found.withColumn("within", within).join(blocks, ["file", "block"])
                          .select("file", "nth", (F.col("before") + F.col("within") - len(MAGIC)).alias("at"), "record_size")
                          .withColumn("next", F.col("at") + F.col("record_size")))
    records = reachable(placed.where("at >= 0 and next is not null")).select("nth", F.lit(True).alias("opens"))
    owned = placed.where("at >= 0").join(records, "nth", "left").withColumn(
        "record", F.last(F.when(F.col("opens"), F.col("nth")), ignorenulls=True).over(Window.partitionBy("file").orderBy("at")))
    return owned.withColumn("pieces", F.count("*").over(Window.partitionBy("file", "record"))).where("pieces > 1 or record is null").select("nth", "record")


def read(spark: SparkSession, path: str) -> DataFrame:
    """``(record_type, record_id, url, refers_to, digest, payload)`` for every record of the archives in ``path``: header fields, null where
    absent, and the bytes behind the HTTP header. The archives are cut up once, into a table in the shared work folder, since another reading may
    deal files to tasks in another way."""
    folder = new_run_dir(spark, "pieces")
    (spark.read.option("lineSep", MAGIC).text(path)
     .select(F.col("value").cast("binary").alias("data"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
             F.monotonically_increasing_id().alias("nth")).write.option("compression", "zstd").parquet(folder))
    pieces = spark.read.parquet(folder)
    joined = small_side(checkpointed(_joined_pieces(pieces)))
    alone = pieces.join(joined, "nth", "left_anti").where(F.octet_length("data") > 0).select("data")
    parts = F.array_sort(F.collect_list(F.struct("nth", F.col("data").cast("string").alias("text"))))
    longer = (pieces.join(joined.where("record is not null"), "nth").groupBy("record")
              .agg(F.array_join(F.transform(parts, lambda p: p.text), MAGIC).cast("binary").alias("data")))
    text = F.col("data").cast("string")
    head = F.substring_index(text, BLANK, 1)
    block = F.substring(F.col("data"), F.octet_length(head) + len(BLANK) + 1, F.col("length"))
    http = F.substring_index(block.cast("string"), BLANK, 1)
    return (alone.unionByName(longer.select("data")).withColumn("length", _field(head, "Content-Length").cast("int"))
            .select(_field(head, "WARC-Type").alias("record_type"), _field(head, "WARC-Record-ID").alias("record_id"), _field(head, "WARC-Target-URI").alias("url"),
                    _field(head, "WARC-Refers-To").alias("refers_to"), _field(head, "WARC-Payload-Digest").alias("digest"),
                    F.substring(block, F.octet_length(http) + len(BLANK) + 1, F.col("length")).alias("payload")))


def page_of(record_id: Column) -> Column:
    """The page id in a record id made by ``write``; null if the page had none."""
    return F.nullif(F.regexp_extract(record_id, "<urn:page:(.*)>", 1), F.lit(""))
