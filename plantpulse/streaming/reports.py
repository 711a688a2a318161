"""Reports kept current from the readings stream: the daily health report,
hourly statistics and the alarm feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions.expressions import exceeds, floor_div, is_real
from ..functions.text import norm, spelling
from ..operators import durations, enrich
from ..plans import ingest as job
from ..plans.tables import PartitionedTable
from ..session import work_root
from ..sources.files import stream_table
from .common import for_each_batch, kept_for, with_trigger

# Rows may land up to this long after their reading time and still count.
LATENESS = "7 days"

HOURLY = schemas._schema(
    "window_start timestamp_ntz, plant string, type string, tag string, readings bigint, "
    "value_count bigint, value_sum double, max_value double, day date")


REPORTS = {"status": ("tag_health", schemas.TAG_HEALTH), "alarm": ("tag_alarm", schemas.TAG_ALARM)}


def report_table(spark: SparkSession, root: str, state: str = "status") -> PartitionedTable:
    name, schema = REPORTS[state]
    return PartitionedTable(spark, f"{root}/{name}", schema, ("day",))


GROUPS = schemas._schema(
    "day date, _kp string, _kg string, _ks string, plant string, tag string, state string, "
    "secs bigint, epoch bigint")
TAILS = schemas._schema(
    "day date, _kg string, tail_ts timestamp_ntz, tail_kp string, tail_kt string, "
    "tail_ks string, epoch bigint")


def _write_mark(landed: DataFrame) -> int:
    """What tells a micro-batch from others: its landed files.  Epochs start
    again with a new checkpoint, files don't."""
    return landed.select("batch_group").distinct().agg(F.bit_xor("batch_group")).first()[0]


def _applied_days(table: PartitionedTable, days, mark: int) -> set:
    """Days whose state was last written by this micro-batch (a replay)."""
    done = (table.read(days).where(F.col("epoch") == mark).select("day").distinct().collect())
    return {r[0] for r in done}


def start_health_stream(spark: SparkSession, readings_landing: str, master: DataFrame,
                        root: str, checkpoint: str, available_now: bool = False,
                        max_files_per_trigger: int | None = None,
                        state: str = "status") -> StreamingQuery:
    """Keep a daily health report under ``root/tag_health`` current (with
    ``state="alarm"``, the alarm report under ``root/tag_alarm``).

    The stream keeps, per day and tag, the last reading in report order (its
    tail) and, per report group, the summed gap seconds.  A micro-batch whose
    readings of a (day, tag) series all come after the series' tail only
    adds their gaps: the first one counts from the tail, and the gaps of the
    new readings are summed into their groups.  Series receiving
    readings before their tail (late data) are recomputed from all stored
    readings of that series and day.  The report partitions of the touched
    days are then rewritten from the group sums, so work grows with the
    micro-batch and the groups, not with the day's readings.

    Every state partition records the micro-batch that wrote it last, by its
    landed files; a replay skips the days it already applied.  A new checkpoint
    reads all files again: their readings then are late ones, and recomputed.
    """
    on_batch = live_report_handler(spark, master, root, state)
    stream = stream_table(spark, readings_landing, schemas.READINGS, max_files_per_trigger,
                          with_group=True)
    return for_each_batch(stream, on_batch, checkpoint, available_now)


def live_report_handler(spark: SparkSession, master: DataFrame, root: str, state: str = "status"):
    """The micro-batch handler of ``start_health_stream``: ``(batch, epoch_id)``."""
    store = job.IngestStore(spark, root)
    report = report_table(spark, root, state)
    groups_tbl = PartitionedTable(spark, f"{root}/_{state}_groups", GROUPS, ("day",))
    tails_tbl = PartitionedTable(spark, f"{root}/_{state}_tails", TAILS, ("day",))
    order = ["_kp", "_kt", "_ks"]

    def monitored(df: DataFrame) -> DataFrame:
        return enrich.monitored_readings(df.where(F.col("ts").isNotNull()), master)

    def seconds(rows: DataFrame, name: str, before: DataFrame | None = None) -> DataFrame:
        return durations.seconds_in_state(rows, state, before=before).withColumnRenamed("seconds", name)

    def on_batch(df: DataFrame, epoch_id: int) -> None:
        # A micro-batch is always read with all columns, its stored rows only with those in use.
        landed = job.store_readings(store, df)
        if landed is None:
            return
        if "batch_group" in df.columns:
            epoch_id = _write_mark(landed)
        new = monitored(landed)
        # Many steps below use the series of the micro-batch, so they are computed once:
        # first the ends of each raw spelling, which needs no sort, then those of the series.
        work_root(spark)
        spelled = (durations.with_state(new, state).groupBy(F.to_date("ts").alias("day"), "plant", "type", "tag", state)
                   .agg(F.min("ts").alias("_from"), F.max("ts").alias("_to"))
                   .withColumns({"_kp": norm("plant"), "_kt": norm("type"), "_kg": norm("tag"), "_ks": norm(state)}))
        series = (spelled.groupBy("day", "_kg")
                  .agg(F.min(F.struct(F.col("_from").alias("ts"), *order)).alias("_first"),
                       F.max(F.struct(F.col("_to").alias("ts"), *order)).alias("_last")).checkpoint())
        days = sorted({r[0] for r in series.select("day").distinct().collect()}, key=str)
        if not days:
            return
        tails = tails_tbl.read(days).drop("epoch")
        tail = F.struct(F.col("tail_ts").alias("ts"), F.col("tail_kp").alias("_kp"),
                        F.col("tail_kt").alias("_kt"), F.col("tail_ks").alias("_ks"))
        series = enrich.broadcast_if_small(
            series.join(tails, ["day", "_kg"], "left")
            .withColumn("_in_order", F.col("tail_ts").isNull() | (F.col("_first") > tail)))

        def of_series(rows: DataFrame, some: DataFrame) -> DataFrame:
            return (rows.withColumns({"day": F.to_date("ts"), "_kg": norm("tag")})
                    .join(some.select("day", "_kg"), ["day", "_kg"], "left_semi").drop("day", "_kg"))

        todo = [d for d in days if d not in _applied_days(groups_tbl, days, epoch_id)]
        if todo:
            in_order = series.where("_in_order").where(F.col("day").isin(todo))
            late = series.where(~F.col("_in_order")).where(F.col("day").isin(todo))
            some_late = not late.isEmpty()
            fresh = of_series(new, in_order) if some_late or todo != days else new
            added = seconds(fresh, "_add", in_order.where(F.col("tail_ts").isNotNull()).select("day", "_kg", "tail_ts"))
            key = ["day", "_kp", "_kg", "_ks"]
            old = (groups_tbl.read(todo)
                   .join(late.select("day", "_kg"), ["day", "_kg"], "left_anti"))
            o, a = old.alias("o"), added.alias("a")
            cond = F.struct(*[F.col(f"o.{k}") for k in key]) == F.struct(*[F.col(f"a.{k}") for k in key])
            merged = o.join(a, cond, "full").select(
                *[F.coalesce(F.col(f"o.{k}"), F.col(f"a.{k}")).alias(k) for k in key[:1]],
                *[F.when(F.col("o.day").isNotNull(), F.col(f"o.{k}")).otherwise(F.col(f"a.{k}"))
                  .alias(k) for k in key[1:]],
                F.least(F.col("o.plant"), F.col("a.plant")).alias("plant"),
                F.least(F.col("o.tag"), F.col("a.tag")).alias("tag"),
                F.least(F.col("o.state"), F.col(f"a.{state}")).alias("state"),
                F.when(F.col("o.secs").isNull() & F.col("a._add").isNull(), None)
                .otherwise(F.coalesce(F.col("o.secs"), F.lit(0)) + F.coalesce(F.col("a._add"), F.lit(0)))
                .cast("long").alias("secs"))
            if some_late:
                stored = (store.readings.read(todo)
                          .select(*schemas.READINGS.fieldNames()[:6]))
                redone = seconds(of_series(monitored(stored), late), "secs")
                merged = merged.unionByName(redone.withColumnRenamed(state, "state"))
            rows = (merged.withColumn("epoch", F.lit(epoch_id).cast("long")))
            groups_tbl.rewrite(rows, groups_tbl.stored_partitions(todo))

        tails_todo = [d for d in days if d not in _applied_days(tails_tbl, days, epoch_id)]
        if tails_todo:
            last = F.when(F.col("tail_ts").isNull() | (F.col("_last") > tail), F.col("_last")) \
                .otherwise(tail)
            moved = series.where(F.col("day").isin(tails_todo)).select(
                "day", "_kg", last.alias("_t")).select(
                "day", "_kg", F.col("_t.ts").alias("tail_ts"), F.col("_t._kp").alias("tail_kp"),
                F.col("_t._kt").alias("tail_kt"), F.col("_t._ks").alias("tail_ks"))
            kept = (tails_tbl.read(tails_todo).drop("epoch")
                    .join(moved.select("day", "_kg"), ["day", "_kg"], "left_anti"))
            tails_tbl.rewrite(kept.unionByName(moved).withColumn("epoch", F.lit(epoch_id).cast("long")),
                              tails_tbl.stored_partitions(tails_todo))

        current = groups_tbl.read(days).select(
            "day", "plant", "tag", F.col("state").alias(state),
            floor_div(F.col("secs"), 60).alias("minutes"))
        report.rewrite(current, report.stored_partitions(days))

    return on_batch


def start_hourly_stream(spark: SparkSession, readings_landing: str, root: str, checkpoint: str,
                        available_now: bool = False,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hourly reading statistics per series, maintained by a streaming
    aggregation with a seven-day watermark on reading time.  Changed windows
    are upserted into ``root/hourly`` (partitioned by day) on every trigger;
    windows older than the watermark leave the state store.  Each raw spelling of
    a series has its own rows there, which ``hourly_view`` adds up, so readings
    are aggregated by hash and no task has to sort them."""
    table = PartitionedTable(spark, f"{root}/hourly", HOURLY, ("day",))
    v = F.when(is_real("value"), F.col("value"))
    stream = (stream_table(spark, readings_landing, schemas.READINGS, max_files_per_trigger)
              .where(F.col("ts").isNotNull())
              .withColumn("_event", F.col("ts").cast("timestamp"))
              .withWatermark("_event", LATENESS))
    agg = (stream.groupBy(F.window("_event", "1 hour").alias("w"), "plant", "type", "tag")
           .agg(F.count(F.lit(1)).alias("readings"),
                F.count(v).alias("value_count"), F.sum(v).alias("value_sum"),
                F.max(v).alias("max_value")))

    def on_batch(df: DataFrame, epoch_id: int) -> None:
        rows = df.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                         "plant", "type", "tag", "readings", "value_count", "value_sum",
                         "max_value")
        rows = rows.withColumn("day", F.to_date("window_start"))
        days = [r[0] for r in rows.select("day").distinct().collect()]
        if not days:
            return
        key = F.struct("window_start", "plant", "type", "tag")
        stored = table.read(days)
        kept = (stored.withColumn("_key", key)
                .join(rows.select(key.alias("_key")), "_key", "left_anti").drop("_key"))
        table.rewrite(kept.unionByName(rows), table.stored_partitions(days))

    writer = (agg.writeStream.outputMode("update").foreachBatch(kept_for(on_batch))
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now).start()


def hourly_view(spark: SparkSession, root: str) -> DataFrame:
    table = PartitionedTable(spark, f"{root}/hourly", HOURLY, ("day",))
    keys = {"_kp": norm("plant"), "_kt": norm("type"), "_kg": norm("tag")}
    return (table.read().groupBy("window_start", *(k.alias(n) for n, k in keys.items()))
            .agg(spelling("plant"), spelling("type"), spelling("tag"), F.sum("readings").alias("readings"),
                 (F.sum("value_sum") / F.sum("value_count")).alias("mean_value"),
                 F.max("max_value").alias("max_value"))
            .drop(*keys))


def start_alarm_feed(spark: SparkSession, readings_landing: str, master: DataFrame,
                     path: str, checkpoint: str, available_now: bool = False,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every monitored reading above its alarm limit to the Parquet
    folder ``path`` as soon as its batch lands.  The file sink's own commit
    log makes each row appear once, also across restarts."""
    stream = stream_table(spark, readings_landing, schemas.READINGS, max_files_per_trigger)
    monitored = enrich.monitored_readings(stream.where(F.col("ts").isNotNull()), master,
                                          keep=["ts", "plant", "type", "tag", "value",
                                                "alert_limit", "batch_id"])
    alarms = monitored.where(exceeds("value", "alert_limit"))
    writer = (alarms.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now).start(path)
