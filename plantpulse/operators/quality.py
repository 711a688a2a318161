"""Data-quality checks on landed tables: missing values, copies, conflicts,
orphans, spelling variants and batch summaries.  All are grouped aggregations
with map-side partial aggregation, so a hot key is combined before it is
shuffled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ..functions.expressions import epoch_micros, from_epoch_minutes, is_real, record_id
from ..functions.text import norm, spelling
from .coding import SERIES, coded, with_texts
from .enrich import broadcast_if_small


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: row count, NULLs and NaNs (0 for non-float
    columns).  Each table is scanned once; the per-column counts are unpivoted."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in df.schema.fields:
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
            if isinstance(f.dataType, (DoubleType, FloatType)):
                aggs.append(F.count_if(F.isnan(f.name)).alias(f"a_{f.name}"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"a_{f.name}"))
        counted = df.agg(*aggs)
        per_column = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     F.col(f"n_{f.name}").alias("null_count"),
                     F.col(f"a_{f.name}").alias("nan_count"))
            for f in df.schema.fields]))
        parts.append(counted.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                                    per_column.alias("c"))
                     .select("table_name", "c.column_name", "rows", "c.null_count", "c.nan_count"))
    return reduce(DataFrame.unionByName, parts)


def exact_duplicates(df: DataFrame, texts: tuple[str, ...] = ()) -> DataFrame:
    """Sets of rows identical in every column (NULL equals NULL, NaN equals
    NaN, text exact), occurring at least twice, with ``copies``.  ``texts`` names
    text columns of few different values, which are grouped as a number."""
    d, words = coded(df, texts) if texts else (df, None)
    found = (d.drop("_series").groupBy(*[c for c in d.columns if c != "_series"])
             .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))
    return (with_texts(found, words) if texts else found).select(*df.columns, "copies")


def _with_series_keys(df: DataFrame, names=SERIES) -> DataFrame:
    return df.withColumns({f"_k{n}": norm(n) for n in names})


def resent_reading_conflicts(readings: DataFrame) -> DataFrame:
    """Readings sent more than once for one sensor and instant, and how much
    the copies disagree.

    Distinct counts multiply the rows they shuffle, so keys that occur once,
    nearly all of them, are left out first, and the readings are shuffled once."""
    d, texts = coded(readings.where(F.col("ts").isNotNull()))
    copies = F.count(F.lit(1)).over(Window.partitionBy("ts", "_series"))
    resent = (d.select("ts", "_series", "_text", "value", "status", "batch_id").repartition("ts", "_series")
              .withColumn("_n", copies).where(F.col("_n") >= 2))
    return (with_texts(resent, texts).groupBy("ts", "_series")
            .agg(spelling("plant"), spelling("type"), spelling("tag"),
                 F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("batch_id").alias("batches"),
                 F.count_distinct("value").alias("distinct_values"),
                 F.count_distinct(norm("status")).alias("distinct_statuses"),
                 F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"))
            .select("ts", "plant", "type", "tag", "copies", "batches", "distinct_values",
                    "distinct_statuses", "first_batch", "last_batch"))


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per (ts, plant, type, tag) key: the latest landed copy; ties go
    to the greatest value (NULL and NaN lowest), then the smallest status with
    NULL first.  Value NaN is output as NULL."""
    d, texts = coded(readings.where(F.col("ts").isNotNull()))
    value = F.when(is_real("value"), F.col("value"))
    latest = Window.partitionBy("ts", "_series").orderBy(
        F.col("landed_at").desc_nulls_first(), F.desc_nulls_last("value"), "status", "_text", "batch_id")
    best = (d.select("ts", "_series", "_text", value.alias("value"), "status", "batch_id", "landed_at")
            .repartition("ts", "_series").withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1))
    return with_texts(best, texts).select("ts", "plant", "type", "tag", "value", "status", "batch_id", "landed_at")


def uid_collisions(readings: DataFrame) -> DataFrame:
    """Record ids held by several readings and how many exact sensors made them."""
    d = readings.withColumn("u_id", record_id()).where(F.col("u_id").isNotNull())
    return (d.groupBy("u_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct("plant", "type", "tag")).alias("sources"))
            .where(F.col("rows") >= 2))


def orphan_tags(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Sensors that send readings but have no master row (NULL type never matches)."""
    m = broadcast_if_small(master.select(norm("type").alias("_ktype"),
                                         norm("tag").alias("_ktag")).distinct())
    d = _with_series_keys(readings, ("type", "tag")).join(m, ["_ktype", "_ktag"], "left_anti")
    return (d.groupBy("_ktype", "_ktag")
            .agg(spelling("type"), spelling("tag"), F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(norm("plant")).alias("plants"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .select("type", "tag", "rows", "plants", "first_ts", "last_ts"))


def master_duplicate_keys(master: DataFrame) -> DataFrame:
    """Master keys (type, tag) held by two or more rows."""
    limit = F.when(is_real("alert_limit"), F.col("alert_limit"))
    whole_row = F.struct(*[F.col(c) for c in master.columns])
    return (_with_series_keys(master, ("type", "tag"))
            .groupBy("_ktype", "_ktag")
            .agg(spelling("type"), spelling("tag"), F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(whole_row).alias("versions"),
                 F.min(limit).alias("min_limit"), F.max(limit).alias("max_limit"))
            .where(F.col("rows") >= 2)
            .select("type", "tag", "rows", "versions", "min_limit", "max_limit"))


def waste_guard_misses(waste: DataFrame) -> DataFrame:
    """Batches carrying waste only under other spellings, so the exact-type
    guard of the month replacement never fires for them."""
    return (waste.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("plant").alias("plants"),
                 F.max(norm("type") == "waste").alias("_loose"),
                 F.max(F.col("type") == "waste").alias("_exact"))
            .where(F.col("_loose") & ~F.coalesce(F.col("_exact"), F.lit(False)))
            .select("batch_id", "rows", "plants"))


def plant_name_mismatches(sources: dict[str, DataFrame], plants: DataFrame) -> DataFrame:
    """Raw plant spellings that are not exactly a plant name, with the plant
    they match ignoring case and trailing spaces."""
    names = plants.select("plant")
    loose = broadcast_if_small(plants.groupBy(norm("plant").alias("_kp"))
                               .agg(F.min("plant").alias("matched_plant")))
    exact = broadcast_if_small(names.select(F.col("plant").alias("_exact")).distinct())
    parts = []
    for source, df in sources.items():
        counted = df.groupBy("plant").agg(F.count(F.lit(1)).alias("rows"))
        unmatched = counted.join(exact, counted["plant"] == exact["_exact"], "left_anti")
        parts.append(unmatched.withColumn("_kp", norm("plant")).join(loose, "_kp", "left")
                     .select(F.lit(source).alias("source"), "plant", "rows", "matched_plant"))
    return reduce(DataFrame.unionByName, parts)


def tag_spelling_variants(readings: DataFrame) -> DataFrame:
    """Raw tag spellings of keys that are spelled more than one way."""
    per_tag = readings.groupBy("tag").agg(F.count(F.lit(1)).alias("rows"))
    per_tag = per_tag.withColumn("tag_key", norm("tag"))
    w = Window.partitionBy("tag_key")
    return (per_tag.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= 2)
            .select("tag_key", "tag", "rows"))


def ingest_batch_summary(readings: DataFrame, waste: DataFrame,
                         master_updates: DataFrame) -> DataFrame:
    """Per ingest cycle: rows landed per table and the worst reading delay."""
    delay = (epoch_micros("landed_at") - epoch_micros("ts")) / F.lit(1_000_000.0)
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    none = F.lit(None).cast("double")
    parts = [
        readings.select("batch_id", one.alias("r"), zero.alias("w"), zero.alias("m"),
                        F.when(F.col("ts").isNotNull(), delay).alias("d")),
        waste.select("batch_id", zero.alias("r"), one.alias("w"), zero.alias("m"), none.alias("d")),
        master_updates.select("batch_id", zero.alias("r"), zero.alias("w"), one.alias("m"),
                              none.alias("d")),
    ]
    return (reduce(DataFrame.unionByName, parts).groupBy("batch_id")
            .agg(F.sum("r").alias("readings_rows"), F.sum("w").alias("waste_rows"),
                 F.sum("m").alias("master_rows"), F.max("d").alias("max_delay_seconds")))


def missed_ingest_cycles(outcomes: DataFrame, readings: DataFrame, waste: DataFrame) -> DataFrame:
    """Unbroken stretches of 10-minute cycles without a logged ingest run, between
    the first and the last that ran, and the rows that landed in them.

    Rows are counted per cycle first; the ordered window then sees one row per
    cycle (about 53,000 a year), however many rows landed.
    """
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    ran = outcomes.where((F.col("job") == "ingest") & F.col("batch_id").isNotNull())
    cycles = (ran.select("batch_id", F.lit(True).alias("ran"), zero.alias("r"), zero.alias("w"))
              .unionByName(readings.select("batch_id", F.lit(False).alias("ran"), one.alias("r"), zero.alias("w")))
              .unionByName(waste.select("batch_id", F.lit(False).alias("ran"), zero.alias("r"), one.alias("w")))
              .groupBy("batch_id").agg(F.max("ran").alias("ran"), F.sum("r").alias("r"), F.sum("w").alias("w")))
    run_id = F.when(F.col("ran"), F.col("batch_id"))
    before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    missed = ~F.col("ran")
    return (cycles.withColumn("_after", F.last(run_id, ignorenulls=True).over(before))
            .where(F.col("_after").isNotNull()).groupBy("_after")
            .agg(F.max(run_id).alias("_until"), F.sum(F.when(missed, F.col("r")).otherwise(0)).alias("readings_rows"),
                 F.sum(F.when(missed, F.col("w")).otherwise(0)).alias("waste_rows"))
            .where(F.col("_until") - F.col("_after") > 1)
            .select((F.col("_after") + 1).alias("first_batch"), (F.col("_until") - 1).alias("last_batch"),
                    from_epoch_minutes((F.col("_after") + 1) * 10).alias("starts_at"),
                    (F.col("_until") - F.col("_after") - 1).alias("cycles"), "readings_rows", "waste_rows"))


def incremental_report_days(readings: DataFrame) -> DataFrame:
    """Per ingest batch, the report days its readings touch."""
    return (readings.where(F.col("ts").isNotNull())
            .groupBy("batch_id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.max("ts").alias("last_ts")))


REASONS = ("null_ts", "null_plant", "null_type")


def validation_reason():
    """The first failing check of a landed reading, or NULL when it passes."""
    return (F.when(F.col("ts").isNull(), F.lit("null_ts"))
            .when(F.col("plant").isNull(), F.lit("null_plant"))
            .when(F.col("type").isNull(), F.lit("null_type")))


def split_valid(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows unchanged, failing rows with ``reason`` first)."""
    d = readings.withColumn("reason", validation_reason())
    failing = d.where(F.col("reason").isNotNull()).select("reason", *readings.columns)
    passing = d.where(F.col("reason").isNull()).select(*readings.columns)
    return passing, failing
