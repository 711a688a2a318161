"""The sensor master over time: landed updates applied by key, the versioned
history of every key, and joins to the version valid at a reading's time.

The master has one row per sensor and does not grow with the readings, so the
windows here run over small data; the readings side is only ever joined to a
broadcast of the versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import is_monitored_subtype, nan_to_null
from ..functions.text import norm
from .enrich import broadcast_if_small

MASTER_COLS = ["type", "tag", "sub_type", "alert_limit", "unit", "description"]


def master_key() -> F.Column:
    """Key (type, tag) ignoring case and trailing spaces; NULL type is a value."""
    return F.struct(norm("type").alias("t"), norm("tag").alias("g"))


def accepted_updates(updates: DataFrame) -> DataFrame:
    """Distinct update rows, without landings of a key whose rows at one
    ``landed_at`` disagree (those go to the quarantine)."""
    distinct = updates.select("batch_id", "landed_at", *MASTER_COLS).distinct().withColumn("_key", master_key())
    w = Window.partitionBy("_key", "landed_at")
    return (distinct.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") == 1)
            .drop("_n"))


def quarantined_updates(updates: DataFrame) -> DataFrame:
    """Update rows left out because their key landed differing rows at one instant."""
    distinct = updates.select("batch_id", "landed_at", *MASTER_COLS).distinct().withColumn("_key", master_key())
    w = Window.partitionBy("_key", "landed_at")
    return (distinct.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") > 1)
            .drop("_n", "_key").withColumn("alert_limit", nan_to_null("alert_limit")))


def upsert_master(master: DataFrame, updates: DataFrame) -> DataFrame:
    """The master after all accepted updates: a key's latest landing replaces all
    its stored rows with that one row; keys never updated keep their rows as
    stored, duplicates included.  ``alert_limit`` NaN becomes NULL."""
    latest = (accepted_updates(updates).groupBy("_key")
              .agg(F.max_by(F.struct(*MASTER_COLS), F.col("landed_at")).alias("r"))
              .select("_key", *[F.col(f"r.{c}").alias(c) for c in MASTER_COLS]))
    kept = (master.withColumn("_key", master_key())
            .join(latest.select("_key"), "_key", "left_anti").select(*MASTER_COLS))
    out = kept.unionByName(latest.select(*MASTER_COLS))
    return out.withColumn("alert_limit", nan_to_null("alert_limit"))


def master_history(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each key with ``valid_from`` / ``valid_to``.

    Stored master rows are initial versions (``valid_from`` NULL); each
    accepted update row is a version from its ``landed_at``.  A version ends
    when the key's next version lands; several initial rows of a key all end
    at its first update.
    """
    initial = (master.select(*MASTER_COLS).distinct()
               .select(*MASTER_COLS, F.lit(None).cast("timestamp_ntz").alias("valid_from"))
               .withColumn("_key", master_key()))
    changes = accepted_updates(updates).select(*MASTER_COLS, F.col("landed_at").alias("valid_from"),
                                              "_key")
    versions = initial.unionByName(changes)
    w = Window.partitionBy("_ek").orderBy(F.col("_ef").asc_nulls_first())
    ends = (versions.select(F.col("_key").alias("_ek"), F.col("valid_from").alias("_ef"))
            .distinct().withColumn("valid_to", F.lead("_ef").over(w)))
    cond = (F.col("_key") == F.col("_ek")) & F.col("valid_from").eqNullSafe(F.col("_ef"))
    return (versions.join(ends, cond, "inner")
            .select("type", "tag", "sub_type", nan_to_null("alert_limit").alias("alert_limit"),
                    "unit", "description", "valid_from", "valid_to"))


def asof_monitored(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Readings joined to the master versions of their key valid at ``ts``
    (``valid_from`` NULL or at most ts, ``valid_to`` NULL or after ts), kept
    where that version's sub-type is monitored.  The versions are a small
    broadcast; the range condition is evaluated inside the hash join."""
    v = history.where(is_monitored_subtype("sub_type")).select(
        norm("type").alias("_jt"), norm("tag").alias("_jg"),
        F.col("alert_limit").alias("_limit"), "valid_from", "valid_to")
    v = broadcast_if_small(v)
    r = readings.where(F.col("ts").isNotNull()).withColumns({"_jt": norm("type"),
                                                             "_jg": norm("tag")})
    cond = ((r["_jt"] == v["_jt"]) & (r["_jg"] == v["_jg"])
            & (v["valid_from"].isNull() | (v["valid_from"] <= r["ts"]))
            & (v["valid_to"].isNull() | (v["valid_to"] > r["ts"])))
    return r.join(v, cond, "inner").select(*readings.columns, F.col("_limit").alias("alert_limit"))


def asof_exceedance_counts(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Daily readings and exceedances per plant and tag using the master
    version valid when each reading was taken."""
    from .stats import exceedance_totals
    d = asof_monitored(readings, history).withColumns(
        {"day": F.to_date("ts"), "_kp": norm("plant"), "_kg": norm("tag")})
    return exceedance_totals(d)
