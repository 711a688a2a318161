"""Previous and next rows in the order of a series, without one task per series.

A series (one tag on one day, one plant's sensor, ...) can hold a large share
of all rows.  A window partitioned by the series alone would put all of it in
one task.  Instead rows are cut into fixed time buckets: the window runs per
(series, bucket), and the first and last rows of each bucket take their
neighbours from a per-bucket summary (its smallest and largest ordering key),
whose own window per series has only one row per bucket.  The summary is
pre-aggregated before its shuffle, so only the rows themselves are shuffled in
full; the summary and the rows meet in a join on the window's own partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import MICROS_PER_SECOND, epoch_micros, floor_div

BUCKET_CONF = "plantpulse.sequence.bucketSeconds"


def bucket_seconds_for(df: DataFrame, default: int) -> int:
    return int(df.sparkSession.conf.get(BUCKET_CONF, str(default)))


def neighbours(df: DataFrame, series: list[str | Column], ts: str, order: list[str],
               bucket_seconds: int, prev: bool = True, next_: bool = False,
               ts_only: bool = False, keep_bucket: bool = False) -> DataFrame:
    """Add ``_prev`` and/or ``_next``: the ordering key of the previous / next row
    of the same series, as a struct with fields ``ts`` and each of ``order``
    (with ``ts_only``, the struct holds just ``ts``, and the bucket summary is a
    plain min / max of the time).  ``keep_bucket`` keeps the series struct
    ``_sk``, the bucket ``_b`` and the row's own ordering key ``_o``, for a
    further window on the same partitioning.

    Rows are ordered by ``ts`` then ``order``, ascending with NULLs first;
    ``ts`` must not be NULL.  Rows whose ordering keys are all equal are
    interchangeable, so their neighbours are well defined.  ``series`` columns
    may be NULL; NULL is a series value of its own.
    """
    okey = F.struct(F.col(ts).alias("ts"), *([] if ts_only else [F.col(c).alias(c) for c in order]))
    skey = F.struct(*[F.col(c) if isinstance(c, str) else c for c in series])
    bucket = floor_div(epoch_micros(ts), bucket_seconds * MICROS_PER_SECOND)
    d = df.withColumns({"_sk": skey, "_b": bucket, "_o": okey})

    w = Window.partitionBy("_sk", "_b").orderBy(ts, *order)
    inside = {}
    if prev:
        inside["_p_in"] = F.lag("_o").over(w)
    if next_:
        inside["_n_in"] = F.lead("_o").over(w)
    rows = d.withColumns(inside)

    ws = Window.partitionBy("_sk").orderBy("_b")
    if ts_only:
        summary = (d.groupBy("_sk", "_b")
                   .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
                   .withColumns({"_first": F.struct(F.col("_first").alias("ts")),
                                 "_last": F.struct(F.col("_last").alias("ts"))}))
    else:
        summary = d.groupBy("_sk", "_b").agg(F.min("_o").alias("_first"), F.max("_o").alias("_last"))
    edges = []
    if prev:
        edges.append(F.lag("_last").over(ws).alias("_p_b"))
    if next_:
        edges.append(F.lead("_first").over(ws).alias("_n_b"))
    summary = summary.select("_sk", "_b", *edges)

    out = rows.join(summary, ["_sk", "_b"], "left")
    cols = {}
    if prev:
        cols["_prev"] = F.coalesce("_p_in", "_p_b")
    if next_:
        cols["_next"] = F.coalesce("_n_in", "_n_b")
    out = out.withColumns(cols).drop("_p_in", "_p_b", "_n_in", "_n_b")
    return out if keep_bucket else out.drop("_sk", "_b", "_o")
