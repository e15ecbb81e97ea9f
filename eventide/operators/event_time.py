"""Event-time progress over arrival order: watermarks, lateness and alerts.

A bounded-delay watermark seen by the row at arrival position ``i`` is
``max(event time of rows before i) - delay``.  That is an exclusive
running maximum over the global arrival order, computed with the chunked
prefix scan of :mod:`eventide.operators.running`, so no step needs the
whole input in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.durations import micros
from eventide.operators.running import prefix_aggregate
from eventide.operators.windows import window_start_micros


def with_watermark(df: DataFrame, time_us: Column, order: list[Column], chunk: Column,
                   delay, name: str = "watermark_us") -> DataFrame:
    """Add the watermark (microseconds) each row sees on arrival; null for the first row."""
    out = prefix_aggregate(df, [], order, chunk, {"__maxt": ("max", time_us)}, inclusive=False)
    return out.withColumn(name, F.col("__maxt") - F.lit(micros(delay))).drop("__maxt")


def classify_lateness(df: DataFrame, time_us: Column, order: list[Column], chunk: Column,
                      delay, size, allowed=0) -> DataFrame:
    """Label rows ``on_time``, ``late`` (within ``allowed`` lateness) or ``too_late``.

    A row's window is the epoch-aligned tumbling window of ``size`` holding
    its time; its last instant ``e`` is the window end minus 1 millisecond.
    The row is on time when ``e`` is above the watermark, late when
    ``e + allowed`` is, and too late otherwise.  Adds ``window_start``,
    ``window_end`` and ``status``.
    """
    size_us, allowed_us = micros(size), micros(allowed)
    d = df.withColumn("__t", time_us)
    d = with_watermark(d, F.col("__t"), order, chunk, delay, "__wm")
    start = window_start_micros(F.col("__t"), size_us)
    last = start + F.lit(size_us - 1000)
    wm = F.col("__wm")
    status = (F.when(wm.isNull() | (last > wm), F.lit("on_time"))
               .when(last + F.lit(allowed_us) > wm, F.lit("late"))
               .otherwise(F.lit("too_late")))
    return (d.withColumn("window_start", F.timestamp_micros(start))
             .withColumn("window_end", F.timestamp_micros(start + F.lit(size_us)))
             .withColumn("status", status)
             .drop("__t", "__wm"))


def drop_late(df: DataFrame, time_us: Column, order: list[Column], chunk: Column,
              delay, size) -> DataFrame:
    """Keep rows whose window is still open when they arrive."""
    return (classify_lateness(df, time_us, order, chunk, delay, size)
            .where(F.col("status") == "on_time").drop("status"))


def marker_progress(df: DataFrame, time_us: Column, is_marker: Column, order: list[Column],
                    chunk: Column) -> DataFrame:
    """Event-time progress advanced only by marker rows.

    ``progress`` is the largest event time among marker rows at or before
    each row in arrival order (null before the first marker); it never
    decreases.
    """
    d = df.withColumn("is_marker", F.coalesce(is_marker, F.lit(False)))
    out = prefix_aggregate(d, [], order, chunk,
                           {"__p": ("max", F.when(F.col("is_marker"), time_us))})
    return out.withColumn("progress", F.timestamp_micros(F.col("__p"))).drop("__p")


def inactivity_alerts(df: DataFrame, keys: list[str], time_us: Column, tie: Column,
                      chunk_us: int, timeout) -> DataFrame:
    """One alert per row after which its key stays silent for ``timeout``.

    Each key's rows are sorted by time (then ``tie``); the k-th row carries
    the cumulative count k, never reset.  A row raises an alert when the
    key's next row is more than ``timeout`` later, or when it is the key's
    last row.  Output: ``keys, alert_us, count``.
    """
    t_us = micros(timeout)
    d = df.withColumn("__t", time_us).withColumn("__tie", tie)
    fwd_chunk = F.floor(F.col("__t") / F.lit(chunk_us)).cast("bigint")
    d = prefix_aggregate(d, keys, [F.col("__t"), F.col("__tie")], fwd_chunk,
                         {"count": ("sum", F.lit(1).cast("bigint"))})
    # The next row's time is the minimum over the rows after this one:
    # a prefix over the reversed order.
    d = prefix_aggregate(d, keys, [F.col("__t").desc(), F.col("__tie").desc()], -fwd_chunk,
                         {"__next": ("min", F.col("__t"))}, inclusive=False)
    alert = F.col("__next").isNull() | (F.col("__next") > F.col("__t") + F.lit(t_us))
    return d.where(alert).select(*keys, (F.col("__t") + F.lit(t_us)).alias("alert_us"), "count")
