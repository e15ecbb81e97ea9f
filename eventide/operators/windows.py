"""Event-time windows: tumbling, offset, sliding, session and global.

Window assignment is integer arithmetic on microseconds, so it is exact,
runs inside whole-stage code generation, and handles times before the
epoch and slides larger than the size.  Aggregation is then an ordinary
``groupBy`` with partial (map-side) aggregation, so a hot key is combined
inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.durations import micros
from eventide.operators import running


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(x: Column, d: int) -> Column:
    """Floor division of a BIGINT column by a positive constant."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


def window_start_micros(time_us: Column, size_us: int, offset_us: int = 0) -> Column:
    """Start of the tumbling window holding ``time_us``.

    ``start = t - ((t - offset) mod size)`` with a non-negative modulus, so
    every start equals ``offset`` modulo ``size``.
    """
    return time_us - F.pmod(time_us - F.lit(offset_us % size_us), F.lit(size_us))


def tumbling(df: DataFrame, time_col, size, offset=0,
             start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Add the half-open tumbling window ``[start, end)`` of each row.

    ``offset`` shifts the boundaries; only ``offset mod size`` matters.
    """
    size_us, off_us = micros(size), micros(offset)
    t = F.unix_micros(_col(time_col))
    s = window_start_micros(t, size_us, off_us)
    return (df.withColumn(start, F.timestamp_micros(s))
              .withColumn(end, F.timestamp_micros(s + F.lit(size_us))))


def sliding(df: DataFrame, time_col, size, slide,
            start: str = "window_start", end: str = "window_end") -> DataFrame:
    """One row per sliding window ``[k*slide, k*slide + size)`` holding the row.

    A row belongs to ``size / slide`` windows when the slide divides the
    size; when the slide is larger than the size, rows in the gaps belong
    to none and are dropped.
    """
    size_us, slide_us = micros(size), micros(slide)
    t = F.unix_micros(_col(time_col))
    k_hi = _floor_div(t, slide_us)
    k_lo = _floor_div(t - F.lit(size_us), slide_us) + F.lit(1)
    # sequence() needs lo <= hi; rows in a gap (slide > size) get an empty range.
    out = (df.withColumn("__k", F.explode(F.sequence(k_lo, F.greatest(k_lo, k_hi))))
             .where(F.col("__k") <= k_hi))
    s = F.col("__k") * F.lit(slide_us)
    return (out.withColumn(start, F.timestamp_micros(s))
               .withColumn(end, F.timestamp_micros(s + F.lit(size_us)))
               .drop("__k"))


def session_windows(df: DataFrame, keys: list[str], time_col, gap,
                    start: str = "session_start", end: str = "session_end") -> DataFrame:
    """Tag each row with its session: rows of a key at most ``gap`` apart merge.

    Rows exactly ``gap`` apart share a session; a session ends at its last
    time + gap.  Sessions come from :func:`session_ids`; each session's
    last time is one aggregate row per session, joined back.
    """
    gap_us = micros(gap)
    t = F.unix_micros(_col(time_col))
    tagged = session_ids(df, keys, t, t + F.lit(gap_us))
    last = tagged.groupBy(*keys, "__sid").agg(F.max("__t").alias("__last"))
    return (tagged.join(last, [*keys, "__sid"])
                  .withColumn(start, F.timestamp_micros("__sstart"))
                  .withColumn(end, F.timestamp_micros(F.col("__last") + F.lit(gap_us)))
                  .drop("__t", "__sid", "__sstart", "__last"))


# Event time covered by one chunk of the session scans.
SESSION_CHUNK_US = 86_400_000_000


def session_ids(df: DataFrame, keys: list[str], t_us: Column, reach_us: Column,
                chunk_us: int = SESSION_CHUNK_US) -> DataFrame:
    """Add ``__t``, ``__sid`` (each key's session number) and ``__sstart`` to every row.

    A row covers ``[t, reach]``; a row whose time is later than the reach
    of every earlier row of its key opens a session (rows exactly at the
    reach join it).  The work runs on the distinct ``(key, time)`` pairs,
    so tied rows always share a session, and both scans (the reach before
    each time and the running count of openings) are chunked by event
    time: a key holding a large share of the rows spreads over as many
    tasks as it has days of data.  Keys must not be null.
    """
    d = df.withColumn("__t", t_us).withColumn("__reach", reach_us)
    times = d.groupBy(*keys, "__t").agg(F.max("__reach").alias("__reach"))
    chunk = F.floor(F.col("__t") / F.lit(chunk_us)).cast("bigint")
    times = running.prefix_aggregate(times, keys, [F.col("__t")], chunk,
                                     {"__before": ("max", F.col("__reach"))}, inclusive=False)
    opens = (F.col("__before").isNull() | (F.col("__t") > F.col("__before"))).cast("bigint")
    times = running.prefix_aggregate(times.withColumn("__open", opens), keys, [F.col("__t")], chunk, {
        "__sid": ("sum", F.col("__open")),
        "__sstart": ("max", F.when(F.col("__open") == 1, F.col("__t")))})
    return d.drop("__reach").join(times.select(*keys, "__t", "__sid", "__sstart"), [*keys, "__t"])


def session_summary(df: DataFrame, keys: list[str], time_col, gap,
                    aggs: dict[str, Column], chunk_us: int = SESSION_CHUNK_US,
                    hot_key_rows: int = running.HOT_KEY_ROWS) -> DataFrame:
    """One row per key and session with the named ``aggs``.

    Rows of a key whose times are at most ``gap`` apart share a session
    (rows exactly one gap apart merge); a session runs from its first time
    to its last time plus ``gap``.  ``gap`` is a duration, or a column of
    microseconds giving each row its own gap (dynamic sessions): a row
    covers ``[t, t + gap]``, a row inside an earlier row's cover joins its
    session, and the session ends at the largest ``t + gap``.  Sessions
    When no key has more than ``hot_key_rows`` rows this is Spark's own
    ``session_window`` aggregation (each key sorted in one task); beyond
    that, sessions come from :func:`session_ids`, so a hot key runs in many
    tasks, and the per-session aggregation combines inside each task
    before the shuffle.
    """
    rows, largest = running.key_rows(df, keys)
    if largest <= hot_key_rows:
        gap_arg = F.concat(gap.cast("string"), F.lit(" microseconds")) if isinstance(gap, Column) \
            else f"{micros(gap)} microseconds"
        sw = F.session_window(_col(time_col), gap_arg)
        return (running.in_bounded_tasks(df, keys, rows).groupBy(*keys, sw.alias("__s"))
                  .agg(*[c.alias(n) for n, c in aggs.items()])
                  .select(*keys, F.col("__s.start").alias("session_start"),
                          F.col("__s.end").alias("session_end"), *aggs.keys()))
    gap_us = gap if isinstance(gap, Column) else F.lit(micros(gap))
    t = F.unix_micros(_col(time_col))
    d = df.withColumn("__gap", gap_us.cast("bigint"))
    tagged = session_ids(d, keys, t, t + F.col("__gap"), chunk_us)
    out = tagged.groupBy(*keys, "__sid").agg(
        F.min("__t").alias("__start"), F.max(F.col("__t") + F.col("__gap")).alias("__end"),
        *[c.alias(n) for n, c in aggs.items()])
    return out.select(*keys, F.timestamp_micros("__start").alias("session_start"),
                      F.timestamp_micros("__end").alias("session_end"), *aggs.keys())
