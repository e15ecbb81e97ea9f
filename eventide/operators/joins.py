"""Joins between event streams, and between events and slowly changing tables.

* window joins pair rows of the same key in the same (tumbling or sliding)
  window: both sides get their window start, then an equi-join on
  ``(key, window_start)``, so a busy key is spread over its windows;
* the interval join is a band join: the right side is bucketed by time and
  each left row probes the one or two buckets its range touches, which
  turns a range condition into an equi-join on ``(key, bucket)``;
* the session join sessionizes the union of both inputs and equi-joins on
  ``(key, session_start)``;
* pair matching is a sequential one-to-one matcher re-expressed with
  window functions (runs of alternating sides);
* as-of lookups turn a change stream into validity ranges and range-join
  against them, broadcasting the ranges only after checking their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.functions.durations import micros
from eventide.operators import running
from eventide.operators.windows import session_ids, sliding, tumbling

#: Rows of one side of a session that are paired in one block.
SESSION_BLOCK = 2_000


def window_join(left: DataFrame, right: DataFrame, key: str, left_time, right_time, size,
                how: str = "inner") -> DataFrame:
    """Pair rows with equal ``key`` in the same tumbling window.

    ``how='left'`` keeps left rows without a partner once, padded with
    nulls.  Output keeps both sides' columns plus ``window_start``.
    """
    lw = tumbling(left, left_time, size).drop("window_end")
    rw = tumbling(right, right_time, size).drop("window_end")
    return lw.join(rw, [key, "window_start"], how)


def sliding_window_join(left: DataFrame, right: DataFrame, key: str, left_time, right_time,
                        size, slide) -> DataFrame:
    """One output row per pair with equal ``key`` and per sliding window holding both."""
    lw = sliding(left, left_time, size, slide).drop("window_end")
    rw = sliding(right, right_time, size, slide).drop("window_end")
    return lw.join(rw, [key, "window_start"], "inner")


def interval_join(left: DataFrame, right: DataFrame, key: str, left_us: Column, right_us: Column,
                  lower, upper) -> DataFrame:
    """Pairs with equal ``key`` and ``l + lower <= r <= l + upper`` (both inclusive).

    Adds ``__l_us`` and ``__r_us`` (dropped by callers after use).
    """
    lo, hi = micros(lower), micros(upper)
    width = max(hi - lo, 1)
    lb = left.withColumn("__l_us", left_us)
    rb = right.withColumn("__r_us", right_us)
    rb = rb.withColumn("__b", F.floor(F.col("__r_us") / F.lit(width)).cast("bigint"))
    first = F.floor((F.col("__l_us") + F.lit(lo)) / F.lit(width)).cast("bigint")
    last = F.floor((F.col("__l_us") + F.lit(hi)) / F.lit(width)).cast("bigint")
    lb = lb.withColumn("__b", F.explode(F.sequence(first, last)))
    cond = [lb[key] == rb[key], lb["__b"] == rb["__b"],
            rb["__r_us"] >= lb["__l_us"] + F.lit(lo), rb["__r_us"] <= lb["__l_us"] + F.lit(hi)]
    return lb.join(rb, cond, "inner").drop(rb[key]).drop(lb["__b"]).drop(rb["__b"])


def sessionize(df: DataFrame, keys: list[str], time_us: Column, gap,
               start: str = "session_start_us", hot_key_rows: int = running.HOT_KEY_ROWS) -> DataFrame:
    """Tag each row with the start (microseconds) of its key's session.

    Consecutive rows of a key at most ``gap`` apart share a session.  When
    no key has more than ``hot_key_rows`` rows each key is windowed in one
    task; otherwise the sessions come from
    :func:`eventide.operators.windows.session_ids` (chunked scans over
    distinct times), so a hot key runs in many tasks.
    """
    gap_us = micros(gap)
    rows, largest = running.key_rows(df, keys)
    if largest <= hot_key_rows:
        d = running.in_bounded_tasks(df.withColumn("__t", time_us), keys, rows)
        w = Window.partitionBy(*keys).orderBy("__t")
        new = F.coalesce((F.col("__t") - F.lag("__t").over(w) > F.lit(gap_us)), F.lit(True))
        d = d.withColumn("__start", F.when(new, F.col("__t")))
        d = d.withColumn(start, F.max("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        return d.drop("__t", "__start")
    tagged = session_ids(df, keys, time_us, time_us + F.lit(gap_us))
    return tagged.withColumnRenamed("__sstart", start).drop("__t", "__sid")


def session_join(left: DataFrame, right: DataFrame, key: str, left_us: Column, right_us: Column,
                 gap, hot_key_rows: int = running.HOT_KEY_ROWS, block: int = SESSION_BLOCK) -> DataFrame:
    """Pairs of a left and a right row of one key in the same session.

    Sessions are formed over both inputs together.  A session with more than ``block``
    rows of a side is cut into blocks, and each two blocks meet under a key of their
    own, so the pairs of a very busy session are made by many tasks.  Both inputs must share
    the column ``__row`` (a struct with the side's own fields) and ``key``.
    Returns ``key, session_start_us, left, right``.
    """
    lt, rt = left.schema["__row"].dataType, right.schema["__row"].dataType
    both = (left.select(F.col(key), left_us.alias("__t"), F.lit(0).alias("__side"),
                        F.col("__row").alias("__l"), F.lit(None).cast(rt).alias("__r"))
            .unionByName(right.select(F.col(key), right_us.alias("__t"), F.lit(1).alias("__side"),
                                      F.lit(None).cast(lt).alias("__l"), F.col("__row").alias("__r"))))
    s = sessionize(both, [key], F.col("__t"), gap, hot_key_rows=hot_key_rows)
    session = [key, "session_start_us"]
    busy = s.groupBy(*session).agg(*[F.ceil(F.count_if(F.col("__side") == i) / block).cast("int").alias(n)
                                     for i, n in enumerate(("__m", "__n"))]).where("__m > 0 AND __n > 0 AND __m + __n > 2")
    dealt = s.join(busy, session, "left").withColumns({n: F.coalesce(n, F.lit(1)) for n in ("__m", "__n")})
    own = F.xxhash64("__l", "__r")
    ls = dealt.where(F.col("__side") == 0).select(*session, F.col("__l").alias("left"), F.pmod(own, "__m").cast("int").alias("__i"),
                                                  F.explode(F.sequence(F.lit(1), "__n")).alias("__j"))
    rs = dealt.where(F.col("__side") == 1).select(*session, F.col("__r").alias("right"), F.explode(F.sequence(F.lit(0), F.col("__m") - 1)).alias("__i"),
                                                  (F.pmod(own, "__n") + 1).cast("int").alias("__j"))
    met, rows = [*session, "__i", "__j"], both.count()
    ls, rs = (running.in_bounded_tasks(side, met, rows) for side in (ls, rs))
    return ls.join(rs, met, "inner").drop("__i", "__j")


def pair_match(left: DataFrame, right: DataFrame, keys: list[str], seq: str,
               chunk_rows: int = running.DEFAULT_CHUNK_ROWS,
               hot_key_rows: int = running.HOT_KEY_ROWS) -> DataFrame:
    """One-to-one matching of left and right rows per key in ``seq`` order.

    A key holds at most one waiting row.  An arriving row consumes the
    waiting row of the other side (a pair), or else waits, replacing a
    waiting row of its own side.  Equivalently: cut each key's rows into
    runs, a new run starting wherever a row has the same side as the row
    before it; inside a run sides alternate and positions (1, 2), (3, 4),
    ... pair up; a run's odd last row waits.  Since sides alternate, a row
    opens a pair exactly when its side is its run's first side and the
    next row has the other side.

    When no key has more than ``hot_key_rows`` rows, each key's rows are
    windowed in one task.  Otherwise ``seq`` (a dense rising integer) is cut
    into chunks of ``chunk_rows`` and the previous and next rows and each
    run's first side come from chunked scans
    (:mod:`eventide.operators.running`), so a key holding a large share of
    the rows still runs in many tasks.

    Both inputs carry ``keys``, ``seq`` and a struct column ``__row``.
    Returns ``(pairs, waiting)``: pairs have ``keys, left, right``; waiting
    rows (still unmatched at the end) have ``keys, side, row``.
    """
    tagged = (left.select(*keys, F.col(seq).alias("__seq"), F.lit("left").alias("__side"), "__row")
              .unionByName(right.select(*keys, F.col(seq).alias("__seq"), F.lit("right").alias("__side"), "__row")))
    starts_run = F.coalesce(F.col("__side") == F.col("__prev.__side"), F.lit(True))
    run_first = F.when(starts_run, F.struct(F.col("__seq"), F.col("__side")))
    if running.largest_key_rows(tagged, keys) <= hot_key_rows:
        w = Window.partitionBy(*keys).orderBy("__seq")
        packed = F.struct("__side", "__row")
        d = tagged.withColumn("__prev", F.lag(packed).over(w)).withColumn("__next", F.lead(packed).over(w))
        d = d.withColumn("__run_first", F.max(run_first).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    else:
        chunk = running.chunk_of(F.col("__seq"), chunk_rows)
        d = running.neighbors(tagged, keys, "__seq", chunk, ["__side", "__row"])
        d = running.prefix_aggregate(d, keys, [F.col("__seq")], chunk, {"__run_first": ("max", run_first)})
    opens = F.col("__side") == F.col("__run_first.__side")
    firsts = d.where(opens & F.col("__next").isNotNull() & (F.col("__next.__side") != F.col("__side")))
    pairs = firsts.select(
        *keys,
        F.when(F.col("__side") == "left", F.col("__row")).otherwise(F.col("__next.__row")).alias("left"),
        F.when(F.col("__side") == "left", F.col("__next.__row")).otherwise(F.col("__row")).alias("right"))
    waiting = (d.where(F.col("__next").isNull() & opens)
                .select(*keys, F.col("__side").alias("side"), F.col("__row").alias("row")))
    return pairs, waiting


def validity_ranges(changes: DataFrame, key: str, time_col: str, tie_col: str) -> DataFrame:
    """Turn a change stream into ``[valid_from, valid_to)`` ranges per key.

    Among changes at the same time the one with the largest ``tie_col``
    wins; the others get empty ranges.  ``valid_to`` is null for the
    latest change of a key.  Adds ``__from_us`` and ``__to_us``.
    """
    w = Window.partitionBy(key).orderBy(F.col(time_col), F.col(tie_col))
    t = F.unix_micros(F.col(time_col))
    return (changes.withColumn("__from_us", t)
                   .withColumn("__to_us", F.lead(t).over(w))
                   .withColumn("__first_us", F.min(t).over(Window.partitionBy(key))))


def asof_lookup(events: DataFrame, ranges: DataFrame, key: str, at_us: Column, how: str = "left",
                value_cols: list[str] | None = None, wait_for_first: bool = False) -> DataFrame:
    """Attach the change in effect at ``at_us`` for each event's ``key``.

    ``ranges`` comes from :func:`validity_ranges`.  A change is in effect
    from its own time (inclusive) until the next change (exclusive).  With
    ``wait_for_first`` an event earlier than its key's first change is
    looked up at that first change instead (it waits for it); the lookup
    time is returned as ``__at``.
    """
    value_cols = value_cols or []
    # Whether the ranges are broadcast is left to Spark, which knows their bytes.
    r = ranges.select(F.col(key).alias("__k"), "__from_us", "__to_us", "__first_us", *value_cols)
    e = events.withColumn("__t", at_us)
    at = F.greatest(e["__t"], r["__first_us"]) if wait_for_first else e["__t"]
    cond = [e[key] == r["__k"], r["__from_us"] <= at, r["__to_us"].isNull() | (at < r["__to_us"])]
    out = e.join(r, cond, how)
    if wait_for_first:
        out = out.withColumn("__at", F.greatest(F.col("__t"), F.col("__first_us")))
    return out.drop("__k", "__from_us", "__to_us", "__first_us", "__t")


def broadcast_list(rows: DataFrame, values: DataFrame, value_col: str, name: str) -> DataFrame:
    """Attach the whole sorted, distinct list of ``value_col`` to every row.

    The list is computed once as a scalar subquery (one aggregate row, its
    size the number of distinct values) and added as a constant column, so
    no join is needed.
    """
    lst = values.select(value_col).distinct().agg(
        F.coalesce(F.array_sort(F.collect_list(value_col)), F.array().cast("array<string>")).alias(name))
    return rows.withColumn(name, lst.scalar())
