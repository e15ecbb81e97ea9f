"""Jobs over the behaviour records (``user_behavior``).

Each job is a function of ``(spark, data_dir)`` that reads the raw tables
below ``data_dir`` and returns the result DataFrame.  The ``*_SQL``
constants state the same results in plain SQL over tables of the same
names; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.window import Window

from eventide.functions import recordio
from eventide.functions.durations import micros
from eventide.functions.time import format_in_zone, iso_with_offset
from eventide.operators import custom, event_time, joins, ranking, routing, running, windows
from eventide.session import stable_work_dir, work_dir
from eventide.sources import files, tables
from eventide.streaming import windowed

# ---------------------------------------------------------------- hot items

HOT_ITEMS_SQL = """
WITH views AS (
  SELECT item_id, ts * 1000000 AS t FROM user_behavior WHERE behavior = 'pv'),
c AS (
  SELECT ((t - (t % 300000000 + 300000000) % 300000000) + i * 300000000) AS end_us,
         item_id, count(*) AS view_count
  FROM views, range(1, 13) r(i)
  GROUP BY 1, 2)
SELECT make_timestamp(end_us) AS window_end, item_id, view_count,
       CAST(row_number() OVER (PARTITION BY end_us ORDER BY view_count DESC, item_id) AS INT) AS rank
FROM c QUALIFY rank <= 3
"""


def hot_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top 3 viewed items per 60-minute window sliding by 5 minutes, written as Parquet and returned from there."""
    folder = out_dir or f"{work_dir(spark, 'hot_items')}/rankings"
    ranking.hot_items(tables.user_behavior(spark, data_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


HOT_ITEMS_REPORT_SQL = """
WITH views AS (
  SELECT item_id, ts * 1000000 AS t FROM user_behavior WHERE behavior = 'pv'),
c AS (
  SELECT ((t - (t % 300000000 + 300000000) % 300000000) + i * 300000000) AS end_us,
         item_id, count(*) AS view_count
  FROM views, range(1, 13) r(i)
  GROUP BY 1, 2),
r AS (
  SELECT end_us, item_id, view_count,
         row_number() OVER (PARTITION BY end_us ORDER BY view_count DESC, item_id) AS rank
  FROM c QUALIFY rank <= 3)
SELECT make_timestamp(end_us) AS window_end,
       repeat('=', 36) || chr(10) || 'time: ' || strftime(make_timestamp(end_us), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || rank || ':  item=' || item_id || '  views=' || view_count || chr(10), '' ORDER BY rank)
       || repeat('=', 36) || chr(10) || chr(10) AS report
FROM r GROUP BY end_us
"""


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's top-3 ranking as one multi-line text report."""
    ranked = hot_items(spark, data_dir)
    text = format_in_zone(spark, F.col("window_end"), "yyyy-MM-dd HH:mm:ss.S", "UTC")
    return ranking.ranking_report(ranked, text)


# ------------------------------------------------------------- event windows

def _event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", F.timestamp_seconds("ts"))


TUMBLING_WINDOW_COUNTS_SQL = """
SELECT item_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM (SELECT *, ts * 1000000 - ((ts * 1000000) % 3600000000 + 3600000000) % 3600000000 AS ws
      FROM user_behavior)
GROUP BY item_id, ws
"""


def tumbling_window_counts(spark: SparkSession, data_dir: str, size="1 hour") -> DataFrame:
    """Rows and distinct users per item and tumbling event-time window."""
    d = windows.tumbling(_event_time(tables.user_behavior(spark, data_dir)), "event_time", size)
    return (d.groupBy("item_id", "window_start", "window_end")
             .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")))


OFFSET_WINDOW_COUNTS_SQL = """
SELECT item_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) AS events
FROM (SELECT *, ts * 1000000 - ((ts * 1000000 - 3000000) % 10000000 + 10000000) % 10000000 AS ws
      FROM user_behavior)
GROUP BY item_id, ws
"""


def offset_window_counts(spark: SparkSession, data_dir: str, size="10 seconds",
                         offset="13 seconds") -> DataFrame:
    """Rows per item in tumbling windows whose boundaries are shifted by ``offset``."""
    d = windows.tumbling(_event_time(tables.user_behavior(spark, data_dir)), "event_time", size, offset)
    return d.groupBy("item_id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("events"))


SLIDING_WINDOW_COUNTS_SQL = """
WITH r AS (SELECT category_id, ts * 1000000 AS t FROM user_behavior WHERE category_id IS NOT NULL),
k AS (SELECT category_id, t, unnest(range(CAST(floor((t - 3600000000) / 900000000) AS BIGINT) + 1,
                                          CAST(floor(t / 900000000) AS BIGINT) + 1)) AS k FROM r)
SELECT category_id, make_timestamp(k * 900000000) AS window_start,
       make_timestamp(k * 900000000 + 3600000000) AS window_end, count(*) AS events
FROM k GROUP BY category_id, k
"""


def sliding_window_counts(spark: SparkSession, data_dir: str, size="1 hour",
                          slide="15 minutes") -> DataFrame:
    """Rows per category in overlapping windows of ``size`` every ``slide``."""
    d = _event_time(tables.user_behavior(spark, data_dir).where(F.col("category_id").isNotNull()))
    d = windows.sliding(d, "event_time", size, slide)
    return (d.groupBy("category_id", "window_start", "window_end")
             .agg(F.count(F.lit(1)).alias("events")))


SESSION_WINDOWS_SQL = """
WITH r AS (SELECT user_id, item_id, ts * 1000000 AS t, line_no FROM user_behavior),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t, line_no) <= 1800000000
                     THEN 0 ELSE 1 END AS new FROM r),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY t, line_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 1800000000) AS session_end,
       count(*) AS events, count(DISTINCT item_id) AS items
FROM s GROUP BY user_id, sid
"""


def session_windows(spark: SparkSession, data_dir: str, gap="30 minutes") -> DataFrame:
    """Each user's sessions: rows at most ``gap`` apart share a session."""
    d = _event_time(tables.user_behavior(spark, data_dir))
    return windows.session_summary(d, ["user_id"], "event_time", gap, {
        "events": F.count(F.lit(1)), "items": F.countDistinct("item_id")})


DYNAMIC_SESSION_WINDOWS_SQL = """
WITH r AS (SELECT user_id, ts * 1000000 AS t, line_no,
                  CASE WHEN behavior = 'pv' THEN 600000000 ELSE 3600000000 END AS gap
           FROM user_behavior),
g AS (SELECT *, CASE WHEN t <= max(t + gap) OVER (PARTITION BY user_id ORDER BY t, line_no
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     THEN 0 ELSE 1 END AS new FROM r),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY t, line_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t + gap)) AS session_end,
       count(*) AS events
FROM s GROUP BY user_id, sid
"""


def dynamic_session_windows(spark: SparkSession, data_dir: str, view_gap="10 minutes",
                            other_gap="60 minutes") -> DataFrame:
    """Sessions whose inactivity gap depends on each row's behaviour."""
    d = _event_time(tables.user_behavior(spark, data_dir))
    gap = (F.when(F.col("behavior") == "pv", F.lit(micros(view_gap)))
            .otherwise(F.lit(micros(other_gap))))
    return windows.session_summary(d, ["user_id"], "event_time", gap, {"events": F.count(F.lit(1))})


GLOBAL_WINDOW_TOTALS_SQL = """
SELECT user_id, count(*) AS events, make_timestamp(min(ts) * 1000000) AS first_ts,
       make_timestamp(max(ts) * 1000000) AS last_ts,
       count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM user_behavior GROUP BY user_id
"""


def global_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One never-ending window per user, reported as totals."""
    d = tables.user_behavior(spark, data_dir)
    return d.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.timestamp_seconds(F.min("ts")).alias("first_ts"),
        F.timestamp_seconds(F.max("ts")).alias("last_ts"),
        F.count(F.when(F.col("behavior") == "buy", F.lit(1))).alias("buys"))


WINDOW_ALL_COUNTS_SQL = """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM (SELECT *, ts * 1000000 - ((ts * 1000000) % 3600000000 + 3600000000) % 3600000000 AS ws
      FROM user_behavior)
GROUP BY ws
"""


def window_all_counts(spark: SparkSession, data_dir: str, size="1 hour") -> DataFrame:
    """Rows and distinct users across all keys per tumbling window.

    Unkeyed, but still parallel: partial aggregation combines each task's
    rows before the per-window shuffle.
    """
    d = windows.tumbling(_event_time(tables.user_behavior(spark, data_dir)), "event_time", size)
    return (d.groupBy("window_start", "window_end")
             .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")))


WINDOW_PANES_SQL = """
WITH r AS (SELECT item_id,
                  ts * 1000000 - ((ts * 1000000) % 3600000000 + 3600000000) % 3600000000 AS ws,
                  epoch_us(received_at) AS a FROM user_behavior WHERE behavior = 'pv'),
p AS (SELECT item_id, ws, a - (a % 600000000 + 600000000) % 600000000 + 600000000 AS pe, count(*) AS delta
      FROM r GROUP BY 1, 2, 3),
t AS (SELECT *, sum(delta) OVER (PARTITION BY item_id, ws ORDER BY pe
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total FROM p)
SELECT item_id, make_timestamp(ws) AS window_start, make_timestamp(pe) AS pane_end, delta,
       CAST(total AS BIGINT) AS total,
       CAST(lag(total) OVER (PARTITION BY item_id, ws ORDER BY pe) AS BIGINT) AS retracted
FROM t
"""


def window_panes(spark: SparkSession, data_dir: str, size="1 hour", pane="10 minutes") -> DataFrame:
    """Each window's successive results per arrival pane: delta, total, retraction."""
    views = _event_time(tables.user_behavior(spark, data_dir).where(F.col("behavior") == "pv"))
    d = windows.tumbling(views, "event_time", size).drop("window_end")
    d = windows.tumbling(d, "received_at", pane, start="__pane_start", end="pane_end")
    per_pane = (d.groupBy("item_id", "window_start", "pane_end")
                 .agg(F.count(F.lit(1)).alias("delta")))
    w = Window.partitionBy("item_id", "window_start").orderBy("pane_end")
    return (per_pane
            .withColumn("total", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("retracted", F.lag("total").over(w))
            .select("item_id", "window_start", "pane_end", "delta", "total", "retracted"))


WINDOW_CONCAT_SQL = """
SELECT user_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end,
       string_agg(behavior, '' ORDER BY line_no) AS joined, count(*) AS events
FROM (SELECT *, ts * 1000000 - ((ts * 1000000) % 3600000000 + 3600000000) % 3600000000 AS ws
      FROM user_behavior WHERE behavior IS NOT NULL)
GROUP BY user_id, ws
"""


def window_concat(spark: SparkSession, data_dir: str, size="1 hour") -> DataFrame:
    """Behaviour strings per user and window, concatenated in arrival order."""
    d = _event_time(tables.user_behavior(spark, data_dir).where(F.col("behavior").isNotNull()))
    d = windows.tumbling(d, "event_time", size)
    g = d.groupBy("user_id", "window_start", "window_end").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "behavior"))).alias("__rows"),
        F.count(F.lit(1)).alias("events"))
    return g.select("user_id", "window_start", "window_end",
                    F.array_join(F.transform("__rows", lambda r: r["behavior"]), "").alias("joined"),
                    "events")


# ------------------------------------------------------- records and routing

BEHAVIOR_DEDUPE_SQL = """
SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM user_behavior
"""


def behavior_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct behaviour record once (nulls equal, text compared exactly)."""
    return tables.user_behavior(spark, data_dir).select(*tables.BEHAVIOR_FIELDS).distinct()


def behavior_json_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every behaviour record as one JSON object per text line.

    Writes the lines to ``out_dir`` (replacing earlier output) and returns
    ``line_no, json``.  Null fields are left out of the object.
    """
    d = tables.user_behavior(spark, data_dir)
    out = d.select("line_no", recordio.to_json_object(tables.BEHAVIOR_FIELDS).alias("json"))
    files.write_text(out, F.col("json"), out_dir or work_dir(spark, "behavior_json"), "overwrite")
    return out


BEHAVIOR_SPLIT_SELECT_SQL = """
SELECT line_no, item_id, behavior,
       CASE WHEN behavior = 'buy' THEN [CASE WHEN item_id % 2 = 0 THEN 'even' ELSE 'odd' END, 'buy']
            ELSE [CASE WHEN item_id % 2 = 0 THEN 'even' ELSE 'odd' END] END AS tags
FROM user_behavior
WHERE item_id % 2 <> 0 OR behavior = 'buy'
"""


def behavior_split_select(spark: SparkSession, data_dir: str,
                          selected: tuple[str, ...] = ("odd", "buy")) -> DataFrame:
    """Rows carrying any of the ``selected`` tags (parity of the item, 'buy')."""
    d = tables.user_behavior(spark, data_dir)
    tags = routing.tags({
        "even": F.col("item_id") % 2 == 0,
        "odd": F.col("item_id") % 2 != 0,
        "buy": F.col("behavior") == "buy",
    })
    return routing.select_tags(d.withColumn("tags", tags), "tags", selected) \
        .select("line_no", "item_id", "behavior", "tags")


BEHAVIOR_SIDE_OUTPUTS_SQL = """
SELECT line_no, CASE WHEN behavior IN ('pv', 'cart', 'fav', 'buy') THEN behavior ELSE 'other' END AS output
FROM user_behavior
"""


def behavior_side_outputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route every record to the output named after its behaviour, or 'other'.

    One pass writes every output to its own folder ``output=<name>``; the result is read from these.
    """
    d = tables.user_behavior(spark, data_dir)
    routed = d.withColumn("output", routing.route(F.col("behavior"), ["pv", "cart", "fav", "buy"], "other"))
    folder = out_dir or work_dir(spark, "behavior_outputs")
    files.write_routed(routed, "output", folder)
    return spark.read.schema(routed.schema).parquet(folder).select("line_no", "output")


EVENT_TIME_FORMAT_SQL = """
SELECT line_no, make_timestamp(ts * 1000000) AS event_time, ts * 1000 AS epoch_ms,
       strftime(make_timestamp(ts * 1000000), '%Y-%m-%d %H:%M:%S') AS utc_text,
       strftime(make_timestamp(ts * 1000000 + 28800000000), '%Y-%m-%dT%H:%M:%S.%g') || '+08:00' AS local_text
FROM user_behavior
"""


def event_time_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch-second times as timestamps, epoch millis, UTC text and UTC+8 ISO text."""
    d = tables.user_behavior(spark, data_dir)
    t = F.timestamp_seconds("ts")
    return d.select(
        "line_no", t.alias("event_time"), (F.col("ts") * 1000).alias("epoch_ms"),
        format_in_zone(spark, t, "yyyy-MM-dd HH:mm:ss", "UTC").alias("utc_text"),
        iso_with_offset(spark, t, "+08:00", "+08:00").alias("local_text"))


REBALANCE_SKEWED_SQL = """
SELECT user_id, item_id, category_id, behavior, ts, line_no, received_at FROM user_behavior
"""


def rebalance_skewed(spark: SparkSession, data_dir: str, partitions: int = 16,
                     out_dir: str | None = None) -> DataFrame:
    """All records, unchanged, spread evenly over ``partitions`` output files."""
    d = tables.user_behavior(spark, data_dir)
    return files.write_even_files(d, partitions, out_dir or work_dir(spark, "rebalanced"))


# ------------------------------------------------------------ running values

def _line_chunk(rows: int) -> F.Column:
    return running.chunk_of(F.col("line_no"), rows)


RUNNING_COUNT_SQL = """
SELECT line_no, item_id, count(*) OVER (PARTITION BY item_id ORDER BY line_no
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM user_behavior
"""


def running_count(spark: SparkSession, data_dir: str, chunk_rows: int = running.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """For every record, its item's running record count in arrival order."""
    d = tables.user_behavior(spark, data_dir).select("line_no", "item_id")
    out = running.running_count(d, ["item_id"], [F.col("line_no")], _line_chunk(chunk_rows))
    return out.select("line_no", "item_id", "running_count")


CATEGORY_SNAPSHOT_SQL = """
WITH c AS (SELECT line_no, behavior,
                  count(*) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
           FROM user_behavior),
v AS (SELECT DISTINCT behavior AS v FROM user_behavior WHERE behavior IS NOT NULL),
k AS (SELECT c.line_no, v.v,
             sum(CASE WHEN c.behavior = v.v THEN 1 ELSE 0 END)
               OVER (PARTITION BY v.v ORDER BY c.line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
      FROM c, v)
SELECT c.line_no, map_from_entries(list((k.v, k.n) ORDER BY k.v) FILTER (WHERE k.n > 0)) AS counts, c.total
FROM c JOIN k USING (line_no) GROUP BY c.line_no, c.total
"""


def category_snapshot(spark: SparkSession, data_dir: str,
                      chunk_rows: int = running.DEFAULT_CHUNK_ROWS,
                      max_categories: int = 1000) -> DataFrame:
    """After every record, each behaviour value's running count and the total."""
    d = tables.user_behavior(spark, data_dir).select("line_no", "behavior")
    return running.category_snapshot(d, "behavior", [F.col("line_no")], _line_chunk(chunk_rows),
                                     max_categories).select("line_no", "counts", "total")


# ------------------------------------------------------ lateness and progress

def _late_input(spark, data_dir):
    return tables.user_behavior(spark, data_dir)


def _classified(spark, data_dir, delay, size, allowed, chunk_rows):
    d = _late_input(spark, data_dir)
    return event_time.classify_lateness(d, F.col("ts") * F.lit(1_000_000), [F.col("line_no")],
                                        _line_chunk(chunk_rows), delay, size, allowed)


LATE_DROP_SQL = """
WITH w AS (SELECT *, ts * 1000000 AS t,
                  max(ts * 1000000) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - 600000000 AS wm
           FROM user_behavior)
SELECT line_no, user_id, item_id, behavior, ts FROM w
WHERE wm IS NULL OR t - (t % 3600000000 + 3600000000) % 3600000000 + 3600000000 - 1000 > wm
"""


def late_drop(spark: SparkSession, data_dir: str, delay="10 minutes", size="1 hour",
              chunk_rows: int = running.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Records kept after dropping those whose window closed before they arrived."""
    d = _classified(spark, data_dir, delay, size, 0, chunk_rows)
    return d.where(F.col("status") == "on_time").select("line_no", "user_id", "item_id", "behavior", "ts")


LATE_TOLERANT_WINDOW_COUNTS_SQL = """
WITH w AS (SELECT *, ts * 1000000 AS t,
                  max(ts * 1000000) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - 600000000 AS wm
           FROM user_behavior),
k AS (SELECT item_id, t - (t % 3600000000 + 3600000000) % 3600000000 AS ws FROM w
      WHERE wm IS NULL OR t - (t % 3600000000 + 3600000000) % 3600000000 + 3600000000 - 1000 > wm)
SELECT item_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end,
       count(*) AS events
FROM k GROUP BY item_id, ws
"""


def late_tolerant_window_counts(spark: SparkSession, data_dir: str, delay="10 minutes", size="1 hour",
                                chunk_rows: int = running.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Rows per item and window under a bounded-delay watermark, late rows excluded."""
    d = _classified(spark, data_dir, delay, size, 0, chunk_rows).where(F.col("status") == "on_time")
    return (d.groupBy("item_id", "window_start", "window_end")
             .agg(F.count(F.lit(1)).alias("events")))


LATE_CLASSIFY_SQL = """
WITH w AS (SELECT *, ts * 1000000 AS t,
                  max(ts * 1000000) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - 600000000 AS wm
           FROM user_behavior),
e AS (SELECT line_no, wm, t - (t % 3600000000 + 3600000000) % 3600000000 + 3600000000 AS we FROM w)
SELECT line_no, make_timestamp(we) AS window_end,
       CASE WHEN wm IS NULL OR we - 1000 > wm THEN 'on_time'
            WHEN we - 1000 + 7200000000 > wm THEN 'late' ELSE 'too_late' END AS status
FROM e
"""


def late_classify(spark: SparkSession, data_dir: str, delay="10 minutes", size="1 hour",
                  allowed="2 hours", out_dir: str | None = None,
                  chunk_rows: int = running.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Label records on time, late but allowed, or too late; late ones go to a side output."""
    d = _classified(spark, data_dir, delay, size, allowed, chunk_rows)
    late = d.where(F.col("status") != "on_time")
    files.write_routed(late, "status", out_dir or work_dir(spark, "late_records"))
    return d.select("line_no", "window_end", "status")


MARKER_PROGRESS_SQL = """
SELECT line_no, coalesce(behavior = 'buy', false) AS is_marker,
       make_timestamp(max(CASE WHEN behavior = 'buy' THEN ts * 1000000 END)
                      OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS progress
FROM user_behavior
"""


def marker_progress(spark: SparkSession, data_dir: str, marker: str = "buy",
                    chunk_rows: int = running.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Event-time progress advanced only by marker records (behaviour ``marker``)."""
    d = tables.user_behavior(spark, data_dir)
    out = event_time.marker_progress(d, F.col("ts") * F.lit(1_000_000), F.col("behavior") == marker,
                                     [F.col("line_no")], _line_chunk(chunk_rows))
    return out.select("line_no", "is_marker", "progress")


INACTIVITY_ALERT_SQL = """
WITH o AS (SELECT user_id, ts,
                  row_number() OVER (PARTITION BY user_id ORDER BY ts, line_no) AS count,
                  lead(ts) OVER (PARTITION BY user_id ORDER BY ts, line_no) AS next_ts
           FROM user_behavior)
SELECT user_id, make_timestamp((ts + 60) * 1000000) AS alert_time, count
FROM o WHERE next_ts IS NULL OR next_ts > ts + 60
"""


def inactivity_alert(spark: SparkSession, data_dir: str, timeout="60 seconds") -> DataFrame:
    """An alert with the user's cumulative count after each silence of ``timeout``."""
    d = tables.user_behavior(spark, data_dir).select("user_id", "ts", "line_no")
    out = event_time.inactivity_alerts(d, ["user_id"], F.col("ts") * F.lit(1_000_000), F.col("line_no"),
                                       86_400_000_000, timeout)
    return out.select("user_id", F.timestamp_micros("alert_us").alias("alert_time"), "count")


# ------------------------------------------------------------ pair matching

def _cart_buy(spark, data_dir):
    d = tables.user_behavior(spark, data_dir)
    row = F.struct("line_no", "ts")
    carts = d.where(F.col("behavior") == "cart").withColumn("__row", row)
    buys = d.where(F.col("behavior") == "buy").withColumn("__row", row)
    return joins.pair_match(carts, buys, ["user_id", "item_id"], "line_no")


CART_BUY_PAIR_MATCH_SQL = """
WITH t AS (SELECT user_id, item_id, line_no, ts, behavior AS side FROM user_behavior
           WHERE behavior IN ('cart', 'buy')),
r AS (SELECT *, CASE WHEN side = lag(side) OVER k OR lag(side) OVER k IS NULL THEN 1 ELSE 0 END AS new
      FROM t WINDOW k AS (PARTITION BY user_id, item_id ORDER BY line_no)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id, item_id ORDER BY line_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM r),
p AS (SELECT *, row_number() OVER g AS pos, lead(side) OVER g AS nside, lead(line_no) OVER g AS nline,
             lead(ts) OVER g AS nts
      FROM s WINDOW g AS (PARTITION BY user_id, item_id, run ORDER BY line_no))
SELECT user_id, item_id,
       CASE WHEN side = 'cart' THEN line_no ELSE nline END AS cart_line_no,
       CASE WHEN side = 'cart' THEN nline ELSE line_no END AS buy_line_no,
       CASE WHEN side = 'cart' THEN ts ELSE nts END AS cart_ts,
       CASE WHEN side = 'cart' THEN nts ELSE ts END AS buy_ts
FROM p WHERE pos % 2 = 1 AND nside IS NOT NULL
"""


def cart_buy_pair_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart records matched one to one with buy records of the same user and item."""
    pairs, _ = _cart_buy(spark, data_dir)
    return pairs.select("user_id", "item_id",
                        F.col("left.line_no").alias("cart_line_no"), F.col("right.line_no").alias("buy_line_no"),
                        F.col("left.ts").alias("cart_ts"), F.col("right.ts").alias("buy_ts"))


CART_BUY_UNMATCHED_SQL = """
WITH t AS (SELECT user_id, item_id, line_no, ts, behavior AS side FROM user_behavior
           WHERE behavior IN ('cart', 'buy')),
r AS (SELECT *, CASE WHEN side = lag(side) OVER k OR lag(side) OVER k IS NULL THEN 1 ELSE 0 END AS new,
             lead(line_no) OVER k IS NULL AS is_last
      FROM t WINDOW k AS (PARTITION BY user_id, item_id ORDER BY line_no)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id, item_id ORDER BY line_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM r),
p AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id, run ORDER BY line_no) AS pos FROM s)
SELECT side, line_no, user_id, item_id, ts FROM p WHERE is_last AND pos % 2 = 1
"""


def cart_buy_unmatched(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cart or buy records still waiting for a partner at the end of input.

    The waiting rows are also written to two side outputs, ``side=cart``
    and ``side=buy``.
    """
    _, waiting = _cart_buy(spark, data_dir)
    out = waiting.select(
        F.when(F.col("side") == "left", F.lit("cart")).otherwise(F.lit("buy")).alias("side"),
        F.col("row.line_no").alias("line_no"), "user_id", "item_id", F.col("row.ts").alias("ts"))
    files.write_routed(out, "side", out_dir or work_dir(spark, "unmatched"))
    return out


# ------------------------------------------------------------- streams

def behavior_stream(spark: SparkSession, folder: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Behaviour files of ``folder`` as a stream with an ``event_time`` column."""
    return _event_time(tables.stream(spark, folder, "user_behavior", glob, max_files_per_trigger))


ITEM_WINDOW_COUNTS_STREAM_SQL = """
WITH b AS (SELECT item_id, ts - ((ts % 3600) + 3600) % 3600 AS ws FROM user_behavior)
SELECT item_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end, count(*) AS events
FROM b GROUP BY item_id, ws
HAVING ws + 3600 <= (SELECT max(ts) - 300 FROM user_behavior)
"""


def item_window_counts_stream(spark: SparkSession, data_dir: str, size: str = "1 hour",
                              delay: str = "5 minutes", work: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows per item and tumbling window from a stream, each window emitted once it closes.

    Spark's watermark trails the newest event time by ``delay``; a window
    is emitted when the watermark reaches its end, and rows arriving behind
    the watermark are dropped.  Returns every window emitted so far;
    calling again resumes the stream from its checkpoint.
    """
    base = work or stable_work_dir(spark, "item_window_counts_stream", data_dir)
    stream = behavior_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    counts = windowed.window_counts(stream, ["item_id"], "event_time", size, delay=delay)
    return windowed.run_append(spark, counts, f"{base}/rows", f"{base}/checkpoint")


# A session is emitted once the watermark reaches its end as Spark keeps
# it, one microsecond after the reported end; hence the strict comparison.
USER_SESSIONS_STREAM_SQL = f"""
SELECT * FROM ({SESSION_WINDOWS_SQL})
WHERE epoch_us(session_end) < (SELECT (max(ts) - 300) * 1000000 FROM user_behavior)
"""


def user_sessions_stream(spark: SparkSession, data_dir: str, gap: str = "30 minutes",
                         delay: str = "5 minutes", work: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's sessions from a stream, each emitted once the watermark passes its end.

    Same sessions as :func:`session_windows` (rows at most ``gap`` apart
    merge); sessions still open when the input ends wait for more input.
    Distinct items are counted from the set of item ids, since distinct
    aggregates are not available on streams.
    """
    base = work or stable_work_dir(spark, "user_sessions_stream", data_dir)
    stream = behavior_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    sessions = windowed.session_counts(stream, ["user_id"], "event_time", gap, delay=delay,
                                       aggs={"__items": F.collect_set("item_id")})
    sessions = sessions.withColumn("items", F.size("__items").cast("bigint")).drop("__items")
    return windowed.run_append(spark, sessions, f"{base}/rows", f"{base}/checkpoint")


class CartBuyMatcher(custom.KeyedProcessor):
    """One waiting row per (user, item): a row of the other side consumes it.

    A row of the same side replaces the waiting row, which is then never
    matched.  Emits ``(user_id, item_id, cart_line_no, buy_line_no,
    cart_ts, buy_ts)`` per pair.
    """

    def process(self, key, row, ctx):
        waiting = ctx.state.get("waiting")
        if waiting is not None and waiting[0] != row.behavior:
            ctx.state.pop("waiting")
            cart, buy = (waiting[1:], (row.line_no, row.ts)) if waiting[0] == "cart" else \
                ((row.line_no, row.ts), waiting[1:])
            yield (key[0], key[1], cart[0], buy[0], cart[1], buy[1])
        else:
            ctx.state["waiting"] = (row.behavior, row.line_no, row.ts)


PAIR_SCHEMA = ("user_id BIGINT, item_id BIGINT, cart_line_no BIGINT, buy_line_no BIGINT, "
               "cart_ts BIGINT, buy_ts BIGINT")


def cart_buy_pair_match_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Cart/buy pair matching on a stream, the waiting row of each key in Spark's state.

    Rows of a key are taken in ``line_no`` (arrival) order within each
    micro-batch, and files must arrive in that order.  State holds at most
    one row per key and survives restarts with the checkpoint.
    """
    base = work or stable_work_dir(spark, "cart_buy_pair_match_stream", data_dir)
    stream = behavior_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    sides = stream.where(F.col("behavior").isin("cart", "buy")).select(
        "user_id", "item_id", "line_no", "ts", "behavior")
    pairs = custom.process_keyed_stream(sides, ["user_id", "item_id"], "line_no", CartBuyMatcher(),
                                        PAIR_SCHEMA, timers=False)
    return windowed.run_append(spark, pairs, f"{base}/rows", f"{base}/checkpoint")
