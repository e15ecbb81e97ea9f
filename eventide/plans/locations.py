"""Jobs joining behaviour records with location pings (``user_locations``).

Behaviour time is ``ts`` (epoch seconds); ping time is ``ts_ms`` (epoch
milliseconds).  Redelivered pings are separate rows, so every pairing is a
multiset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import joins, routing
from eventide.session import stable_work_dir
from eventide.sources import tables
from eventide.streaming import joins as stream_joins


def _sides(spark, data_dir):
    b = tables.user_behavior(spark, data_dir).withColumn("__bt", F.timestamp_seconds("ts"))
    p = tables.user_locations(spark, data_dir).withColumn("__pt", F.timestamp_millis("ts_ms"))
    return b, p


WINDOW_COLUMNS = ["user_id", "window_start", "line_no", "item_id", "behavior", "ping_id", "city", "ts_ms"]

LOCATION_WINDOW_JOIN_SQL = """
WITH b AS (SELECT *, ts * 1000000 - ((ts * 1000000) % 10000000 + 10000000) % 10000000 AS ws FROM user_behavior),
p AS (SELECT *, ts_ms * 1000 - ((ts_ms * 1000) % 10000000 + 10000000) % 10000000 AS ws FROM user_locations)
SELECT b.user_id, make_timestamp(b.ws) AS window_start, b.line_no, b.item_id, b.behavior,
       p.ping_id, p.city, p.ts_ms
FROM b JOIN p ON b.user_id = p.user_id AND b.ws = p.ws
"""


def location_window_join(spark: SparkSession, data_dir: str, size="10 seconds") -> DataFrame:
    """Each behaviour record paired with the user's pings in the same tumbling window."""
    b, p = _sides(spark, data_dir)
    j = joins.window_join(b.select("user_id", "line_no", "item_id", "behavior", "__bt"),
                          p.select("user_id", "ping_id", "city", "ts_ms", "__pt"),
                          "user_id", "__bt", "__pt", size)
    return j.select(*WINDOW_COLUMNS)


LOCATION_WINDOW_LEFT_JOIN_SQL = """
WITH b AS (SELECT *, ts * 1000000 - ((ts * 1000000) % 10000000 + 10000000) % 10000000 AS ws FROM user_behavior),
p AS (SELECT *, ts_ms * 1000 - ((ts_ms * 1000) % 10000000 + 10000000) % 10000000 AS ws FROM user_locations)
SELECT b.user_id, make_timestamp(b.ws) AS window_start, b.line_no, b.item_id, b.behavior,
       p.ping_id, p.city, p.ts_ms
FROM b LEFT JOIN p ON b.user_id = p.user_id AND b.ws = p.ws
"""


def location_window_left_join(spark: SparkSession, data_dir: str, size="10 seconds") -> DataFrame:
    """As the window join, keeping unmatched behaviour records padded with nulls."""
    b, p = _sides(spark, data_dir)
    j = joins.window_join(b.select("user_id", "line_no", "item_id", "behavior", "__bt"),
                          p.select("user_id", "ping_id", "city", "ts_ms", "__pt"),
                          "user_id", "__bt", "__pt", size, how="left")
    return j.select(*WINDOW_COLUMNS)


def join_location_streams(spark: SparkSession, records: DataFrame, pings: DataFrame, work: str,
                          size="10 seconds") -> DataFrame:
    """The window left join of a stream of behaviour records with a stream of pings, as it stands now."""
    joined = stream_joins.window_left_join(
        spark, records.select("user_id", "line_no", "item_id", "behavior", "ts"),
        pings.select("user_id", "ping_id", "city", "ts_ms"), "user_id", "line_no",
        F.timestamp_seconds("ts"), F.timestamp_millis("ts_ms"), size, f"{work}/rows", f"{work}/checkpoint")
    return joined.select(*WINDOW_COLUMNS)


def location_window_join_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """As :func:`location_window_left_join`, with both tables read as live streams.

    Whichever stream is ahead, a ping finds the records of its window; a record reported
    without one is corrected then.  Calling again goes on from the checkpoint.
    """
    return join_location_streams(spark, tables.stream(spark, data_dir, "user_behavior"),
                                 tables.stream(spark, data_dir, "user_locations"),
                                 work or stable_work_dir(spark, "location_window_join_stream", data_dir))


LOCATION_INTERVAL_JOIN_SQL = """
SELECT b.line_no, p.ping_id, b.user_id, p.city, p.ts_ms - b.ts * 1000 AS gap_ms
FROM user_behavior b JOIN user_locations p
  ON b.user_id = p.user_id AND p.ts_ms >= b.ts * 1000 - 300000 AND p.ts_ms <= b.ts * 1000 + 300000
"""


def location_interval_join(spark: SparkSession, data_dir: str, lower="-5 minutes",
                           upper="5 minutes") -> DataFrame:
    """Pairs with the same user and ping time within ``[l + lower, l + upper]``."""
    b = tables.user_behavior(spark, data_dir).select("user_id", "line_no", "ts")
    p = tables.user_locations(spark, data_dir).select("user_id", "ping_id", "city", "ts_ms")
    j = joins.interval_join(b, p, "user_id", F.col("ts") * F.lit(1_000_000), F.col("ts_ms") * F.lit(1000),
                            lower, upper)
    return j.select("line_no", "ping_id", "user_id", "city",
                    (F.col("ts_ms") - F.col("ts") * 1000).alias("gap_ms"))


LOCATION_SLIDING_WINDOW_JOIN_SQL = """
WITH b AS (SELECT user_id, line_no, ts * 1000000 AS t FROM user_behavior),
bk AS (SELECT *, unnest(range(CAST(floor((t - 600000000) / 300000000) AS BIGINT) + 1,
                              CAST(floor(t / 300000000) AS BIGINT) + 1)) AS k FROM b),
p AS (SELECT user_id, ping_id, city, ts_ms * 1000 AS t FROM user_locations),
pk AS (SELECT *, unnest(range(CAST(floor((t - 600000000) / 300000000) AS BIGINT) + 1,
                              CAST(floor(t / 300000000) AS BIGINT) + 1)) AS k FROM p)
SELECT bk.user_id, make_timestamp(bk.k * 300000000) AS window_start, bk.line_no, pk.ping_id, pk.city
FROM bk JOIN pk ON bk.user_id = pk.user_id AND bk.k = pk.k
"""


def location_sliding_window_join(spark: SparkSession, data_dir: str, size="10 minutes",
                                 slide="5 minutes") -> DataFrame:
    """One row per pair of the same user and per sliding window holding both."""
    b, p = _sides(spark, data_dir)
    j = joins.sliding_window_join(b.select("user_id", "line_no", "__bt"),
                                  p.select("user_id", "ping_id", "city", "__pt"),
                                  "user_id", "__bt", "__pt", size, slide)
    return j.select("user_id", "window_start", "line_no", "ping_id", "city")


LOCATION_SESSION_WINDOW_JOIN_SQL = """
WITH u AS (SELECT user_id, ts * 1000000 AS t, line_no, NULL::BIGINT AS ping_id, NULL::VARCHAR AS city, 0 AS side
           FROM user_behavior
           UNION ALL
           SELECT user_id, ts_ms * 1000, NULL, ping_id, city, 1 FROM user_locations),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) <= 1800000000 THEN NULL ELSE t END AS st
      FROM u),
s AS (SELECT *, max(st) OVER (PARTITION BY user_id ORDER BY t
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ss FROM g)
SELECT l.user_id, make_timestamp(l.ss) AS session_start, l.line_no, r.ping_id, r.city
FROM s l JOIN s r ON l.user_id = r.user_id AND l.ss = r.ss AND l.side = 0 AND r.side = 1
"""


def location_session_window_join(spark: SparkSession, data_dir: str, gap="30 minutes") -> DataFrame:
    """Pairs of a user's behaviour records and pings in one session formed from both."""
    b = tables.user_behavior(spark, data_dir).select(
        "user_id", "ts", F.struct("line_no").alias("__row"))
    p = tables.user_locations(spark, data_dir).select(
        "user_id", "ts_ms", F.struct("ping_id", "city").alias("__row"))
    j = joins.session_join(b, p, "user_id", F.col("ts") * F.lit(1_000_000), F.col("ts_ms") * F.lit(1000), gap)
    return j.select("user_id", F.timestamp_micros("session_start_us").alias("session_start"),
                    F.col("left.line_no").alias("line_no"), F.col("right.ping_id").alias("ping_id"),
                    F.col("right.city").alias("city"))


BEHAVIOR_LOCATION_CO_MAP_SQL = """
SELECT 'behavior' AS source, line_no AS source_id, user_id, ts * 1000 AS event_ms, behavior AS detail
FROM user_behavior
UNION ALL
SELECT 'location', ping_id, user_id, ts_ms, city FROM user_locations
"""


def behavior_location_co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour records and pings mapped to one common event type."""
    b = tables.user_behavior(spark, data_dir)
    p = tables.user_locations(spark, data_dir)
    return routing.co_map(
        b, p,
        [F.lit("behavior").alias("source"), F.col("line_no").alias("source_id"), "user_id",
         (F.col("ts") * 1000).alias("event_ms"), F.col("behavior").alias("detail")],
        [F.lit("location").alias("source"), F.col("ping_id").alias("source_id"), "user_id",
         F.col("ts_ms").alias("event_ms"), F.col("city").alias("detail")])


BEHAVIOR_LOCATION_CO_FLAT_MAP_SQL = """
SELECT 'behavior' AS source, line_no AS source_id, 0 AS pos, behavior AS word FROM user_behavior
UNION ALL
SELECT 'location', ping_id, CAST(i - 1 AS INT), w
FROM (SELECT ping_id, unnest(p) AS w, generate_subscripts(p, 1) AS i
      FROM (SELECT ping_id, list_filter(regexp_split_to_array(city, '\\s+'), lambda x: x <> '') AS p
            FROM user_locations WHERE city IS NOT NULL))
"""


def behavior_location_co_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two inputs to one type; a ping yields one row per word of its city name."""
    b = tables.user_behavior(spark, data_dir)
    p = tables.user_locations(spark, data_dir)
    words = F.filter(F.split(F.col("city"), r"\s+"), lambda w: w != F.lit(""))
    pings = p.select("ping_id", F.posexplode(words).alias("pos", "word"))
    return routing.co_map(
        b, pings,
        [F.lit("behavior").alias("source"), F.col("line_no").alias("source_id"),
         F.lit(0).alias("pos"), F.col("behavior").alias("word")],
        [F.lit("location").alias("source"), F.col("ping_id").alias("source_id"),
         F.col("pos").cast("int").alias("pos"), "word"])
