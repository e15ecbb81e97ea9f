"""Jobs over the behaviour message log (``behavior_log``).

The log here is read from files with the log-record schema; a Kafka
source gives the same columns (see :mod:`eventide.sources.message_log`).
Streaming jobs keep their checkpoint and state below the session's
checkpoint folder, in a folder fixed per input, so running a job again
resumes where it stopped instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import format_in_zone
from eventide.operators import ranking
from eventide.session import stable_work_dir
from eventide.sources import message_log, tables
from eventide.streaming import log_ingest
from eventide.streaming.hot_items import HotItemsStream


def _log_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    folder, glob = tables.stored_files(spark, data_dir, "behavior_log")
    return message_log.read_log_files(spark, folder, stream=True, glob=glob, max_files_per_trigger=max_files)


LOG_END_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") + 1 AS next_offset, count(*) AS record_count
FROM behavior_log GROUP BY topic, "partition"
"""


def log_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next offset to be written and record count per topic partition with records."""
    return message_log.end_offsets(tables.behavior_log(spark, data_dir))


BEHAVIOR_LOG_FROM_OFFSETS_SQL = """
SELECT topic, "partition", "offset", msg_key, value, log_time FROM behavior_log
WHERE topic = 'behavior-events' AND ("partition" <> 2 OR "offset" >= 100)
"""


def behavior_log_from_offsets(spark: SparkSession, data_dir: str,
                              topics: tuple[str, ...] = ("behavior-events",),
                              starts: dict | None = None) -> DataFrame:
    """Records of ``topics``; listed partitions start at the given offsets.

    ``starts`` maps ``(topic, partition)`` to the first offset to read
    (inclusive); by default partition 2 of 'behavior-events' starts at 100.
    """
    starts = {("behavior-events", 2): 100} if starts is None else starts
    return message_log.from_offsets(tables.behavior_log(spark, data_dir), list(topics), starts)


BEHAVIOR_LOG_INGEST_SQL = """
WITH p AS (SELECT *, string_split(value, ',') AS f FROM behavior_log),
v AS (SELECT *, len(f) = 5
                AND regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
                AND regexp_full_match(f[2], '-?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
                AND regexp_full_match(f[3], '-?[0-9]+') AND try_cast(f[3] AS INTEGER) IS NOT NULL
                AND f[4] <> ''
                AND regexp_full_match(f[5], '-?[0-9]+') AND try_cast(f[5] AS BIGINT) IS NOT NULL AS ok
      FROM p WHERE value IS NOT NULL)
SELECT topic, "partition", "offset", msg_key, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id,
       CAST(f[3] AS INTEGER) AS category_id, f[4] AS behavior, CAST(f[5] AS BIGINT) AS ts, log_time
FROM v WHERE ok
"""


def behavior_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Stream the log into typed behaviour rows plus a quarantine of malformed records.

    Returns the valid rows written so far; the quarantine is readable
    with :func:`eventide.streaming.log_ingest.quarantined_rows`.
    """
    base = stable_work_dir(spark, "behavior_log_ingest", data_dir)
    out_dir = out_dir or f"{base}/tables"
    log_ingest.ingest(_log_stream(spark, data_dir), out_dir, checkpoint or f"{base}/checkpoint")
    return log_ingest.valid_rows(spark, out_dir)


HOT_ITEMS_STREAM_SQL = """
WITH p AS (SELECT string_split(value, ',') AS f FROM behavior_log WHERE value IS NOT NULL),
v AS (SELECT CAST(f[2] AS BIGINT) AS item_id, CAST(f[5] AS BIGINT) * 1000000 AS t FROM p
      WHERE len(f) = 5 AND f[4] = 'pv'
        AND regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
        AND regexp_full_match(f[2], '-?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
        AND regexp_full_match(f[3], '-?[0-9]+') AND try_cast(f[3] AS INTEGER) IS NOT NULL
        AND regexp_full_match(f[5], '-?[0-9]+') AND try_cast(f[5] AS BIGINT) IS NOT NULL),
c AS (SELECT ((t - (t % 300000000 + 300000000) % 300000000) + i * 300000000) AS end_us,
             item_id, count(*) AS view_count
      FROM v, range(1, 13) r(i) GROUP BY 1, 2)
SELECT make_timestamp(end_us) AS window_end, item_id, view_count,
       CAST(row_number() OVER (PARTITION BY end_us ORDER BY view_count DESC, item_id) AS INT) AS rank
FROM c QUALIFY rank <= 3
"""


def hot_items_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                     max_files_per_trigger: int | None = None, flush: bool = True) -> DataFrame:
    """Hot items computed continuously over the message log.

    Runs the stream over the available log input, then (``flush``) emits
    the windows still open at the end of input, and returns every ranking
    emitted so far.
    """
    base = work or stable_work_dir(spark, "hot_items_stream", data_dir)
    job = HotItemsStream(spark, f"{base}/state")
    partitions = tables.behavior_log(spark, data_dir)
    job.run(_log_stream(spark, data_dir, max_files_per_trigger), partitions, f"{base}/checkpoint")
    if flush:
        job.flush()
    return job.result()


HOT_ITEMS_REPORT_STREAM_SQL = f"""
WITH r AS ({HOT_ITEMS_STREAM_SQL})
SELECT window_end,
       repeat('=', 36) || chr(10) || 'time: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || rank || ':  item=' || item_id || '  views=' || view_count || chr(10), '' ORDER BY rank)
       || repeat('=', 36) || chr(10) || chr(10) AS report
FROM r GROUP BY window_end
"""


def hot_items_report_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The text report of every window the hot-items stream has closed, one per window.

    The stream emits each window's ranking once, also across restarts, so
    each report appears once.
    """
    ranked = hot_items_stream(spark, data_dir, work=work, max_files_per_trigger=max_files_per_trigger)
    text = format_in_zone(spark, F.col("window_end"), "yyyy-MM-dd HH:mm:ss.S", "UTC")
    return ranking.ranking_report(ranked, text)
