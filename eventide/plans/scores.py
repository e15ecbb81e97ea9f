"""Jobs over recorded course scores (``course_scores``).

``score_id`` is the recording (arrival) order and ``recorded_at`` the
event time.  Course names compare exactly, case included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.functions.durations import micros
from eventide.operators import iterate, running, windows
from eventide.session import stable_work_dir
from eventide.sources import tables
from eventide.streaming import running_average

CHUNK_ROWS = running.DEFAULT_CHUNK_ROWS


def _scored(spark, data_dir):
    return tables.course_scores(spark, data_dir).where(F.col("score").isNotNull())


def _chunk(rows):
    return running.chunk_of(F.col("score_id"), rows)


# ---------------------------------------------------------------- running

RUNNING_MIN_SQL = """
SELECT score_id, course,
       min(score) OVER w AS min_score,
       first_value(student_id) OVER w AS first_student_id
FROM course_scores WHERE score IS NOT NULL
WINDOW w AS (PARTITION BY course ORDER BY score_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_min(spark: SparkSession, data_dir: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per course, the running minimum score; other fields frozen at the first row."""
    d = _scored(spark, data_dir)
    out = running.prefix_aggregate(d, ["course"], [F.col("score_id")], _chunk(chunk_rows), {
        "min_score": ("min", F.col("score")),
        "__first": ("min", F.struct("score_id", "student_id")),
    })
    return out.select("score_id", "course", "min_score", F.col("__first.student_id").alias("first_student_id"))


RUNNING_MIN_BY_SQL = """
SELECT score_id,
       arg_min(score_id, (score, score_id)) OVER w AS min_score_id,
       arg_min(student_id, (score, score_id)) OVER w AS min_student_id,
       min(score) OVER w AS min_score
FROM course_scores WHERE score IS NOT NULL
WINDOW w AS (PARTITION BY course ORDER BY score_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_MIN_BY_LAST_SQL = RUNNING_MIN_BY_SQL.replace("(score, score_id)", "(score, -score_id)")


def running_min_by(spark: SparkSession, data_dir: str, tie: str = "first",
                   chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per course, the whole row holding the running minimum score.

    ``tie='first'`` keeps the earliest row among equal scores, ``'last'``
    the latest.
    """
    if tie not in ("first", "last"):
        raise ValueError("tie must be 'first' or 'last'")
    d = _scored(spark, data_dir)
    order_key = F.col("score_id") if tie == "first" else -F.col("score_id")
    out = running.prefix_aggregate(d, ["course"], [F.col("score_id")], _chunk(chunk_rows), {
        "__m": ("min", F.struct(F.col("score").alias("s"), order_key.alias("o"),
                                F.col("score_id").alias("id"), F.col("student_id").alias("st"))),
    })
    return out.select("score_id", F.col("__m.id").alias("min_score_id"),
                      F.col("__m.st").alias("min_student_id"), F.col("__m.s").alias("min_score"))


COURSE_HIGH_SCORES_SQL = """
SELECT score_id, course, max(score) OVER w AS high_score,
       arg_max(score_id, (score, -score_id)) OVER w AS holder_score_id,
       arg_max(student_id, (score, -score_id)) OVER w AS holder_student_id,
       arg_max(score_id, (score, -score_id)) OVER w = score_id AS new_record
FROM course_scores WHERE score IS NOT NULL
WINDOW w AS (PARTITION BY course ORDER BY score_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def course_high_scores(spark: SparkSession, data_dir: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """After every score, the course's highest so far, who first reached it, and whether this one did."""
    best = F.struct("score", (-F.col("score_id")).alias("earlier"), "score_id", "student_id")
    out = running.prefix_aggregate(_scored(spark, data_dir), ["course"], [F.col("score_id")], _chunk(chunk_rows),
                                   {"best": ("max", best)})
    return out.select(F.col("score_id"), "course", F.col("best.score").alias("high_score"),
                      F.col("best.score_id").alias("holder_score_id"), F.col("best.student_id").alias("holder_student_id"),
                      (F.col("best.score_id") == F.col("score_id")).alias("new_record"))


RUNNING_REDUCE_SQL = """
SELECT score_id, student_id, sum(score) OVER w AS score_sum,
       first_value(course) OVER w AS first_course, first_value(recorded_at) OVER w AS first_recorded_at
FROM course_scores
WINDOW w AS (PARTITION BY student_id ORDER BY score_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_reduce(spark: SparkSession, data_dir: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per student, a running score sum keeping the first row's other fields."""
    d = tables.course_scores(spark, data_dir)
    out = running.prefix_aggregate(d, ["student_id"], [F.col("score_id")], _chunk(chunk_rows), {
        "score_sum": ("sum", F.col("score").cast("bigint")),
        "__first": ("min", F.struct("score_id", "course", "recorded_at")),
    })
    return out.select("score_id", "student_id", "score_sum",
                      F.col("__first.course").alias("first_course"),
                      F.col("__first.recorded_at").alias("first_recorded_at"))


RUNNING_FOLD_SQL = """
SELECT score_id, student_id,
       'start' || string_agg('-' || coalesce(CAST(score AS VARCHAR), 'null'), '' ORDER BY score_id)
         OVER (PARTITION BY student_id ORDER BY score_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS path
FROM course_scores
"""


def running_fold(spark: SparkSession, data_dir: str, seed: str = "start") -> DataFrame:
    """Per student, the growing path ``start-5-3-...`` of scores in order.

    The output grows quadratically with a key's row count by definition,
    so this one stays a plain per-key window.
    """
    d = tables.course_scores(spark, data_dir)
    w = Window.partitionBy("student_id").orderBy("score_id").rowsBetween(Window.unboundedPreceding, 0)
    parts = F.collect_list(F.coalesce(F.col("score").cast("string"), F.lit("null"))).over(w)
    return d.select("score_id", "student_id", F.concat_ws("-", F.lit(seed), parts).alias("path"))


COUNT_WINDOW_AVG_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY score_id) AS rn
           FROM course_scores WHERE score IS NOT NULL)
SELECT student_id, max(score_id) AS last_score_id, CAST(trunc(sum(score) / 2) AS BIGINT) AS avg_score
FROM n GROUP BY student_id, (rn - 1) // 2 HAVING count(*) = 2
"""


def count_window_avg(spark: SparkSession, data_dir: str, size: int = 2,
                     chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per student, the integer average of each full group of ``size`` scores."""
    d = running.running_count(_scored(spark, data_dir), ["student_id"], [F.col("score_id")],
                              _chunk(chunk_rows), "__n")
    g = (d.groupBy("student_id", ((F.col("__n") - 1) / size).cast("bigint").alias("__g"))
          .agg(F.count(F.lit(1)).alias("__c"), F.sum("score").alias("__s"), F.max("score_id").alias("last_score_id")))
    return (g.where(F.col("__c") == size)
             .select("student_id", "last_score_id", F.expr(f"__s div {size}").alias("avg_score")))


COUNT_WINDOW_AVG_TTL_SQL = """
WITH o AS (SELECT *, CASE WHEN epoch_us(recorded_at) - lag(epoch_us(recorded_at))
                                  OVER (PARTITION BY student_id ORDER BY score_id) < 86400000000
                          THEN 0 ELSE 1 END AS brk
           FROM course_scores WHERE score IS NOT NULL),
r AS (SELECT *, sum(brk) OVER (PARTITION BY student_id ORDER BY score_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM o),
p AS (SELECT *, row_number() OVER (PARTITION BY student_id, run ORDER BY score_id) AS pos FROM r)
SELECT student_id, max(score_id) AS last_score_id, CAST(trunc(sum(score) / 2) AS BIGINT) AS avg_score
FROM p GROUP BY student_id, run, (pos - 1) // 2 HAVING count(*) = 2
"""


def count_window_avg_ttl(spark: SparkSession, data_dir: str, size: int = 2, ttl="1 day",
                         chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Pairwise averages where a pending partial group expires after ``ttl`` idle.

    A pending group is always the key's latest rows, so it expires exactly
    where two consecutive rows are at least ``ttl`` apart: the key's rows
    are cut into runs there and grouped by position inside each run.
    """
    d = _scored(spark, data_dir).withColumn("__t", F.unix_micros("recorded_at"))
    # Previous row, run number and position in the run all come from
    # chunked scans, so a student with a huge share of rows spreads out.
    d = running.neighbors(d, ["student_id"], "score_id", _chunk(chunk_rows), ["__t"])
    brk = F.coalesce((F.col("__t") - F.col("__prev.__t") >= F.lit(micros(ttl))).cast("bigint"), F.lit(1).cast("bigint"))
    d = running.prefix_aggregate(d, ["student_id"], [F.col("score_id")], _chunk(chunk_rows),
                                 {"__run": ("sum", brk)})
    d = running.running_count(d, ["student_id", "__run"], [F.col("score_id")], _chunk(chunk_rows), "__pos")
    g = (d.groupBy("student_id", "__run", ((F.col("__pos") - 1) / size).cast("bigint").alias("__g"))
          .agg(F.count(F.lit(1)).alias("__c"), F.sum("score").alias("__s"), F.max("score_id").alias("last_score_id")))
    return (g.where(F.col("__c") == size)
             .select("student_id", "last_score_id", F.expr(f"__s div {size}").alias("avg_score")))


COUNTDOWN_ITERATE_SQL = """
SELECT score_id, score AS start, CASE WHEN score > 0 THEN 0 ELSE score - 1 END AS final,
       CASE WHEN score > 0 THEN score ELSE 1 END AS steps
FROM course_scores WHERE score IS NOT NULL
"""


def countdown_iterate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrement each score until it is no longer positive, counting the steps."""
    d = _scored(spark, data_dir).select("score_id", F.col("score").alias("start"),
                                        F.col("score").alias("final"), F.lit(0).alias("steps"))
    out = iterate.iterate_until(
        d,
        step=lambda x: x.withColumn("final", F.col("final") - 1).withColumn("steps", F.col("steps") + 1),
        again=lambda x: F.col("final") > 0)
    return out.select("score_id", "start", "final", "steps")


# ---------------------------------------------------------------- windows

def _daily(df, size):
    return windows.tumbling(df, "recorded_at", size)


def _day_sql(select: str, where: str = "WHERE score IS NOT NULL", group: str = "course, ws") -> str:
    return f"""
SELECT {select}
FROM (SELECT *, epoch_us(recorded_at) - (epoch_us(recorded_at) % 86400000000 + 86400000000) % 86400000000 AS ws
      FROM course_scores {where})
GROUP BY {group}
"""


WINDOW_FOLD_SQL = _day_sql("make_timestamp(ws) AS window_start, make_timestamp(ws + 86400000000) AS window_end, "
                           "0 + sum(score) AS value")


def window_fold(spark: SparkSession, data_dir: str, size="1 day", seed: int = 0) -> DataFrame:
    """Per course and window, ``seed`` plus the score sum, emitted without the course."""
    d = _daily(_scored(spark, data_dir), size)
    g = d.groupBy("course", "window_start", "window_end").agg(F.sum("score").alias("__s"))
    return g.select("window_start", "window_end", (F.lit(seed).cast("bigint") + F.col("__s")).alias("value"))


WINDOW_STATS_SQL = _day_sql("course, make_timestamp(ws + 86400000000) AS window_end, sum(score) AS score_sum, "
                            "max(score) AS score_max, min(score) AS score_min, avg(score) AS score_avg")


def window_stats(spark: SparkSession, data_dir: str, size="1 day") -> DataFrame:
    """Per course and window: sum, max, min and floating average with the window end."""
    d = _daily(_scored(spark, data_dir), size)
    return d.groupBy("course", "window_end").agg(
        F.sum("score").alias("score_sum"), F.max("score").alias("score_max"),
        F.min("score").alias("score_min"), F.avg("score").alias("score_avg"))


WINDOW_ARGMAX_SQL = _day_sql(
    "arg_max(score_id, (score, score_id)) AS score_id, arg_max(student_id, (score, score_id)) AS student_id, "
    "course, max(score) AS score, arg_max(recorded_at, (score, score_id)) AS recorded_at, "
    "make_timestamp(ws + 86400000000) AS window_end")


def window_argmax(spark: SparkSession, data_dir: str, size="1 day") -> DataFrame:
    """Per course and window, the row with the highest score (later row wins ties)."""
    d = _daily(_scored(spark, data_dir), size)
    top = F.max_by(F.struct("score_id", "student_id", "course", "score", "recorded_at"),
                   F.struct("score", "score_id"))
    g = d.groupBy("course", "window_end").agg(top.alias("__r"))
    return g.select("__r.score_id", "__r.student_id", "__r.course", "__r.score", "__r.recorded_at", "window_end")


WINDOW_MEDIAN_MODE_SQL = _day_sql(
    "course, make_timestamp(ws) AS window_start, count(*) AS n, "
    "CAST(quantile_cont(score, 0.5) AS DOUBLE) AS median, "
    "CAST(arg_max(score, 0) AS INT) AS mode").replace(
    "CAST(arg_max(score, 0) AS INT) AS mode", "mode() WITHIN GROUP (ORDER BY score) AS mode")


def window_median_mode(spark: SparkSession, data_dir: str, size="1 day") -> DataFrame:
    """Per course and window, the median and most frequent score (lowest wins ties)."""
    d = _daily(_scored(spark, data_dir), size)
    return d.groupBy("course", "window_start").agg(
        F.count(F.lit(1)).alias("n"), F.median("score").cast("double").alias("median"),
        F.mode("score", deterministic=True).alias("mode"))


WINDOW_REDUCE_SQL = _day_sql(
    "course, make_timestamp(ws) AS window_start, make_timestamp(ws + 86400000000) AS window_end, "
    "sum(score) AS score_sum, min(score_id) AS first_score_id, arg_min(student_id, score_id) AS first_student_id",
    where="")


def window_reduce(spark: SparkSession, data_dir: str, size="1 day") -> DataFrame:
    """Per course and window, the score sum and the first row's other fields."""
    d = _daily(tables.course_scores(spark, data_dir), size)
    g = d.groupBy("course", "window_start", "window_end").agg(
        F.sum(F.col("score").cast("bigint")).alias("score_sum"),
        F.min(F.struct("score_id", "student_id")).alias("__f"))
    return g.select("course", "window_start", "window_end", "score_sum",
                    F.col("__f.score_id").alias("first_score_id"), F.col("__f.student_id").alias("first_student_id"))


WINDOW_AVG_SQL = _day_sql(
    "course, make_timestamp(ws) AS window_start, make_timestamp(ws + 86400000000) AS window_end, "
    "count(*) AS n, CAST(trunc(sum(score) / count(*)) AS BIGINT) AS avg_score")


def window_avg(spark: SparkSession, data_dir: str, size="1 day") -> DataFrame:
    """Per course and window, the integer (truncated) average score."""
    d = _daily(_scored(spark, data_dir), size)
    g = d.groupBy("course", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("__s"))
    return g.select("course", "window_start", "window_end", "n", F.expr("__s div n").alias("avg_score"))


# ---------------------------------------------------------------- resumable stream

RUNNING_AVG_RESUMABLE_SQL = """
SELECT score_id, course, count(*) OVER w AS n,
       CAST(trunc(sum(score) OVER w / count(*) OVER w) AS BIGINT) AS avg_score
FROM course_scores WHERE score IS NOT NULL
WINDOW w AS (PARTITION BY course ORDER BY score_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def score_stream(spark: SparkSession, folder: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Course-score files of ``folder`` as a stream, files taken in arrival order."""
    return tables.stream(spark, folder, "course_scores", glob, max_files_per_trigger)


def running_avg_resumable(spark: SparkSession, data_dir: str, work: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per course, the running count and truncated average score, as a resumable stream.

    State and progress are kept below ``work`` (by default a folder fixed
    for ``data_dir`` under the checkpoint root), so calling this again
    resumes the stream and returns the same rows, none repeated.
    """
    base = work or stable_work_dir(spark, "running_avg_resumable", data_dir)
    stream = score_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    out = running_average.run(spark, stream, "course", "score_id", "score",
                              f"{base}/rows", f"{base}/checkpoint")
    return out
