"""Jobs over lines of text files (``text_lines``).

Arrival order of lines is ``received_at``, then ``doc_path``, then
``line_no``; tokens within a line go left to right (``pos`` from 0).
Running counts per word use the chunked prefix scan, so a very frequent
word does not serialize into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.functions import text
from eventide.operators import running, windows
from eventide.session import work_dir
from eventide.sources import files, tables

HOUR_US = 3_600_000_000
ARRIVAL_COLS = ["received_at", "doc_path", "line_no"]


def _arrival() -> list[Column]:
    return [F.col(c) for c in ARRIVAL_COLS]


def _arrival_chunk(us: int = HOUR_US) -> Column:
    return F.floor(F.unix_micros("received_at") / F.lit(us)).cast("bigint")


def _tokens(spark, data_dir, splitter) -> DataFrame:
    lines = tables.text_lines(spark, data_dir)
    return lines.select("doc_path", "line_no", "received_at",
                        F.posexplode(splitter(F.col("line"))).alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("int"))


def _words(spark, data_dir) -> DataFrame:
    return _tokens(spark, data_dir, text.word_tokens)


WORD_COUNT_SQL = """
SELECT w AS word, count(*) AS count
FROM (SELECT unnest(list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS w
      FROM text_lines)
GROUP BY w
"""


def word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences of every word, written as ``word,count`` CSV files sorted by count per file."""
    counts = _words(spark, data_dir).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    files.write_csv(counts, out_dir or work_dir(spark, "word_count"), sort_within=["count"])
    return counts


WORD_COUNT_RUNNING_SQL = """
WITH t AS (SELECT doc_path, line_no, received_at,
                  list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS ws
           FROM text_lines),
u AS (SELECT doc_path, line_no, received_at, unnest(ws) AS word, unnest(range(len(ws))) AS pos FROM t)
SELECT doc_path, line_no, CAST(pos AS INT) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY received_at, doc_path, line_no, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM u
"""


def _running_words(spark, data_dir) -> DataFrame:
    return running.running_count(_words(spark, data_dir), ["word"], _arrival() + [F.col("pos")],
                                 _arrival_chunk())


def word_count_running(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every word occurrence with that word's running count, also written as text lines."""
    out = _running_words(spark, data_dir).select("doc_path", "line_no", "pos", "word", "running_count")
    line = F.concat_ws(",", "doc_path", "line_no", "pos", "word", "running_count")
    files.write_text(out, line, out_dir or work_dir(spark, "word_count_running"))
    return out


def _java_split_sql(col: str, pattern: str) -> str:
    parts = f"regexp_split_to_array({col}, '{pattern}')"
    last = f"coalesce(list_max(list_transform({parts}, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)), 0)"
    return (f"CASE WHEN {col} = '' THEN [''] ELSE list_filter({parts}, lambda x, i: i <= {last}) END")


WORD_COUNT_PROCESSING_TIME_SQL = f"""
WITH t AS (SELECT epoch_us(received_at) AS a, unnest({_java_split_sql('line', '[ \\t\\n\\x0B\\f\\r]')}) AS word
           FROM text_lines)
SELECT make_timestamp(a - (a % 1000000 + 1000000) % 1000000) AS window_start,
       make_timestamp(a - (a % 1000000 + 1000000) % 1000000 + 1000000) AS window_end, word, count(*) AS count
FROM t GROUP BY 1, 2, 3
"""


def word_count_processing_time(spark: SparkSession, data_dir: str, size="1 second") -> DataFrame:
    """Words per fixed window of arrival time, split on single white-space characters."""
    toks = _tokens(spark, data_dir, lambda c: text.split_pieces(c, text.SINGLE_WHITESPACE))
    d = windows.tumbling(toks, "received_at", size)
    return d.groupBy("window_start", "window_end", "word").agg(F.count(F.lit(1)).alias("count"))


WORD_COUNT_COUNT_WINDOW_SQL = """
WITH t AS (SELECT doc_path, line_no, received_at,
                  list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS ws
           FROM text_lines),
u AS (SELECT doc_path, line_no, received_at, unnest(ws) AS word, unnest(range(len(ws))) AS pos FROM t),
n AS (SELECT word, row_number() OVER (PARTITION BY word ORDER BY received_at, doc_path, line_no, pos) AS n FROM u)
SELECT word, n, least(n, 10) AS window_count FROM n WHERE n % 5 = 0
"""


def word_count_count_window(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 5) -> DataFrame:
    """For each word, every ``slide``-th occurrence emits the count among its last ``size``."""
    r = _running_words(spark, data_dir)
    return (r.where(F.col("running_count") % slide == 0)
             .select("word", F.col("running_count").alias("n"),
                     F.least(F.col("running_count"), F.lit(size).cast("bigint")).alias("window_count")))


WORD_COUNT_CHANGELOG_SQL = """
WITH l AS (SELECT line AS word,
                  row_number() OVER (ORDER BY received_at, doc_path, line_no) AS seq,
                  row_number() OVER (PARTITION BY line ORDER BY received_at, doc_path, line_no) AS k
           FROM text_lines)
SELECT seq, 0 AS step, false AS is_add, word, k - 1 AS count FROM l WHERE k > 1
UNION ALL
SELECT seq, 1, true, word, k FROM l
"""


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grouped count of whole-line words as a retract/add changelog."""
    lines = tables.text_lines(spark, data_dir).withColumnRenamed("line", "word")
    d = running.prefix_aggregate(lines, [], _arrival(), _arrival_chunk(), {"seq": ("sum", F.lit(1).cast("bigint"))})
    d = running.running_count(d, ["word"], _arrival(), _arrival_chunk(), "count")
    out = running.changelog(d, "count")
    return out.select("seq", F.col("step").cast("int"), "is_add", "word", "count")


SPLIT_UNION_RECOUNT_SQL = f"""
WITH t AS (SELECT doc_path, line_no, received_at, {_java_split_sql('line', '[^A-Za-z0-9_]+')} AS ws FROM text_lines),
u AS (SELECT doc_path, line_no, received_at, unnest(ws) AS word, unnest(range(len(ws))) AS pos FROM t),
n AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY received_at, doc_path, line_no, pos) AS n FROM u)
SELECT doc_path, line_no, CAST(pos AS INT) AS pos, word, n * (n + 1) // 2 AS value FROM n
"""


def split_union_recount(spark: SparkSession, data_dir: str, split_word: str = "the") -> DataFrame:
    """Split tokens into ``split_word`` and the rest, count each, union and re-sum.

    Each stream keeps a running count per token; the union is keyed by
    token and the running counts are summed again, so the n-th occurrence
    of a token carries n(n+1)/2.
    """
    toks = _tokens(spark, data_dir, lambda c: text.split_pieces(c, text.NON_WORD_RUN))
    order = _arrival() + [F.col("pos")]
    chunk = _arrival_chunk()
    a = running.running_count(toks.where(F.col("word") == split_word), ["word"], order, chunk, "__n")
    b = running.running_count(toks.where(F.col("word") != split_word), ["word"], order, chunk, "__n")
    both = a.unionByName(b)
    resum = running.prefix_aggregate(both, ["word"], order, chunk, {"value": ("sum", F.col("__n"))})
    return resum.select("doc_path", "line_no", "pos", "word", "value")


SPLIT_TOKENS_SQL = f"""
WITH t AS (SELECT doc_path, line_no, {_java_split_sql('line', ' ')} AS ws FROM text_lines)
SELECT doc_path, line_no, CAST(pos AS INT) AS pos, token
FROM (SELECT doc_path, line_no, unnest(ws) AS token, unnest(range(len(ws))) AS pos FROM t)
"""


def split_tokens(spark: SparkSession, data_dir: str, separator: str = "space") -> DataFrame:
    """Case-preserved pieces of each line under Java split rules.

    ``separator`` is ``'space'`` (a single space), ``'whitespace'`` (one
    white-space character) or ``'nonword'`` (runs of non-[A-Za-z0-9_]).
    """
    pattern = text.SEPARATORS[separator]
    toks = _tokens(spark, data_dir, lambda c: text.split_pieces(c, pattern))
    return toks.select("doc_path", "line_no", "pos", F.col("word").alias("token"))


DOCUMENT_KEYWORDS_SQL = """
WITH w AS (SELECT doc_path, unnest(list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS word
           FROM text_lines),
n AS (SELECT doc_path, word, count(*) AS occurrences FROM w GROUP BY ALL),
f AS (SELECT *, count(*) OVER (PARTITION BY word) AS files_with_word FROM n),
s AS (SELECT *, round(occurrences * ln((SELECT count(DISTINCT doc_path) FROM n) / files_with_word), 6) AS score FROM f)
SELECT doc_path, CAST(row_number() OVER (PARTITION BY doc_path ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, occurrences, files_with_word, score
FROM s WHERE score > 0 QUALIFY rank <= 3
"""


def document_keywords(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` words of each text file that are frequent in it and rare in the others."""
    counts = _words(spark, data_dir).groupBy("doc_path", "word").agg(F.count("*").alias("occurrences"))
    spread = counts.groupBy("word").agg(F.count("*").alias("files_with_word"))
    n_files = counts.select("doc_path").distinct().agg(F.count("*")).scalar()
    score = F.round(F.col("occurrences") * F.log(n_files / F.col("files_with_word")), 6)
    order = Window.partitionBy("doc_path").orderBy(F.desc("score"), "word")
    ranked = counts.join(spread, "word").withColumn("score", score).where("score > 0").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("doc_path", "rank", "word", "occurrences", "files_with_word", "score")
