"""Jobs over the two student lists (``student_roster``) and course scores.

Includes the relational jobs (unions, joins) and the connector jobs that
write students to a CSV-backed table, a search index and a warehouse
table, then read the result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.recordio import join_fields
from eventide.operators import joins
from eventide.session import work_dir
from eventide.sources import catalog, files, search_index, tables

COURSE_LIST_BROADCAST_SQL = """
SELECT student_id, name, roster,
       (SELECT coalesce(list(DISTINCT course ORDER BY course), []) FROM course_scores) AS courses
FROM student_roster
"""


def course_list_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student row with the complete sorted list of course names."""
    roster = tables.student_roster(spark, data_dir).select("student_id", "name", "roster")
    return joins.broadcast_list(roster, tables.course_scores(spark, data_dir), "course", "courses")


def _lists(spark, data_dir):
    r = tables.student_roster(spark, data_dir)
    return (r.where(F.col("roster") == "a").select("student_id", "name"),
            r.where(F.col("roster") == "b").select("student_id", "name"))


ROSTER_UNION_ALL_SQL = """
SELECT student_id, name FROM student_roster WHERE roster = 'a'
UNION ALL
SELECT student_id, name FROM student_roster WHERE roster = 'b'
"""


def roster_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both student lists merged, duplicates kept."""
    a, b = _lists(spark, data_dir)
    return a.unionByName(b)


ROSTER_UNION_DISTINCT_SQL = """
SELECT student_id, name FROM student_roster WHERE roster = 'a'
UNION
SELECT student_id, name FROM student_roster WHERE roster = 'b'
"""


def roster_union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set union of the two student lists."""
    a, b = _lists(spark, data_dir)
    return a.unionByName(b).distinct()


ROSTER_COURSE_JOIN_SQL = """
SELECT true AS is_add, u.student_id, u.name, s.score_id, s.course, s.score
FROM (SELECT student_id, name FROM student_roster WHERE roster = 'a'
      UNION
      SELECT student_id, name FROM student_roster WHERE roster = 'b') u
JOIN course_scores s ON u.student_id = s.student_id
"""


def roster_course_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct union of the lists joined with scores, as an add-only changelog.

    The lists and scores are registered as named views and joined in SQL;
    an insert-only result has only additions, so every row has
    ``is_add = true``.
    """
    a, b = _lists(spark, data_dir)
    catalog.register_view(a, "eventide_roster_a")
    catalog.register_view(b, "eventide_roster_b")
    catalog.register_view(tables.course_scores(spark, data_dir), "eventide_course_scores")
    return spark.sql("""
        SELECT true AS is_add, u.student_id, u.name, s.score_id, s.course, s.score
        FROM (SELECT student_id, name FROM eventide_roster_a
              UNION
              SELECT student_id, name FROM eventide_roster_b) u
        JOIN eventide_course_scores s ON u.student_id = s.student_id
    """)


STUDENT_SCORE_LEFT_JOIN_SQL = """
SELECT {'student_id': r.student_id, 'name': r.name, 'sex': r.sex, 'age': r.age, 'roster': r.roster} AS student,
       CASE WHEN s.score_id IS NULL THEN NULL
            ELSE {'score_id': s.score_id, 'course': s.course, 'score': s.score} END AS score
FROM student_roster r LEFT JOIN course_scores s ON r.student_id = s.student_id
"""


def student_score_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student row with each of its scores, or a null score when it has none."""
    r = tables.student_roster(spark, data_dir)
    s = tables.course_scores(spark, data_dir).select(
        F.col("student_id").alias("__sid"), "score_id", "course", "score")
    j = r.join(s, r["student_id"] == s["__sid"], "left")
    return j.select(
        F.struct("student_id", "name", "sex", "age", "roster").alias("student"),
        F.when(F.col("score_id").isNotNull(), F.struct("score_id", "course", "score")).alias("score"))


STUDENT_SCORE_LEFT_JOIN_DEFAULT_SQL = """
SELECT r.student_id, r.name, coalesce(s.score_id, -1) AS score_id, coalesce(s.course, '-1') AS course,
       CASE WHEN s.score_id IS NULL THEN -1 ELSE s.score END AS score
FROM student_roster r LEFT JOIN course_scores s ON r.student_id = s.student_id
WHERE s.score_id IS NULL OR s.score < 10
"""


def student_score_left_join_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join keeping only low scores; unmatched students get default values.

    The score test runs after the join, so a student whose scores are all
    high disappears instead of being padded.
    """
    r = tables.student_roster(spark, data_dir).select("student_id", "name")
    s = tables.course_scores(spark, data_dir).select(
        F.col("student_id").alias("__sid"), "score_id", "course", "score")
    j = r.join(s, r["student_id"] == s["__sid"], "left")
    unmatched = F.col("score_id").isNull()
    return (j.where(unmatched | (F.col("score") < 10))
             .select("student_id", "name",
                     F.coalesce(F.col("score_id"), F.lit(-1).cast("bigint")).alias("score_id"),
                     F.when(unmatched, F.lit("-1")).otherwise(F.col("course")).alias("course"),
                     F.when(unmatched, F.lit(-1)).otherwise(F.col("score")).alias("score")))


STUDENT_CSV_EXPORT_SQL = """
SELECT name AS my_name, age AS my_age FROM student_roster
"""

# Options that keep values exactly: no trimming, nulls as \\N, empty strings as
# "" (Spark's default), line breaks and quotes inside quotes.
CSV_EXACT = {"header": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "nullValue": "\\N", "escape": '"', "multiLine": "true", "encoding": "UTF-8"}


def student_csv_export(spark: SparkSession, data_dir: str, table: str | None = None,
                       location: str | None = None) -> DataFrame:
    """Insert names and ages into a CSV-backed table declared as (my_name, my_age).

    Columns are matched by position, not name.  Returns the table read back.
    Without a table name and location, each run declares a new table in a
    new folder.
    """
    loc = location or work_dir(spark, "student_csv")
    table = table or "student_names_" + loc.rstrip("/").rsplit("/", 1)[-1][:12]
    catalog.declare_table(spark, table, "my_name STRING, my_age INT", "csv", loc, CSV_EXACT)
    catalog.insert_by_position(tables.student_roster(spark, data_dir).select("name", "age"), table)
    return spark.table(table)


STUDENT_INDEX_LOAD_SQL = """
SELECT name AS s_name, age AS s_age, sex AS s_sex FROM student_roster
"""

INDEX_SINK_FIELDS = "s_name STRING, s_age INT, s_sex STRING"


def student_index_load(spark: SparkSession, data_dir: str, host: str | None = None,
                       index: str = "students", user: str | None = None,
                       password: str | None = None) -> DataFrame:
    """Append every student as a document (s_name, s_age, s_sex) and read the index back."""
    search_index.register(spark)
    host = host or search_index.file_host(work_dir(spark, "search_index"))
    opts = {"host": host, "index": index}
    if user is not None:
        opts.update(user=user, password=password or "")
    docs = tables.student_roster(spark, data_dir).select(
        F.col("name").alias("s_name"), F.col("age").alias("s_age"), F.col("sex").alias("s_sex"))
    docs.write.format(search_index.FORMAT).options(**opts).mode("append").save()
    return spark.read.format(search_index.FORMAT).options(**opts).schema(INDEX_SINK_FIELDS).load()


INDEX_SOURCE_FIELDS = "name STRING, age INT, course STRING"


def export_index_lines(spark: SparkSession, host: str, index: str, out_dir: str,
                       fields: str = INDEX_SOURCE_FIELDS, user: str | None = None,
                       password: str | None = None) -> DataFrame:
    """Read every document of ``index`` into declared ``fields`` and write text lines.

    Each line joins the field values with ',' and writes null as 'null';
    the output folder is replaced.  Returns the lines.
    """
    search_index.register(spark)
    opts = {"host": host, "index": index}
    if user is not None:
        opts.update(user=user, password=password or "")
    docs = spark.read.format(search_index.FORMAT).options(**opts).schema(fields).load()
    lines = docs.select(join_fields([F.col(c) for c in docs.columns]).alias("line"))
    files.write_text(lines, F.col("line"), out_dir, "overwrite")
    return lines


WAREHOUSE_APPEND_SQL = """
SELECT course AS str, CAST(count(score) AS INT) AS v1, max(score) AS v2 FROM course_scores GROUP BY course
"""


def warehouse_append(spark: SparkSession, data_dir: str, table: str = "course_score_summary",
                     location: str | None = None) -> DataFrame:
    """Append one (course, score count, best score) row per course to a warehouse table.

    Existing rows stay; running twice leaves two copies.  Returns the rows
    this run appended.
    """
    loc = location or work_dir(spark, "warehouse/course_score_summary", fresh=False)
    catalog.declare_table(spark, table, "str STRING, v1 INT, v2 INT", "parquet", loc)
    summary = (tables.course_scores(spark, data_dir).groupBy("course")
               .agg(F.count("score").cast("int").alias("v1"), F.max("score").alias("v2"))
               .select(F.col("course").alias("str"), "v1", "v2"))
    catalog.insert_by_position(summary, table)
    return summary


OPERATION_SNAPSHOT_SQL = """
SELECT pk_id, id FROM operation_versions
WHERE start_dt <= DATE '2026-06-04' AND end_dt >= DATE '2026-06-04'
  AND org_id = (SELECT org_id FROM operation_versions GROUP BY org_id ORDER BY count(*) DESC, org_id LIMIT 1)
"""


def operation_snapshot(spark: SparkSession, data_dir: str, day: str = "2026-06-04",
                       org_id: str | None = None) -> DataFrame:
    """Operation versions valid on ``day`` for one organisation.

    Both bounds are inclusive and the organisation must match exactly.
    Without ``org_id`` the most frequent organisation is used.  The date
    and organisation filters reach the table scan as pushed filters.
    """
    versions = tables.operation_versions(spark, data_dir)
    if org_id is None:
        top = (versions.groupBy("org_id").count()
               .orderBy(F.col("count").desc(), F.col("org_id")).limit(1))
        org = top.select("org_id").scalar()
    else:
        org = F.lit(org_id)
    valid = catalog.versions_valid_on(versions, day)
    return valid.where(F.col("org_id") == org).select("pk_id", "id")
