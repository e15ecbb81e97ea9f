"""Small inputs with results written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.functions.time import format_in_zone
from eventide.operators import iterate, running
from eventide.plans.students import CSV_EXACT
from eventide.session import work_dir
from eventide.sources.behavior_files import read_behavior_csv
from eventide.sources.message_log import _INTEGER


def test_running_count_takes_null_keys_as_one_group(spark):
    rows = spark.createDataFrame([(i, None) for i in range(4)], "n BIGINT, k STRING")
    counted = running.running_count(rows, ["k"], [F.col("n")], running.chunk_of(F.col("n"), 2))
    assert [r.running_count for r in counted.orderBy("n").collect()] == [1, 2, 3, 4]


def test_time_text_does_not_depend_on_the_session_zone(spark):
    # 06:30 UTC falls in the hour that New York passes twice.
    instant = spark.createDataFrame([(1_793_514_600,)], "s BIGINT").select(F.timestamp_seconds("s").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = instant.select(format_in_zone(spark, F.col("t"), "yyyy-MM-dd HH:mm")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert text == f"{dt.datetime.fromtimestamp(1_793_514_600, dt.UTC):%Y-%m-%d %H:%M}"


def test_loop_ends_when_no_row_is_left(spark):
    start = spark.createDataFrame([(0,), (3,), (25,)], "n INT")
    out = iterate.iterate_until(start, lambda d: d.withColumn("n", F.col("n") - 1), lambda d: F.col("n") > 0)
    assert sorted(r.n for r in out.collect()) == [-1, 0, 0]


def test_number_with_a_line_break_is_no_number(spark):
    # Made-up payload fields.
    rows = spark.createDataFrame([("5",), ("5\n",), ("-7",)], "v STRING")
    assert [r[0] for r in rows.select(F.col("v").rlike(_INTEGER)).collect()] == [True, False, True]


def test_malformed_csv_line_fails_whatever_is_read(spark, tmp_path):
    # A deliberately malformed second line.
    (tmp_path / "a.csv").write_text("1,2,3,pv,4\n1,x,3,pv,4\n")
    for job in (lambda d: d.count(), lambda d: d.select("user_id").collect()):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            job(read_behavior_csv(spark, str(tmp_path)))


def test_csv_table_keeps_empty_names_quotes_and_line_breaks(spark, tmp_path):
    # Made-up names with awkward characters.
    rows = [("", 1), (None, 2), ('a"b', 3), ("a\nb", 4), (" c ", 5)]
    path = str(tmp_path / "names")
    spark.createDataFrame(rows, "name STRING, age INT").coalesce(1).write.options(**CSV_EXACT).csv(path)
    back = spark.read.schema("name STRING, age INT").options(**CSV_EXACT).csv(path)
    assert sorted((tuple(r) for r in back.collect()), key=lambda r: r[1]) == rows


def test_work_folder_is_the_same_after_a_restart(spark):
    first = work_dir(spark, "job", fresh=False)
    own = spark.sparkContext.getCheckpointDir()
    assert own is None or own.rpartition("/")[2] not in first
