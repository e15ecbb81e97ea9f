"""Jobs about purchases and returning users, on small tables with results written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators import pairs
from eventide.plans import operations, text
from eventide.sources import tables

DAY = 86_400


@pytest.fixture
def save(spark, tmp_path):
    """Writes made-up rows as a raw table, in random order, and returns the folder."""

    def write(table, columns, rows):
        schema = tables.SCHEMAS[table]
        data = [tuple(dict(zip(columns, row)).get(name) for name in schema.names) for row in rows]
        spark.createDataFrame(data, schema).orderBy(F.rand(7)).write.mode("overwrite").parquet(f"{tmp_path}/{table}.parquet")
        return str(tmp_path)

    return write


def _time(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def test_keywords_tell_files_apart(spark, save):
    folder = save("text_lines", ["doc_path", "line_no", "line"], [
        ("a", 1, "The cat, the CAT"), ("a", 2, "dog bird ant"), ("b", 1, "the dog"), ("c", 1, "THE"), ("d", 1, "!?")])
    found = {(r.doc_path, r["rank"]): (r.word, r.occurrences, r.files_with_word, r.score) for r in text.document_keywords(spark, folder).collect()}
    assert found == {("a", 1): ("cat", 2, 1, 2.197225), ("a", 2): ("ant", 1, 1, 1.098612), ("a", 3): ("bird", 1, 1, 1.098612), ("b", 1): ("dog", 1, 2, 0.405465)}


def test_pairs_of_a_large_group_are_made_by_many_tasks(spark):
    rows = spark.range(50).select(F.lit(1).alias("user"), "id").unionByName(spark.createDataFrame([(2, 3), (2, 9), (3, 1)], "user INT, id BIGINT"))
    found = [tuple(r) for r in pairs.member_pairs(rows, "user", "id", block=8).collect()]
    assert sorted(found) == sorted([(1, a, b) for b in range(50) for a in range(b)] + [(2, 3, 9)])


def test_history_has_one_version_a_day_and_stays_as_it_is(spark, save, tmp_path):
    day = dt.date(2026, 1, 1)

    def date(n):
        return None if n is None else day + dt.timedelta(days=n)

    rows = [("a", "x", 0, 20), ("b", "x", 5, 7), ("c", "x", 5, 6), ("d", "x", 10, 12), ("e", "x", 13, 13),
            ("f", "x", 9, 8), ("g", "x", 30, None), ("h", "x ", 1, 1), ("i", "y", 3, 9), ("j", "y", 3, 12)]
    columns = ["pk_id", "id", "start_dt", "end_dt", "org_id", "op_code"]
    folder = save("operation_versions", columns, [(p, i, date(s), date(e), " 1", "o") for p, i, s, e in rows])
    found = operations.operation_history_repair(spark, folder, f"{tmp_path}/once").collect()
    forever = (dt.date(9999, 12, 31) - day).days
    assert sorted((r.id, (r.valid_from - day).days, (r.valid_to - day).days, r.pk_id) for r in found) == [
        ("x", 0, 4, "a"), ("x", 5, 6, "c"), ("x", 7, 7, "b"), ("x", 8, 9, "a"), ("x", 10, 12, "d"), ("x", 13, 13, "e"),
        ("x", 14, 20, "a"), ("x", 30, forever, "g"), ("x ", 1, 1, "h"), ("y", 3, 12, "j")]
    assert [r.pk_id for r in spark.read.parquet(f"{tmp_path}/once/quarantine").collect()] == ["f"]
    folder = save("operation_versions", columns, [(r.pk_id, r.id, r.valid_from, r.valid_to, r.org_id, r.op_code) for r in found])
    again = operations.operation_history_repair(spark, folder, f"{tmp_path}/twice").collect()
    assert sorted(again) == sorted(found)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_history_of_the_whole_table(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    # Every version's days one by one, which only a small table allows.
    versions = tables.operation_versions(spark, data_dir).withColumn("end", F.least(F.coalesce("end_dt", F.lit("2030-01-01").cast("date")), F.lit("2030-01-01").cast("date")))
    days = versions.where("end >= start_dt").select("id", F.explode(F.sequence("start_dt", "end")).alias("day"), F.struct("start_dt", "pk_id").alias("v"))
    expected = days.groupBy("id", "day").agg(F.max("v.start_dt"), F.max("v").alias("v")).select("id", "day", "v.pk_id")
    repaired = operations.operation_history_repair(spark, data_dir, str(tmp_path / "w"))
    found = repaired.select("id", F.explode(F.sequence("valid_from", F.least("valid_to", F.lit("2030-01-01").cast("date")))).alias("day"), "pk_id")
    assert found.count() == expected.count()
    assert found.exceptAll(expected).isEmpty()
