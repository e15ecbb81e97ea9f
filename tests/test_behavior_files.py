import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from eventide.sources import behavior_files as bf

SCHEMA = "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts BIGINT"

# Made-up rows with awkward text: empty vs null, commas, quotes, tabs, edge spaces.
ROWS = [
    (1, 10, 100, "pv", 1000),
    (2, 20, None, "", 2000),
    (3, 30, 300, None, 3000),
    (4, 40, 400, "a,b", 4000),
    (5, 50, 500, 'say "hi"', 5000),
    (6, 60, 600, "\ttab", 6000),
    (7, 70, 700, "  both  ", 7000),
    (None, None, None, None, None),
]


def test_round_trip_keeps_every_value(spark, tmp_path):
    path = str(tmp_path / "csv")
    bf.write_behavior_csv(spark.createDataFrame(ROWS, SCHEMA), path)
    got = sorted((tuple(r) for r in bf.read_behavior_csv(spark, path).collect()), key=repr)
    assert got == sorted(ROWS, key=repr)


@pytest.mark.parametrize("line", ["1,2,3,pv", "1,2,3,pv,5,6", "1,x,3,pv,5", "1,2,3.5,pv,5"])
def test_malformed_line_fails_the_job(spark, tmp_path, line):
    path = tmp_path / "bad.csv"
    path.write_text("1,2,3,pv,5\n" + line + "\n")
    with pytest.raises((Py4JJavaError, PySparkException)):
        bf.read_behavior_csv(spark, str(path)).collect()


def test_folder_reads_matching_files_once_across_restarts(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    (folder / "a.csv").write_text("1,1,1,pv,1\n2,2,2,buy,2\n")
    (folder / "a.tmp").write_text("9,9,9,pv,9\n")
    first = bf.ingest_behavior_folder(spark, str(folder), out, cp)
    assert sorted(r.user_id for r in first.collect()) == [1, 2]
    (folder / "b.csv").write_text('3,3,3,"",3\n')
    again = bf.ingest_behavior_folder(spark, str(folder), out, cp)
    rows = sorted((r.user_id, r.behavior, r.source_file) for r in again.collect())
    assert rows == [(1, "pv", "a.csv"), (2, "buy", "a.csv"), (3, "", "b.csv")]
    assert os.path.exists(cp)
