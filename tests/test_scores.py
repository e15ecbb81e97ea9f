import os
import shutil

import pytest

from eventide.plans import scores as s
from eventide.sources import tables
from eventide.streaming import running_average
from tests.conftest import assert_same

CASES = [
    (s.running_min, s.RUNNING_MIN_SQL),
    (s.running_min_by, s.RUNNING_MIN_BY_SQL),
    (lambda sp, d: s.running_min_by(sp, d, tie="last"), s.RUNNING_MIN_BY_LAST_SQL),
    (s.running_reduce, s.RUNNING_REDUCE_SQL),
    (s.running_fold, s.RUNNING_FOLD_SQL),
    (s.count_window_avg, s.COUNT_WINDOW_AVG_SQL),
    (s.count_window_avg_ttl, s.COUNT_WINDOW_AVG_TTL_SQL),
    (s.countdown_iterate, s.COUNTDOWN_ITERATE_SQL),
    (s.window_fold, s.WINDOW_FOLD_SQL),
    (s.window_stats, s.WINDOW_STATS_SQL),
    (s.window_argmax, s.WINDOW_ARGMAX_SQL),
    (s.window_median_mode, s.WINDOW_MEDIAN_MODE_SQL),
    (s.window_reduce, s.WINDOW_REDUCE_SQL),
    (s.window_avg, s.WINDOW_AVG_SQL),
]
IDS = ["running_min", "running_min_by", "running_min_by_last", "running_reduce", "running_fold",
       "count_window_avg", "count_window_avg_ttl", "countdown_iterate", "window_fold", "window_stats",
       "window_argmax", "window_median_mode", "window_reduce", "window_avg"]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_sql_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("fn,sql", [(s.running_min, s.RUNNING_MIN_SQL), (s.running_min_by, s.RUNNING_MIN_BY_SQL),
                                    (s.running_reduce, s.RUNNING_REDUCE_SQL),
                                    (s.count_window_avg, s.COUNT_WINDOW_AVG_SQL)],
                         ids=["running_min", "running_min_by", "running_reduce", "count_window_avg"])
def test_small_chunks_give_the_same_result(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001, chunk_rows=37), sf001, sql)


def _ordered_score_files(spark, data_dir, folder, n):
    """course_scores split by score_id range into ``n`` files, first range first."""
    src = os.path.join(folder, "ranges")
    tables.course_scores(spark, data_dir).repartitionByRange(n, "score_id").write.parquet(src)
    parts = sorted(p for p in os.listdir(src) if p.endswith(".parquet"))
    return [os.path.join(src, p) for p in parts]


def test_running_avg_matches_sql(spark, sf001, tmp_path):
    got = s.running_avg_resumable(spark, sf001, work=str(tmp_path / "w"))
    assert_same(got, sf001, s.RUNNING_AVG_RESUMABLE_SQL)


def test_running_avg_matches_sql_odd_rows(spark, odd_dir, tmp_path):
    got = s.running_avg_resumable(spark, odd_dir, work=str(tmp_path / "w"))
    assert_same(got, odd_dir, s.RUNNING_AVG_RESUMABLE_SQL)


@pytest.mark.parametrize("stop_after", [1, 3])
def test_running_avg_survives_a_restart(spark, sf001, tmp_path, stop_after):
    files = _ordered_score_files(spark, sf001, str(tmp_path), 5)
    source = tmp_path / "source"
    source.mkdir()
    work = str(tmp_path / "work")

    def feed(upto):
        for i, path in enumerate(files[:upto]):
            target = source / f"course_scores-{i:03d}.parquet"
            if not target.exists():
                shutil.copy(path, target)
                os.utime(target, (1_000_000 + i, 1_000_000 + i))
        stream = s.score_stream(spark, str(source), glob="course_scores-*", max_files_per_trigger=1)
        return running_average.run(spark, stream, "course", "score_id", "score",
                                   f"{work}/rows", f"{work}/checkpoint")

    feed(stop_after)                 # stop after some batches
    got = feed(len(files))           # restart from the checkpoint with the rest
    assert_same(got, sf001, s.RUNNING_AVG_RESUMABLE_SQL)


def test_count_window_avg_ttl_with_tiny_chunks(spark, sf001):
    assert_same(s.count_window_avg_ttl(spark, sf001, chunk_rows=5), sf001, s.COUNT_WINDOW_AVG_TTL_SQL)
