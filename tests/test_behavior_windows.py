import pytest

from eventide.plans import behavior as b
from tests.conftest import assert_same

CASES = [
    (b.tumbling_window_counts, b.TUMBLING_WINDOW_COUNTS_SQL),
    (b.offset_window_counts, b.OFFSET_WINDOW_COUNTS_SQL),
    (b.sliding_window_counts, b.SLIDING_WINDOW_COUNTS_SQL),
    (b.session_windows, b.SESSION_WINDOWS_SQL),
    (b.dynamic_session_windows, b.DYNAMIC_SESSION_WINDOWS_SQL),
    (b.global_window_totals, b.GLOBAL_WINDOW_TOTALS_SQL),
    (b.window_all_counts, b.WINDOW_ALL_COUNTS_SQL),
    (b.window_panes, b.WINDOW_PANES_SQL),
    (b.window_concat, b.WINDOW_CONCAT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_sessions_with_small_chunks(spark, request, which):
    from pyspark.sql import functions as F
    from eventide.operators import windows
    from eventide.sources import tables
    data_dir = request.getfixturevalue(which)
    d = tables.user_behavior(spark, data_dir).withColumn("event_time", F.timestamp_seconds("ts"))
    got = windows.session_summary(d, ["user_id"], "event_time", "30 minutes",
                                  {"events": F.count(F.lit(1)), "items": F.countDistinct("item_id")},
                                  chunk_us=600_000_000, hot_key_rows=0)
    assert_same(got, data_dir, b.SESSION_WINDOWS_SQL)


def test_session_tagging_matches_the_summary(spark, sf001):
    from pyspark.sql import functions as F
    from eventide.operators import windows
    from eventide.sources import tables
    d = tables.user_behavior(spark, sf001).withColumn("event_time", F.timestamp_seconds("ts"))
    tagged = windows.session_windows(d, ["user_id"], "event_time", "30 minutes")
    per_session = tagged.groupBy("user_id", "session_start", "session_end").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("item_id").alias("items"))
    assert_same(per_session, sf001, b.SESSION_WINDOWS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_dynamic_sessions_on_the_chunked_plan(spark, request, which):
    from pyspark.sql import functions as F
    from eventide.operators import windows
    from eventide.sources import tables
    data_dir = request.getfixturevalue(which)
    d = tables.user_behavior(spark, data_dir).withColumn("event_time", F.timestamp_seconds("ts"))
    gap = F.when(F.col("behavior") == "pv", F.lit(600_000_000)).otherwise(F.lit(3_600_000_000))
    got = windows.session_summary(d, ["user_id"], "event_time", gap, {"events": F.count(F.lit(1))},
                                  chunk_us=900_000_000, hot_key_rows=0)
    assert_same(got, data_dir, b.DYNAMIC_SESSION_WINDOWS_SQL)
