"""Large tables are dealt to more tasks, not to larger ones, and busy groups to several."""

import pytest
from pyspark.sql import functions as F

from eventide.operators import joins, pairs, running, windows


def test_tasks_grow_in_number_with_the_table(spark):
    rows = spark.range(100_000)
    dealt = running.in_bounded_tasks(rows, ["id"], 100_000, task_rows=2_000)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 100_000 and len(sizes) == 50 and max(sizes) < 3_000
    assert running.in_bounded_tasks(rows, ["id"], 100_000, task_rows=100_000) is rows


def test_no_task_holds_a_large_share_of_a_large_table(spark):
    dealt = running.in_bounded_tasks(spark.range(4_000_000), ["id"], 4_000_000)
    assert max(r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()) < 150_000


def test_busy_session_is_paired_in_blocks(spark):
    left = spark.range(30).select(F.lit(1).alias("user"), F.struct((F.col("id") % 29).alias("a")).alias("__row"))
    right = spark.range(50).select(F.lit(1).alias("user"), F.struct((F.col("id") % 49).alias("b")).alias("__row"))
    pairs = joins.session_join(left, right, "user", F.lit(0), F.lit(5), "1 second", block=7)
    assert pairs.columns == ["user", "session_start_us", "left", "right"]
    # Repeated rows count: one row is there twice on each side.
    assert sorted((r.left.a, r.right.b) for r in pairs.collect()) == sorted((i % 29, j % 49) for i in range(30) for j in range(50))


@pytest.mark.parametrize("gap_per_row", [False, True])
def test_sessions_of_a_large_table_run_in_more_tasks_than_shuffle_partitions(spark, gap_per_row):
    gap = F.lit(1_000_000) if gap_per_row else "1 second"
    n = 9 * running.TASK_ROWS
    rows = spark.range(n).select((F.col("id") % 100_000).alias("user"), F.timestamp_seconds(F.lit(0)).alias("at"))
    found = windows.session_summary(rows, ["user"], "at", gap, {"events": F.count("*")})
    tasks = found.groupBy(F.spark_partition_id()).agg(F.count("*").alias("sessions"), F.sum("events").alias("events")).collect()
    assert len(tasks) == 9 and sum(t.sessions for t in tasks) == 100_000 and sum(t.events for t in tasks) == n


def test_pairs_of_a_busy_group_are_made_by_several_tasks(spark):
    made = pairs.member_pairs(spark.range(3_000).select(F.lit(1).alias("user"), "id"), "user", "id")
    tasks = [r["count"] for r in made.groupBy(F.spark_partition_id()).count().collect()]
    assert len(tasks) > 1 and sum(tasks) == 3_000 * 2_999 // 2


def test_shared_groups_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TASK_PAIRS", 1_000)
    rows = spark.range(400).select((F.col("id") % 2).alias("user"), F.floor(F.col("id") / 2).alias("item"))
    shared = pairs.shared_groups(rows, "user", "item", "users")
    tasks = shared.groupBy(F.spark_partition_id()).agg(F.count("*").alias("pairs"), F.min("users").alias("users")).collect()
    assert sum(t.pairs for t in tasks) == 200 * 199 // 2 and {t.users for t in tasks} == {2}
    assert len(tasks) == 40 and max(t.pairs for t in tasks) < 1_000
