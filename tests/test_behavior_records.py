import pytest

from eventide.plans import behavior as b
from tests.conftest import assert_same

CASES = [
    (b.behavior_dedupe, b.BEHAVIOR_DEDUPE_SQL),
    (b.behavior_json_export, None),
    (b.behavior_split_select, b.BEHAVIOR_SPLIT_SELECT_SQL),
    (b.behavior_side_outputs, b.BEHAVIOR_SIDE_OUTPUTS_SQL),
    (b.event_time_format, b.EVENT_TIME_FORMAT_SQL),
    (b.rebalance_skewed, b.REBALANCE_SKEWED_SQL),
    (b.running_count, b.RUNNING_COUNT_SQL),
    (b.category_snapshot, b.CATEGORY_SNAPSHOT_SQL),
    (b.late_drop, b.LATE_DROP_SQL),
    (b.late_tolerant_window_counts, b.LATE_TOLERANT_WINDOW_COUNTS_SQL),
    (b.late_classify, b.LATE_CLASSIFY_SQL),
    (b.marker_progress, b.MARKER_PROGRESS_SQL),
    (b.inactivity_alert, b.INACTIVITY_ALERT_SQL),
    (b.cart_buy_pair_match, b.CART_BUY_PAIR_MATCH_SQL),
    (b.cart_buy_unmatched, b.CART_BUY_UNMATCHED_SQL),
]
SQL_CASES = [c for c in CASES if c[1]]


@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


CHUNKED = [
    (b.running_count, b.RUNNING_COUNT_SQL),
    (b.category_snapshot, b.CATEGORY_SNAPSHOT_SQL),
    (b.late_classify, b.LATE_CLASSIFY_SQL),
    (b.marker_progress, b.MARKER_PROGRESS_SQL),
]


@pytest.mark.parametrize("fn,sql", CHUNKED, ids=[c[0].__name__ for c in CHUNKED])
def test_small_chunks_give_the_same_result(spark, sf001, fn, sql):
    # Many small chunks exercise the carry-in between chunks.
    assert_same(fn(spark, sf001, chunk_rows=1000), sf001, sql)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_pair_match_with_tiny_chunks(spark, request, which):
    from pyspark.sql import functions as F
    from eventide.operators import joins
    from eventide.sources import tables
    data_dir = request.getfixturevalue(which)
    d = tables.user_behavior(spark, data_dir)
    row = F.struct("line_no", "ts")
    carts = d.where(F.col("behavior") == "cart").withColumn("__row", row)
    buys = d.where(F.col("behavior") == "buy").withColumn("__row", row)
    pairs, waiting = joins.pair_match(carts, buys, ["user_id", "item_id"], "line_no", chunk_rows=7,
                                      hot_key_rows=0)
    got = pairs.select("user_id", "item_id", F.col("left.line_no").alias("cart_line_no"),
                       F.col("right.line_no").alias("buy_line_no"), F.col("left.ts").alias("cart_ts"),
                       F.col("right.ts").alias("buy_ts"))
    assert_same(got, data_dir, b.CART_BUY_PAIR_MATCH_SQL)
    left = waiting.select(F.when(F.col("side") == "left", F.lit("cart")).otherwise(F.lit("buy")).alias("side"),
                          F.col("row.line_no").alias("line_no"), "user_id", "item_id", F.col("row.ts").alias("ts"))
    assert_same(left, data_dir, b.CART_BUY_UNMATCHED_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_json_export_round_trips_every_record(spark, request, which, tmp_path):
    import json
    from eventide.sources import tables
    data_dir = request.getfixturevalue(which)
    out_dir = str(tmp_path / "json")
    got = b.behavior_json_export(spark, data_dir, out_dir=out_dir)
    fields = ["user_id", "item_id", "category_id", "behavior", "ts"]
    want = sorted(((r.line_no, [(f, r[f]) for f in fields if r[f] is not None])
                   for r in tables.user_behavior(spark, data_dir).collect()), key=repr)
    parsed = sorted(((r.line_no, list(json.loads(r.json).items())) for r in got.collect()), key=repr)
    assert parsed == want
    written = sorted(r.value for r in spark.read.text(out_dir).collect())
    assert written == sorted(r.json for r in got.collect())
