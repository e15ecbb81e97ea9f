"""Purchase predictions: better than the plain share of buyers, and blind to the day they predict."""

import math

import pytest
from pyspark.sql import functions as F

from eventide.plans import forecasts
from eventide.sources import tables


def test_predictions_beat_the_share_of_buyers(spark, sf001):
    rows = forecasts.purchase_prediction(spark, sf001).collect()
    assert len({r.user_id for r in rows}) == len(rows)
    share = sum(r.bought for r in rows) / len(rows)
    plain = -(share * math.log(share) + (1 - share) * math.log(1 - share))
    kept = [min(max(r.probability, 1e-15), 1 - 1e-15) for r in rows]
    loss = -sum(math.log(p if r.bought else 1 - p) for p, r in zip(kept, rows)) / len(rows)
    assert loss <= 0.9 * plain


def test_the_newest_day_moves_no_probability(spark, sf0001, tmp_path):
    records = tables.user_behavior(spark, sf0001).where("ts <= unix_seconds(received_at)")
    newest = F.floor(F.col("ts") / 86_400) == records.agg(F.max(F.floor(F.col("ts") / 86_400))).first()[0]
    # Made-up input: on the newest day everybody buys, and the rows are shuffled.
    records.withColumn("behavior", F.when(newest, "buy").otherwise(F.col("behavior"))).orderBy(F.rand(3)).write.parquet(f"{tmp_path}/user_behavior.parquet")
    before = {r.user_id: r.probability for r in forecasts.purchase_prediction(spark, sf0001).collect()}
    after = {r.user_id: r.probability for r in forecasts.purchase_prediction(spark, str(tmp_path)).collect()}
    assert after == pytest.approx(before, abs=0.01) and max(before.values()) > 0


def test_without_earlier_days_every_probability_is_zero(spark, tmp_path):
    schema = tables.SCHEMAS["user_behavior"]
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/a/user_behavior.parquet")
    assert forecasts.purchase_prediction(spark, f"{tmp_path}/a").collect() == []
    rows = spark.sql("SELECT 1L user_id, 2L item_id, 3 category_id, 'buy' behavior, ts, ts line_no, timestamp_seconds(ts) received_at FROM VALUES (5L), (86405L) t(ts)")
    rows.write.parquet(f"{tmp_path}/b/user_behavior.parquet")
    assert [tuple(r) for r in forecasts.purchase_prediction(spark, f"{tmp_path}/b").collect()] == [(1, 0.0, True)]
