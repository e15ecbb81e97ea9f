import pytest
from eventide.plans import locations as loc
from tests.conftest import assert_same


def test_session_join_on_the_chunked_plan(spark, sf001):
    from pyspark.sql import functions as F
    from eventide.operators import joins
    from eventide.sources import tables
    b = tables.user_behavior(spark, sf001).select("user_id", "ts", F.struct("line_no").alias("__row"))
    p = tables.user_locations(spark, sf001).select("user_id", "ts_ms", F.struct("ping_id", "city").alias("__row"))
    j = joins.session_join(b, p, "user_id", F.col("ts") * F.lit(1_000_000), F.col("ts_ms") * F.lit(1000),
                           "30 minutes", hot_key_rows=0)
    got = j.select("user_id", F.timestamp_micros("session_start_us").alias("session_start"),
                   F.col("left.line_no").alias("line_no"), F.col("right.ping_id").alias("ping_id"),
                   F.col("right.city").alias("city"))
    assert_same(got, sf001, loc.LOCATION_SESSION_WINDOW_JOIN_SQL)
