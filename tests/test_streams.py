import os
import shutil

import pytest
from eventide.plans import behavior
from eventide.sources import tables
from tests.conftest import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_window_counts_stream_emits_closed_windows(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    got = behavior.item_window_counts_stream(spark, data_dir, work=str(tmp_path / "w"))
    assert_same(got, data_dir, behavior.ITEM_WINDOW_COUNTS_STREAM_SQL)


def _arrival_files(spark, data_dir, folder, n):
    """user_behavior cut into ``n`` files by arrival time, earliest first."""
    src = os.path.join(folder, "ranges")
    tables.user_behavior(spark, data_dir).repartitionByRange(n, "received_at", "line_no").write.parquet(src)
    return [os.path.join(src, p) for p in sorted(os.listdir(src)) if p.endswith(".parquet")]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_pair_match_stream_matches_the_batch_rule(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    got = behavior.cart_buy_pair_match_stream(spark, data_dir, work=str(tmp_path / "w"))
    assert_same(got, data_dir, behavior.CART_BUY_PAIR_MATCH_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_sessions_stream_emits_closed_sessions(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    got = behavior.user_sessions_stream(spark, data_dir, work=str(tmp_path / "w"))
    assert_same(got, data_dir, behavior.USER_SESSIONS_STREAM_SQL)
