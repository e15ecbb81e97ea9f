"""Streams that keep rows waiting: same result whichever input is ahead, and after a restart."""

import datetime as dt

import pytest

from eventide.plans import behavior, locations
from eventide.sources import tables
from eventide.streaming import profiles

T0 = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def _add(spark, folder, table, rows):
    """Add one file of made-up rows; each row gives some of the table's columns."""
    schema = tables.SCHEMAS[table]
    data = [tuple(row.get(name) for name in schema.names) for row in rows]
    spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(str(folder / table))


def _stream(spark, folder, table):
    (folder / table).mkdir(exist_ok=True)
    return tables.stream(spark, str(folder / table), table, "*.parquet", max_files_per_trigger=1)


RECORDS = [dict(line_no=1, user_id=1, item_id=5, behavior="pv", ts=100),
           dict(line_no=2, user_id=1, item_id=6, behavior="pv", ts=110),  # the next window
           dict(line_no=3, user_id=2, item_id=5, behavior="buy", ts=105)]
PINGS = [dict(ping_id=7, user_id=1, city="Aa", ts_ms=109_999), dict(ping_id=7, user_id=1, city="Aa", ts_ms=109_999),
         dict(ping_id=8, user_id=2, city=None, ts_ms=99_999)]


@pytest.mark.parametrize("first", ["user_behavior", "user_locations"])
def test_window_join_of_streams_corrects_rows_reported_alone(spark, tmp_path, first):
    inputs = {"user_behavior": RECORDS, "user_locations": PINGS}

    def run():
        got = locations.join_location_streams(spark, _stream(spark, tmp_path, "user_behavior"),
                                              _stream(spark, tmp_path, "user_locations"), str(tmp_path / "work"))
        return sorted((r.line_no, r.ping_id or 0, r.city) for r in got.collect())

    _add(spark, tmp_path, first, inputs.pop(first))
    assert run() == ([(1, 0, None), (2, 0, None), (3, 0, None)] if first == "user_behavior" else [])
    for table, rows in inputs.items():
        _add(spark, tmp_path, table, rows)
    expected = [(1, 7, "Aa"), (1, 7, "Aa"), (2, 0, None), (3, 0, None)]
    assert run() == expected
    assert run() == expected  # nothing new: nothing lost or repeated


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("first", ["user_behavior", "user_locations"])
def test_profiles_follow_both_streams(spark, tmp_path, monkeypatch, first):
    monkeypatch.setattr(profiles, "SUMMED_EVERY", 2)
    inputs = {
        "user_behavior": [
            [dict(line_no=1, user_id=1, category_id=9, behavior="pv", received_at=_at(1)), dict(line_no=2, user_id=1, behavior="pv", received_at=_at(2))],
            [dict(line_no=3, user_id=1, category_id=4, behavior="pv", received_at=_at(0)), dict(line_no=4, user_id=2, behavior="Buy", received_at=_at(5))],
            [dict(line_no=5, user_id=1, category_id=4, behavior="buy", received_at=_at(3))]],
        "user_locations": [
            [dict(ping_id=1, user_id=1, city="B", ts_ms=7, received_at=_at(1)), dict(ping_id=1, user_id=1, city="A", ts_ms=7, received_at=_at(1))],
            [dict(ping_id=2, user_id=1, city=None, ts_ms=8, received_at=_at(9)), dict(ping_id=3, user_id=3, city=None, ts_ms=8, received_at=_at(4))]]}

    def run():
        got = profiles.keep_profiles(spark, _stream(spark, tmp_path, "user_behavior"), _stream(spark, tmp_path, "user_locations"), str(tmp_path / "work"))
        return sorted((r.user_id, r.views, r.carts, r.favs, r.purchases, r.top_category_id, int(r.last_active.timestamp() - T0.timestamp()), r.last_city)
                      for r in got.collect())

    for table in sorted(inputs, key=lambda name: name != first):
        for rows in inputs[table]:
            _add(spark, tmp_path, table, rows)
        now = run()
    assert now == [(1, 3, 0, 0, 1, 4, 9, "A"), (2, 0, 0, 0, 0, None, 5, None), (3, 0, 0, 0, 0, None, 4, None)]
    assert run() == now  # nothing new: nothing lost or counted twice
