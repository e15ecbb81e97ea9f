from eventide.plans import behavior
from tests.conftest import assert_same


def test_hot_items_matches_sql(spark, sf001):
    assert_same(behavior.hot_items(spark, sf001), sf001, behavior.HOT_ITEMS_SQL)


def test_hot_items_odd_rows(spark, odd_dir):
    assert_same(behavior.hot_items(spark, odd_dir), odd_dir, behavior.HOT_ITEMS_SQL)


def test_hot_items_report_matches_sql(spark, sf001):
    assert_same(behavior.hot_items_report(spark, sf001), sf001, behavior.HOT_ITEMS_REPORT_SQL)
