import pytest

from eventide.plans import students as st
from tests.conftest import assert_same

CASES = [
    (st.course_list_broadcast, st.COURSE_LIST_BROADCAST_SQL),
    (st.roster_union_all, st.ROSTER_UNION_ALL_SQL),
    (st.roster_union_distinct, st.ROSTER_UNION_DISTINCT_SQL),
    (st.roster_course_join, st.ROSTER_COURSE_JOIN_SQL),
    (st.student_score_left_join, st.STUDENT_SCORE_LEFT_JOIN_SQL),
    (st.student_score_left_join_default, st.STUDENT_SCORE_LEFT_JOIN_DEFAULT_SQL),
    (st.student_csv_export, st.STUDENT_CSV_EXPORT_SQL),
    (st.student_index_load, st.STUDENT_INDEX_LOAD_SQL),
    (st.warehouse_append, st.WAREHOUSE_APPEND_SQL),
    (st.operation_snapshot, st.OPERATION_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_warehouse_append_keeps_earlier_rows(spark, sf001, tmp_path):
    loc = str(tmp_path / "summary")
    first = st.warehouse_append(spark, sf001, table="summary_twice", location=loc).count()
    st.warehouse_append(spark, sf001, table="summary_twice", location=loc)
    assert spark.table("summary_twice").count() == 2 * first


def test_operation_snapshot_pushes_filters_to_the_scan(spark, sf001):
    plan = st.operation_snapshot(spark, sf001, org_id="7")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "start_dt" in plan and "org_id" in plan


def test_register_view_renames_by_position(spark):
    from eventide.sources import catalog
    df = spark.createDataFrame([(1, "x"), (2, "y")], "a INT, b STRING")
    catalog.register_view(df, "positional_view", ["id", "label"])
    assert [tuple(r) for r in spark.sql("SELECT label, id FROM positional_view ORDER BY id").collect()] \
        == [("x", 1), ("y", 2)]
