import pytest
from pyspark.sql import functions as F

from eventide.functions import text
from eventide.plans import text as tx
from tests.conftest import assert_same

CASES = [
    (tx.word_count, tx.WORD_COUNT_SQL),
    (tx.word_count_running, tx.WORD_COUNT_RUNNING_SQL),
    (tx.word_count_processing_time, tx.WORD_COUNT_PROCESSING_TIME_SQL),
    (tx.word_count_count_window, tx.WORD_COUNT_COUNT_WINDOW_SQL),
    (tx.word_count_changelog, tx.WORD_COUNT_CHANGELOG_SQL),
    (tx.split_union_recount, tx.SPLIT_UNION_RECOUNT_SQL),
    (tx.split_tokens, tx.SPLIT_TOKENS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("line,pattern,expected", [
    ("", text.SINGLE_SPACE, [""]),
    ("   ", text.SINGLE_SPACE, []),
    (" a  b  ", text.SINGLE_SPACE, ["", "a", "", "b"]),
    ("a\tb\x0bc", text.SINGLE_WHITESPACE, ["a", "b", "c"]),
    ("--To be, or--", text.NON_WORD_RUN, ["", "To", "be", "or"]),
    ("?!", text.NON_WORD_RUN, []),
])
def test_split_pieces_follows_java_rules(spark, line, pattern, expected):
    got = spark.createDataFrame([(line,)], "line string").select(
        text.split_pieces(F.col("line"), pattern).alias("p")).first()["p"]
    assert got == expected


def test_word_tokens_treat_accents_as_separators(spark):
    got = spark.createDataFrame([("Café don't ÉTÉ x_1",)], "line string").select(
        text.word_tokens(F.col("line")).alias("t")).first()["t"]
    assert got == ["caf", "don", "t", "t", "x_1"]
