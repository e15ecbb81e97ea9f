import pytest

from eventide.sources import database


def test_copy_fails_the_job_on_a_database_error(spark):
    # No driver accepts this made-up URL, so the read fails before any row moves.
    with pytest.raises(Exception):
        database.copy_rows(spark, "jdbc:nosuchdb://nowhere/db", "operation_versions", "operation_copy",
                           ["pk_id", "id"], limit=100)
