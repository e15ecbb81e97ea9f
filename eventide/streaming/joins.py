"""Joins of two live streams whose results don't depend on which stream is ahead.

Both sides of a join stay in the query's state, so a row finds its partners
however late it or they come; nothing is dropped for being late, and the state
grows with the streams.  It lies on disk and in the checkpoint.  What is reported
for a row may be corrected by a later one.  Reports are therefore written per
micro-batch and only ever added to, and reading them picks what holds now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import windows
from eventide.streaming import batches

#: Tasks that the rows of one category are dealt over.
SHARES = 16


def window_left_join(spark: SparkSession, left: DataFrame, right: DataFrame, key: str, row_id: str,
                     left_time: Column, right_time: Column, size, out_dir: str, checkpoint: str) -> DataFrame:
    """Each left row with every right row of its key and tumbling window, or alone.

    A left row is first reported alone.  That report no longer holds once a right
    row of its window has come, at once or in any later micro-batch or run.  `row_id`
    tells left rows apart; copies of a row with equal ids are joined each.
    """
    rows = windows.tumbling(left, left_time, size).drop("window_end")
    partners = windows.tumbling(right, right_time, size).drop("window_end")
    pairs = rows.join(partners, [key, "window_start"]).withColumn("paired", F.lit(True))
    alone = rows.withColumn("paired", F.lit(False))
    reports = pairs.unionByName(alone, allowMissingColumns=True)
    with batches.state_on_disk(spark):
        batches.run_available(reports.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
            lambda batch, number: batches.write_batch(batch, out_dir, number)))
    written = batches.read_batches(spark, out_dir, reports.schema)
    paired = written.where("paired")
    still_alone = written.where("NOT paired").join(paired.select(row_id).distinct(), row_id, "left_anti")
    return paired.unionByName(still_alone).drop("paired")


def first_or_current(spark: SparkSession, rows: DataFrame, changes: DataFrame, key: str, row_id: str,
                     at: str, changed_at: str, version: str, values: list[str], out_dir: str,
                     checkpoint: str) -> DataFrame:
    """Each row with the change of its key in effect at its time; a row before the first change waits for it.

    A waiting row lies in the join's state without limit, and is released by the first
    change of its key that arrives.  A change that arrives after a row that it applies
    to corrects the row's result.  `at` and `changed_at` are microseconds; of changes
    at one time the largest `version` counts.  Returns `row_id`, `key`, `released_at`
    (microseconds), `version` and `values`.
    """
    dealt = rows.withColumn("share", F.pmod(F.xxhash64(row_id), F.lit(SHARES)).cast("int"))
    repeated = changes.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    met = dealt.join(repeated, [key, "share"])
    # The latest change up to the row's time goes before all others, then the earliest one.
    applies = F.col(changed_at) <= F.col(at)
    nearness = F.when(applies, F.col(changed_at)).otherwise(-F.col(changed_at))
    found = met.select(row_id, key, F.struct(
        applies.alias("applies"), nearness.alias("nearness"), version,
        F.greatest(at, changed_at).alias("released_at"), *values).alias("found"))

    def best(reports: DataFrame) -> DataFrame:
        return reports.groupBy(row_id, key).agg(F.max("found").alias("found"))

    with batches.state_on_disk(spark):
        batches.run_available(found.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
            lambda batch, number: batches.write_batch(best(batch), out_dir, number)))
    now = best(batches.read_batches(spark, out_dir, found.schema))
    return now.select(row_id, key, "found.released_at", f"found.{version}", *[f"found.{v}" for v in values])
