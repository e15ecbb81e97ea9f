import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from eventide.plans import logs
from eventide.sources import message_log, tables
from eventide.streaming import log_ingest
from eventide.streaming.hot_items import HotItemsStream
from tests.conftest import assert_same

CASES = [
    (logs.log_end_offsets, logs.LOG_END_OFFSETS_SQL),
    (logs.behavior_log_from_offsets, logs.BEHAVIOR_LOG_FROM_OFFSETS_SQL),
    (logs.behavior_log_ingest, logs.BEHAVIOR_LOG_INGEST_SQL),
    (logs.hot_items_stream, logs.HOT_ITEMS_STREAM_SQL),
    (logs.hot_items_report_stream, logs.HOT_ITEMS_REPORT_STREAM_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_ingest_partitions_the_input(spark, sf001, tmp_path):
    log = tables.behavior_log(spark, sf001)
    out = str(tmp_path / "out")
    log_ingest.ingest(message_log.read_log_files(spark, sf001, stream=True, glob="behavior_log.parquet"),
                      out, str(tmp_path / "cp"))
    valid = log_ingest.valid_rows(spark, out).select("topic", "partition", "offset")
    bad = log_ingest.quarantined_rows(spark, out).select("topic", "partition", "offset")
    both = valid.unionByName(bad)
    assert both.count() == log.count() == both.distinct().count()


def _split_log(spark, data_dir, folder, order_seed):
    """Write the log as one file per (topic, partition), in a shuffled order."""
    log = tables.behavior_log(spark, data_dir)
    keys = [tuple(r) for r in log.select("topic", "partition").distinct().collect()]
    random.Random(order_seed).shuffle(keys)
    paths = []
    for i, (topic, part) in enumerate(keys):
        spark_dir = os.path.join(folder, f"spark-{i:03d}")
        (log.where((F.col("topic") == topic) & (F.col("partition") == part))
            .coalesce(1).write.parquet(spark_dir))
        part_file = [n for n in os.listdir(spark_dir) if n.endswith(".parquet")][0]
        path = os.path.join(folder, f"log-{i:03d}.parquet")
        shutil.copy(os.path.join(spark_dir, part_file), path)
        paths.append(path)
    return log, paths


def test_hot_items_stream_restarts_without_losing_or_repeating_windows(spark, sf001, tmp_path):
    staged = tmp_path / "staged"
    _, paths = _split_log(spark, sf001, str(staged), order_seed=7)
    source = tmp_path / "source"
    source.mkdir()
    work = str(tmp_path / "work")
    partitions = message_log.read_log_files(spark, str(staged), glob="log-*")

    def run(upto):
        for p in paths[:upto]:
            target = source / os.path.basename(p)
            if not target.exists():
                shutil.copy(p, target)
        job = HotItemsStream(spark, f"{work}/state")
        stream = message_log.read_log_files(spark, str(source), stream=True, glob="log-*",
                                            max_files_per_trigger=3)
        job.run(stream, partitions, f"{work}/checkpoint")
        return job

    run(len(paths) // 2)            # stop half way through the log
    job = run(len(paths))           # restart from the checkpoint with the rest
    job.flush()
    assert_same(job.result(), sf001, logs.HOT_ITEMS_STREAM_SQL)


def test_hot_items_stream_ranks_windows_anew_for_late_records_and_new_partitions(spark, sf001, tmp_path):
    # The log cut by append time, with one partition that appears only in the last run
    # and a record made up for the test whose payload is a day older than its append time.
    log = tables.behavior_log(spark, sf001)
    cuts = log.select(F.unix_micros("log_time").alias("t")).approxQuantile("t", [0.4, 0.7], 0.001)
    late = (log.where("value LIKE '%,pv,%'").orderBy("log_time").limit(1)
            .withColumn("log_time", F.timestamp_micros(F.lit(int(cuts[1]) + 1))).withColumn("offset", F.lit(10**9)))
    log = log.unionByName(late)
    new = (F.col("topic") == "behavior-events") & (F.col("partition") == 0)
    run = F.when(new | (F.unix_micros("log_time") > int(cuts[1])), 2).when(F.unix_micros("log_time") > int(cuts[0]), 1).otherwise(0)
    whole, source = str(tmp_path / "whole"), str(tmp_path / "source")
    log.write.parquet(f"{whole}/behavior_log.parquet")
    for n in range(3):
        log.where(run == n).coalesce(1).write.mode("append").parquet(source)
        job = HotItemsStream(spark, str(tmp_path / "state"))
        known = spark.read.parquet(source)
        job.run(spark.readStream.schema(log.schema).parquet(source), known, str(tmp_path / "checkpoint"))
        if n < 2:
            assert job.result().count() > 0
        job.flush()
    assert_same(job.result(), whole, logs.HOT_ITEMS_STREAM_SQL)
