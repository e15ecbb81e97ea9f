"""Idempotent per-micro-batch outputs for ``foreachBatch`` sinks.

Every micro-batch writes its rows to ``<table>/batch=<id>`` with overwrite.
Spark replays a micro-batch with the same id and the same input after a
failure or restart, so a replay replaces its own earlier (possibly
partial) output and no row is written twice.  Readers see the union of
all batch folders.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def write_batch(df: DataFrame, table_dir: str, batch_id) -> None:
    df.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType,
                 max_batch: int | None = None, keep_batch: bool = False) -> DataFrame:
    """All rows written so far (optionally only batches ``<= max_batch``)."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.StringType())])
    if not _exists(spark, table_dir):
        empty = spark.createDataFrame([], full)
        return empty if keep_batch else empty.drop("batch")
    df = spark.read.schema(full).option("basePath", table_dir).parquet(f"{table_dir}/batch=*")
    if max_batch is not None:
        from pyspark.sql import functions as F
        df = df.where(F.col("batch").rlike("^[0-9]+$") & (F.col("batch").cast("long") <= max_batch))
    return df if keep_batch else df.drop("batch")


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, checked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def complete_batches(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the batch folders that were written to the end."""
    if not _exists(spark, table_dir):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/batch=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(f.getPath().getParent().getName().removeprefix("batch=")) for f in found)


def run_available(query_builder, await_timeout: int | None = None):
    """Start a stream with the ``availableNow`` trigger and wait for it to drain."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination(await_timeout)
    if q.exception() is not None:
        raise q.exception()
    return q


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, so it may outgrow an executor's memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)
