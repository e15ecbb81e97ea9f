"""Continuous ingest of behaviour payloads from a message log.

Valid payloads become typed rows in one table, malformed records go to a
quarantine table with their raw value, and the two outputs partition the
input.  Writes are idempotent per micro-batch and progress is kept in the
stream checkpoint, so a stop and restart neither loses nor repeats a
record: each ``(topic, partition, offset)`` lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.sources import message_log
from eventide.streaming.batches import read_batches, run_available, write_batch

VALID_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("msg_key", T.LongType()),
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()), T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()), T.StructField("log_time", T.TimestampType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("value", T.StringType()),
])


def ingest(log_stream: DataFrame, out_dir: str, checkpoint: str):
    """Run the ingest stream until the available input is drained."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = message_log.parse_behavior(batch).persist()
        write_batch(parsed.where("is_valid").select(*message_log.VALID_COLUMNS), f"{out_dir}/valid", batch_id)
        write_batch(parsed.where(~F.col("is_valid")).select(*message_log.QUARANTINE_COLUMNS),
                    f"{out_dir}/quarantine", batch_id)
        parsed.unpersist()

    writer = log_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return run_available(writer)


def valid_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/valid", VALID_SCHEMA)


def quarantined_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)
