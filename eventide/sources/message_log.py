"""Message-log records: ``(topic, partition, offset, msg_key, value, log_time)``.

The log can come from a Kafka cluster (``format("kafka")``, when the Kafka
connector is on the classpath) or from files holding records with the
same schema, as an export or a mirror of the log writes them.  Both give
the same columns, so every job below works on either.

Behaviour payloads are ``user_id,item_id,category_id,behavior,ts``.
Validation is pure column logic (regular expressions and checked casts),
so parsing runs inside whole-stage code generation with no Python.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import SCHEMAS
from eventide.streaming.batches import complete_batches, write_batch

LOG_SCHEMA = SCHEMAS["behavior_log"]
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

_INTEGER = r"^-?[0-9]+\z"


def read_log_files(spark: SparkSession, folder: str, stream: bool = False,
                   glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Log records stored as Parquet files in ``folder`` (batch or stream)."""
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(LOG_SCHEMA).option("pathGlobFilter", glob)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*LOG_COLUMNS)


def read_kafka(spark: SparkSession, servers: str, topics: list[str], stream: bool = True,
               starting_offsets: str = "earliest", extra: dict[str, str] | None = None) -> DataFrame:
    """Log records from Kafka, starting from the earliest offsets by default."""
    reader = (spark.readStream if stream else spark.read).format("kafka")
    reader = (reader.option("kafka.bootstrap.servers", servers)
                    .option("subscribe", ",".join(topics))
                    .option("startingOffsets", starting_offsets))
    for k, v in (extra or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        "topic", "partition", "offset",
        F.expr("try_cast(cast(key AS STRING) AS BIGINT)").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("log_time"))


def kafka_offsets(starts: dict[tuple[str, int], int | None]) -> str:
    """Start offsets in the form that Kafka reads take; a partition without one starts at its beginning."""
    offsets: dict[str, dict[str, int]] = {}
    for (topic, partition), start in sorted(starts.items()):
        offsets.setdefault(topic, {})[str(partition)] = -2 if start is None else start
    return json.dumps(offsets)


def from_offsets(log: DataFrame, topics: list[str] | None, starts: dict[tuple[str, int], int]) -> DataFrame:
    """Records of ``topics`` (None: all); listed partitions start at their offset (inclusive).

    Unlisted partitions of a subscribed topic are read from the beginning;
    other topics are not read.
    """
    listed = F.lit(False)
    keep = F.lit(False)
    for (topic, partition), start in starts.items():
        here = (F.col("topic") == topic) & (F.col("partition") == partition)
        listed = listed | here
        keep = keep | (here & (F.col("offset") >= F.lit(start)))
    wanted = keep | ~listed
    return log.where(wanted if topics is None else F.col("topic").isin(*topics) & wanted)


def catch_up(log: DataFrame, stored: str) -> DataFrame:
    """Append to the stored copy of a log what it lacks, from the offset after each partition's last one.

    The copy lies in numbered folders below ``stored``, one per run.  A run that fails
    leaves its folder without Spark's mark of success; it counts as empty, and the next
    run writes it anew.  Returns per topic partition of the log: ``start_offset`` (null if
    none was stored), ``next_offset`` and ``appended``.  The driver holds one number per
    topic partition.
    """
    spark = log.sparkSession
    done = complete_batches(spark, stored)
    starts = stored_log(spark, stored).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("start_offset")).collect()
    number = max(done, default=-1) + 1
    write_batch(from_offsets(log, None, {(r.topic, r.partition): r.start_offset for r in starts}), stored, number)
    added = end_offsets(spark.read.schema(LOG_SCHEMA).parquet(f"{stored}/batch={number}"))
    known = spark.createDataFrame(starts, "topic STRING, partition INT, start_offset BIGINT")
    return known.join(added, ["topic", "partition"], "full").select(
        "topic", "partition", "start_offset", F.coalesce("next_offset", "start_offset").alias("next_offset"),
        F.coalesce("record_count", F.lit(0).cast("bigint")).alias("appended"))


def stored_log(spark: SparkSession, stored: str) -> DataFrame:
    """The copy that :func:`catch_up` keeps."""
    folders = [f"{stored}/batch={n}" for n in complete_batches(spark, stored)]
    return spark.read.schema(LOG_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], LOG_SCHEMA)


def end_offsets(log: DataFrame) -> DataFrame:
    """Next offset and record count for every topic partition holding records."""
    return (log.groupBy("topic", "partition")
               .agg((F.max("offset") + 1).alias("next_offset"), F.count(F.lit(1)).alias("record_count")))


def parse_behavior(log: DataFrame) -> DataFrame:
    """Split payloads into typed fields and flag the valid ones.

    Valid: not null, exactly five comma-separated fields; fields 1, 2 and 5
    an optional '-' plus ASCII digits fitting BIGINT, field 3 the same
    fitting INT, field 4 non-empty (kept as is).  No trimming.  Adds
    ``user_id, item_id, category_id, behavior, ts`` (null when invalid)
    and ``is_valid``.
    """
    parts = F.split(F.col("value"), ",", -1)

    def typed(i: int, type_name: str) -> Column:
        field = parts.getItem(i)
        return F.when(field.rlike(_INTEGER), field.try_cast(type_name))

    d = log.withColumn("__n", F.when(F.col("value").isNotNull(), F.size(parts)).otherwise(F.lit(0)))
    five = F.col("__n") == 5
    d = (d.withColumn("user_id", F.when(five, typed(0, "bigint")))
          .withColumn("item_id", F.when(five, typed(1, "bigint")))
          .withColumn("category_id", F.when(five, typed(2, "int")))
          .withColumn("behavior", F.when(five & (parts.getItem(3) != F.lit("")), parts.getItem(3)))
          .withColumn("ts", F.when(five, typed(4, "bigint"))))
    ok = (five & F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("category_id").isNotNull()
          & F.col("behavior").isNotNull() & F.col("ts").isNotNull())
    return d.withColumn("is_valid", F.coalesce(ok, F.lit(False))).drop("__n")


VALID_COLUMNS = ["topic", "partition", "offset", "msg_key", "user_id", "item_id", "category_id",
                 "behavior", "ts", "log_time"]
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "value"]
