"""Hot items over a message log, as a stream that survives restarts.

Each micro-batch parses its records, counts page views per item and
5-minute pane, and appends those pane counts to a state table.  It also
records, per log partition, the latest broker append time seen.

Windows close on a watermark: the smallest, over all partitions of the log,
of the latest append time, minus the usual lag between a payload's event time
and its append time.  Each batch records the watermark that it reached, and
the watermark never falls, also when partitions are added.

Each batch emits the ranking of every window that closed in it (end in
``(previous watermark, watermark]``).  Where a record arrives after its window
closed, the batch ranks that window anew and the new ranking replaces the old
one, so no row is dropped as late and no window appears twice.  When the
available input is drained, ``flush`` emits the windows still open.  All
outputs are written per batch id with overwrite, so a replayed batch replaces
its own output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.durations import micros
from eventide.operators import ranking
from eventide.sources import message_log
from eventide.streaming.batches import read_batches, run_available, write_batch

PANE_SCHEMA = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("__pane", T.LongType()),
                            T.StructField("__c", T.LongType())])
PROGRESS_SCHEMA = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                                T.StructField("max_log_us", T.LongType())])
PARTITIONS_SCHEMA = T.StructType([T.StructField("topic", T.StringType()),
                                  T.StructField("partition", T.IntegerType())])
WATERMARK_SCHEMA = T.StructType([T.StructField("watermark_us", T.LongType())])
RANKED_SCHEMA = T.StructType([T.StructField("window_end", T.TimestampType()), T.StructField("item_id", T.LongType()),
                              T.StructField("view_count", T.LongType()), T.StructField("rank", T.IntegerType())])


class HotItemsStream:
    """State and outputs of one hot-items stream, kept under ``work``."""

    def __init__(self, spark: SparkSession, work: str, size="60 minutes", slide="5 minutes", n: int = 3,
                 max_lag="3 hours", behavior_value: str = "pv"):
        self.spark, self.work = spark, work
        self.size, self.slide, self.n = size, slide, n
        self.lag_us = micros(max_lag)
        self.behavior_value = behavior_value

    # -- state tables
    def _panes(self, upto=None):
        return read_batches(self.spark, f"{self.work}/panes", PANE_SCHEMA, upto)

    def _watermark(self, upto=None):
        """Watermark (microseconds) that batch ``upto`` (or the latest) reached; None before the first."""
        return (read_batches(self.spark, f"{self.work}/watermark", WATERMARK_SCHEMA, upto)
                .agg(F.max("watermark_us")).first()[0])

    def _advance(self, batch_id, before):
        # The watermark after this batch; it waits until every listed partition was seen.
        seen = (read_batches(self.spark, f"{self.work}/progress", PROGRESS_SCHEMA, batch_id)
                .groupBy("topic", "partition").agg(F.max("max_log_us").alias("m")))
        parts = self.spark.read.schema(PARTITIONS_SCHEMA).parquet(f"{self.work}/partitions")
        row = parts.join(seen, ["topic", "partition"], "left").agg(
            F.count(F.lit(1)).alias("n"), F.count("m").alias("seen"), F.min("m").alias("m")).first()
        if row["n"] == 0 or row["seen"] < row["n"]:
            return before
        now = row["m"] - self.lag_us
        return now if before is None else max(before, now)

    def _counts(self, upto, lo_us, hi_us) -> DataFrame:
        # Windows ending in (lo, hi] hold only panes starting in
        # (lo - size, hi - slide]; filtering the panes first keeps a batch's
        # work to the windows it emits (the filter reaches the Parquet scan,
        # whose row-group statistics skip old panes) instead of all history.
        panes = self._panes(upto)
        if lo_us is not None:
            panes = panes.where(F.col("__pane") > F.lit(lo_us - micros(self.size)))
        if hi_us is not None:
            panes = panes.where(F.col("__pane") <= F.lit(hi_us - micros(self.slide)))
        counts = ranking.windows_from_panes(panes, "item_id", self.size, self.slide, "view_count")
        if lo_us is not None:
            counts = counts.where(F.col("__end_us") > F.lit(lo_us))
        if hi_us is not None:
            counts = counts.where(F.col("__end_us") <= F.lit(hi_us))
        return counts

    def _reopened(self, batch_id, closed_us) -> DataFrame | None:
        """Counts of the windows closed by ``closed_us`` that this batch's records fall in."""
        size, slide = micros(self.size), micros(self.slide)
        own = (read_batches(self.spark, f"{self.work}/panes", PANE_SCHEMA, batch_id, keep_batch=True)
               .where(F.col("batch") == F.lit(str(batch_id))))
        ends = (own.select("__pane").distinct()
                .select(F.explode(F.sequence(F.col("__pane") + slide, F.col("__pane") + size, F.lit(slide))).alias("__end_us"))
                .where(F.col("__end_us") <= F.lit(closed_us)).distinct())
        least, most = ends.agg(F.min("__end_us"), F.max("__end_us")).first()
        if least is None:
            return None
        return self._counts(batch_id, least - 1, most).join(ends, "__end_us", "left_semi")

    def _rank(self, counts: DataFrame) -> DataFrame:
        return ranking.rank_windows(counts.select("window_end", "item_id", "view_count"), "item_id", "view_count", self.n)

    # -- the stream
    def run(self, log_stream: DataFrame, partitions: DataFrame, checkpoint: str):
        """Process the available log input; ``partitions`` lists every (topic, partition)."""
        partitions.select("topic", "partition").distinct().write.mode("overwrite").parquet(f"{self.work}/partitions")

        def per_batch(batch: DataFrame, batch_id: int) -> None:
            parsed = message_log.parse_behavior(batch)
            views = parsed.where(F.col("is_valid") & (F.col("behavior") == F.lit(self.behavior_value)))
            panes = ranking.pane_counts(views, "item_id", F.col("ts") * F.lit(1_000_000), self.slide)
            write_batch(panes, f"{self.work}/panes", batch_id)
            progress = batch.groupBy("topic", "partition").agg(F.unix_micros(F.max("log_time")).alias("max_log_us"))
            write_batch(progress, f"{self.work}/progress", batch_id)
            before = self._watermark(batch_id - 1)
            now = self._advance(batch_id, before)
            write_batch(self.spark.createDataFrame([(now,)], WATERMARK_SCHEMA), f"{self.work}/watermark", batch_id)
            parts = []
            if now is not None and now != before:
                parts.append(self._counts(batch_id, before, now))
            if before is not None:
                parts.append(self._reopened(batch_id, before))
            parts = [p.select("window_end", "item_id", "view_count") for p in parts if p is not None]
            if parts:
                write_batch(self._rank(reduce(DataFrame.unionByName, parts)), f"{self.work}/out", batch_id)

        writer = log_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
        return run_available(writer)

    def flush(self) -> None:
        """At the end of input, emit every window not closed yet."""
        write_batch(self._rank(self._counts(None, self._watermark(), None)), f"{self.work}/out", "flush")

    def result(self) -> DataFrame:
        """The latest ranking of every window; one that a batch emitted goes before a flushed one."""
        out = read_batches(self.spark, f"{self.work}/out", RANKED_SCHEMA, keep_batch=True)
        version = F.coalesce(F.expr("try_cast(batch AS BIGINT)"), F.lit(-1))
        latest = F.max("version").over(Window.partitionBy("window_end"))
        ranked = out.withColumn("version", version).withColumn("latest", latest)
        return ranked.where("version = latest").select(*RANKED_SCHEMA.names)
