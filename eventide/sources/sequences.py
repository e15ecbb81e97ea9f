"""Integer sequences: an inclusive range as a table, an endless counter as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def integer_range(spark: SparkSession, first: int, last: int, partitions: int | None = None) -> DataFrame:
    """``value`` from ``first`` to ``last``, both included, generated in parallel."""
    return spark.range(first, last + 1, numPartitions=partitions).select(F.col("id").alias("value"))


def counter_stream(spark: SparkSession, rows_per_batch: int = 1000) -> DataFrame:
    """An endless stream counting 1, 2, 3, ...: ``rows_per_batch`` new values per micro-batch.

    Built on the ``rate-micro-batch`` source, whose values are consecutive
    across batches and deterministic on replay, so a restarted query
    continues the count where its checkpoint left it.
    """
    return (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch)).load()
                 .select((F.col("value") + F.lit(1)).alias("value")))
