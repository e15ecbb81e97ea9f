"""Running word counts over text that keeps arriving.

A word that a micro-batch brings c times after p earlier occurrences gets the
counts p + 1 to p + c.  So a micro-batch only counts its words, looks up their
totals, and writes one line per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventide.functions.text import word_tokens
from eventide.sources import files
from eventide.streaming.batches import write_batch

COUNTS = "word STRING, n BIGINT"
#: Totals are added up into one table each time this many micro-batches have passed.
SUMMED_EVERY = 16
#: Lines that one task writes for one word before the next takes over.
RUN = 100_000


def _totals(spark: SparkSession, work: str, number: int) -> DataFrame:
    """Occurrences of each word before micro-batch `number`."""
    base = number - number % SUMMED_EVERY
    parts = [f"{work}/counts/batch={n}" for n in range(base, number)] + ([f"{work}/totals/batch={base}"] if base else [])
    if not parts:
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).parquet(*parts).groupBy("word").agg(F.sum("n").alias("n"))


def _add_up(spark: SparkSession, work: str, number: int) -> None:
    start = number - SUMMED_EVERY
    parts = [f"{work}/counts/batch={n}" for n in range(start, number)] + ([f"{work}/totals/batch={start}"] if start else [])
    write_batch(spark.read.schema(COUNTS).parquet(*parts).groupBy("word").agg(F.sum("n").alias("n")), f"{work}/totals", number)


def word_counts(lines: DataFrame, work: str) -> DataStreamWriter:
    """A stream that writes `word,running_count` as text for every word of the column `line`.

    Each occurrence has a line.  State and lines are written per micro-batch below
    `work` and replaced if Spark repeats one, so no count is lost or repeated.
    """

    def count(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        words = batch.select(F.explode(word_tokens(F.col("line"))).alias("word"))
        write_batch(words.groupBy("word").agg(F.count("*").alias("n")), f"{work}/counts", number)
        if number and number % SUMMED_EVERY == 0:
            _add_up(spark, work, number)
        new = spark.read.schema(COUNTS).parquet(f"{work}/counts/batch={number}")
        before = _totals(spark, work, number).withColumnRenamed("n", "before")
        known = new.join(before, "word", "left").withColumn("before", F.coalesce("before", F.lit(0)))
        # A frequent word's lines are cut into runs, which spread over the tasks.
        runs = known.withColumn("run", F.explode(F.expr(f"sequence(0, (n - 1) div {RUN})"))).repartition("word", "run")
        counts = runs.select("word", F.explode(F.expr(
            f"sequence(before + run * {RUN} + 1, before + least(n, (run + 1) * {RUN}))")).alias("running_count"))
        files.write_text(counts, F.concat_ws(",", "word", "running_count"), f"{work}/lines/batch={number}")

    return lines.writeStream.foreachBatch(count).option("checkpointLocation", f"{work}/checkpoint")


def written_counts(spark: SparkSession, work: str) -> DataFrame:
    """All lines written so far, as columns word and running_count."""
    parts = F.split("value", ",")
    lines = spark.read.text(f"{work}/lines/batch=*")
    return lines.select(parts[0].alias("word"), parts[1].cast("bigint").alias("running_count"))
