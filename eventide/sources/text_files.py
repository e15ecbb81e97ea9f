"""Text files as lines: ``(doc_path, line_no, line)``, batch or stream.

Line numbers are exact per file and count from 1, computed without
bringing a file into one task: every task numbers the lines of its piece of
a file from its own row ids, the pieces' line counts (one row per file
split) are summed in file order, and each line adds the lines of the
pieces before its own.  A stream gives the lines of each new file, with
the file name, once per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def read_lines(spark: SparkSession, path: str | list[str], pattern: str | None = None) -> DataFrame:
    """Every line of the text files at ``path`` with its file and 1-based line number."""
    reader = spark.read
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("doc_path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__id"),
        F.col("value").alias("line"))
    # One row per file split (a task reads each split as one ordered run):
    # its first row id and its line count.  Splits of a file in block order
    # give the lines before each split.
    piece = ["doc_path", "__part", "__block"]
    pieces = raw.groupBy(*piece).agg(F.min("__id").alias("__first_id"), F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.partitionBy("doc_path").orderBy("__block")
                               .rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select(*piece, "__first_id", F.coalesce(before, F.lit(0)).alias("__before"))
    numbered = raw.join(pieces, piece)
    return numbered.select(
        "doc_path",
        (F.col("__before") + F.col("__id") - F.col("__first_id") + F.lit(1)).alias("line_no"),
        "line")


def stream_lines(spark: SparkSession, folder: str, pattern: str = "*",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of every new file in ``folder`` matching ``pattern``, as a stream."""
    reader = spark.readStream.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(F.col("_metadata.file_path").alias("doc_path"),
                                      F.col("value").alias("line"))
