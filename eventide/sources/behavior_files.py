"""Behaviour records in headerless CSV files: batch loads and a watched folder.

Fields come in a declared order with declared types (never inferred).  An
empty field reads as null and a quoted empty field (``""``) as the empty
string, so the two stay apart; quotes inside a quoted field are doubled;
leading and trailing spaces are kept.  A line with a wrong field count or a
non-number in a numeric field fails the job instead of being skipped.

A watched folder is a Structured Streaming file source: it lists the
folder each trigger, takes only names matching the filter, and records
every file it has read in the query's checkpoint, so each file is read
once, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.streaming import batches

# Field order and types of a behaviour line.
BEHAVIOR_FIELDS = "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts BIGINT"

# An unquoted empty field becomes this marker, which then reads as null; a
# quoted empty field stays the empty string.  The marker is a NUL character,
# which never occurs in text fields.
_NULL_MARKER = "\u0000"

READ_OPTIONS = {
    "header": "false", "mode": "FAILFAST", "enforceSchema": "true",
    "nullValue": _NULL_MARKER, "emptyValue": "",
    "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

WRITE_OPTIONS = {
    "header": "false", "nullValue": "", "emptyValue": '""',
    "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_behavior_csv(spark: SparkSession, paths: str | list[str], fields: str = BEHAVIOR_FIELDS,
                      pattern: str | None = None) -> DataFrame:
    """Every line of the CSV files at ``paths`` as one typed row."""
    reader = spark.read.schema(fields).options(**READ_OPTIONS)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    rows = reader.csv(paths)
    # Always true, but it needs every field, so a malformed line fails the job even
    # where it only counts rows or selects some columns.
    return rows.where(F.hash(*rows.columns).bitwiseAND(1) >= 0)


def write_behavior_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the five behaviour columns in the encoding :func:`read_behavior_csv` reads."""
    cols = [c.split()[0] for c in BEHAVIOR_FIELDS.split(",")]
    df.select(*cols).write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def behavior_folder_stream(spark: SparkSession, folder: str, pattern: str = "*.csv",
                           fields: str = BEHAVIOR_FIELDS,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of ``folder`` whose names match ``pattern``, as a stream.

    Adds ``source_file``, the name (without folder) of the file a row came
    from.
    """
    reader = (spark.readStream.schema(fields).options(**READ_OPTIONS)
              .option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder).withColumn("source_file", F.col("_metadata.file_name"))


def ingest_behavior_folder(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                           pattern: str = "*.csv", max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the files that arrived since the last run; return every row ingested so far.

    Each micro-batch's rows are written with overwrite under its batch id,
    so a batch replayed after a failure replaces its own output.
    """
    stream = behavior_folder_stream(spark, folder, pattern, max_files_per_trigger=max_files_per_trigger)
    batches.run_available(stream.writeStream
                          .foreachBatch(lambda df, batch_id: batches.write_batch(df, out_dir, batch_id))
                          .option("checkpointLocation", checkpoint))
    return batches.read_batches(spark, out_dir, stream.schema)
