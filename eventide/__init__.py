"""eventide: event analytics on Spark DataFrames and Structured Streaming.

The library turns behaviour logs, message-log records, text lines and
small lookup tables into keyed running aggregates, event-time windows,
windowed top-N rankings, window and as-of joins, two-stream matching,
late-data handling, inactivity alerts and changelogs.

Layout:

* ``eventide.sources``   - table loaders and file, log, catalog and index I/O
* ``eventide.functions`` - column expressions (tokenizers, time formats, JSON)
* ``eventide.operators`` - DataFrame -> DataFrame operators
* ``eventide.streaming`` - Structured Streaming jobs with checkpointed state
* ``eventide.plans``     - ready-made jobs of (spark, data_dir) -> DataFrame
"""

__all__ = ["session"]
