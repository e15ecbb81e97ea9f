"""Event-time column expressions.

Raw inputs carry epoch seconds (``user_behavior.ts``) or epoch
milliseconds (``user_locations.ts_ms``).  These helpers turn them into
Spark timestamps and render them as text in a fixed zone, independent of
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def seconds_to_time(col) -> Column:
    """Epoch seconds -> TIMESTAMP (a UTC instant)."""
    return F.timestamp_seconds(F.col(col) if isinstance(col, str) else col)


def millis_to_time(col) -> Column:
    """Epoch milliseconds -> TIMESTAMP."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def time_to_micros(col) -> Column:
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def wall_clock(spark: SparkSession, ts: Column, zone: str = "UTC") -> Column:
    """The wall-clock reading of instant ``ts`` in ``zone``, as TIMESTAMP_NTZ.

    It is counted from the epoch, not read in the session zone, where two
    instants an hour apart can have the same reading.  Formatting the result
    never shifts it again, whatever the session zone is.
    """
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def format_in_zone(spark: SparkSession, ts: Column, pattern: str, zone: str = "UTC") -> Column:
    """``date_format`` of instant ``ts`` as read in ``zone``."""
    return F.date_format(wall_clock(spark, ts, zone), pattern)


def iso_with_offset(spark: SparkSession, ts: Column, zone: str, offset_text: str) -> Column:
    """ISO-8601 text with milliseconds and a fixed offset suffix.

    Spark's ``XXX`` pattern prints the session zone's offset, not the one of
    the zone the reading was moved to, so the suffix is appended as text.
    """
    return F.concat(format_in_zone(spark, ts, "yyyy-MM-dd'T'HH:mm:ss.SSS", zone), F.lit(offset_text))
