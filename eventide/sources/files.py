"""File sinks: text lines, delimited files and routed (tagged) outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def write_text(df: DataFrame, line: Column, path: str, mode: str = "overwrite") -> None:
    """One text line per row; ``mode='overwrite'`` replaces earlier output."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", line_sep: str = "\n",
              mode: str = "overwrite", sort_within: list | None = None) -> None:
    """Delimited files with chosen field and line separators.

    ``sort_within`` sorts rows inside each output file (not across files),
    which needs no global ordering shuffle.
    """
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    (out.write.mode(mode).option("sep", sep).option("lineSep", line_sep)
        .option("nullValue", "").option("emptyValue", '""').csv(path))


def write_routed(df: DataFrame, tag_col: str, path: str, mode: str = "overwrite",
                 fmt: str = "parquet") -> None:
    """Write each tag's rows to its own folder ``path/<tag_col>=<tag>`` in one pass."""
    df.write.mode(mode).partitionBy(tag_col).format(fmt).save(path)


def write_even_files(df: DataFrame, n: int, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``n`` files of near-equal row counts (round-robin placement)."""
    even = df.repartition(n)
    even.write.mode(mode).parquet(path)
    return even
