"""Catalog (warehouse) tables: declared file-backed tables and appends.

Tables are declared with an explicit schema and location, so a job can
insert into them by column position and a later run finds the same data.
Inserts append; nothing here overwrites or drops data files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"invalid table name {name!r}")
    return name


def declare_table(spark: SparkSession, name: str, columns_ddl: str, fmt: str, location: str,
                  options: dict[str, str] | None = None) -> None:
    """Create the table ``name`` over ``location`` unless it already exists."""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_check_name(name)} ({columns_ddl}) USING {fmt}{opts} "
              f"LOCATION '{location}'")


def register_view(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Name ``df`` for SQL, optionally renaming its columns by position first."""
    named = df.toDF(*columns) if columns else df
    named.createOrReplaceTempView(_check_name(name))
    return named


def insert_by_position(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name``, matching columns by position, not name."""
    df.write.insertInto(_check_name(name), overwrite=False)


def versions_valid_on(df: DataFrame, day: str, start: str = "start_dt", end: str = "end_dt") -> DataFrame:
    """Row versions valid on ``day``: ``start <= day AND end >= day``, both inclusive.

    A null end does not qualify.  The predicate is on plain columns, so it
    reaches the Parquet scan as pushed filters (row-group skipping).
    """
    from pyspark.sql import functions as F
    d = F.lit(day).cast("date")
    return df.where((F.col(start) <= d) & (F.col(end) >= d))
