"""Exact row numbers per key, with the rows of one key spread over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def same(left: DataFrame, right: DataFrame, pairs: dict[str, str]) -> list[Column]:
    """Join conditions on equal columns, nulls equal to nulls."""
    return [left[a].eqNullSafe(right[b]) for a, b in pairs.items()]


def in_even_ranges(rows: DataFrame, keys: list[str], order: list[str], folder: str) -> DataFrame:
    """Store the rows sorted by key and `order` in ranges of even size, numbered by the column `__range`.

    A key with a large share of the rows fills many ranges, so scans that work range by
    range spread it over as many tasks.  Writing to `folder` fixes the ranges.  `__row`
    rises within a range.
    """
    ranged = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order) if keys or order else rows
    (ranged.select("*", F.spark_partition_id().alias("__range"), F.monotonically_increasing_id().alias("__row"))
           .write.parquet(folder))
    return rows.sparkSession.read.parquet(folder)


def number_rows(rows: DataFrame, keys: list[str], order: list[str], folder: str, position: str = "position",
                total: str | None = None) -> DataFrame:
    """Add each row's place (from 0) among the rows of its key, in `order`, nulls first.

    The rows are sorted into even ranges of key and order, so a key that holds a
    large share of them fills many ranges, and written to `folder`, which fixes
    the ranges.  A row's place is its place in its range plus the key's rows in
    earlier ranges; those counts are one row per key and range.  `total` names an
    optional column for the number of rows of the key.  Rows equal in `order` come
    in any order.
    """
    columns = rows.columns
    stored = in_even_ranges(rows, keys, order, folder)
    ranges = stored.groupBy(*keys, "__range").agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    named = {k: f"__key_{i}" for i, k in enumerate(keys)} | {"__range": "__of"}
    ranges = ranges.select(
        *[F.col(c).alias(n) for c, n in named.items()], "__first",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"), F.sum("__n").over(whole).alias("__total"))
    placed = stored.join(ranges, same(stored, ranges, named))
    out = placed.select(*columns, (F.col("__before") + F.col("__row") - F.col("__first")).alias(position),
                        *([F.col("__total").alias(total)] if total else []))
    return out
