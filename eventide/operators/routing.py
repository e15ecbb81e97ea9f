"""Routing rows to named sub-streams and merging differently typed inputs.

Everything here is a projection or a filter: tags are array columns,
outputs are a tag column written with ``partitionBy`` in a single pass,
and merging two inputs is ``select`` on each side then ``unionByName``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tags(rules: dict[str, Column]) -> Column:
    """Array of the names whose condition holds, in the order given."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))


def select_tags(df: DataFrame, tag_col: str, selected) -> DataFrame:
    """Rows carrying at least one of ``selected`` tags, each row once."""
    wanted = F.array(*[F.lit(t) for t in selected])
    return df.where(F.arrays_overlap(F.col(tag_col), wanted))


def route(value: Column, names: list[str], default: str) -> Column:
    """The output name for each row: ``value`` when it is exactly one of
    ``names``, else ``default`` (nulls included)."""
    return F.when(value.isin(*names), value).otherwise(F.lit(default))


def co_map(left: DataFrame, right: DataFrame, left_cols: list[Column], right_cols: list[Column]) -> DataFrame:
    """Map two differently typed inputs to one row type and merge them."""
    return left.select(*left_cols).unionByName(right.select(*right_cols))


def rebalance(df: DataFrame, partitions: int, by: Column | None = None) -> DataFrame:
    """Spread rows evenly (round robin) over ``partitions``, or place them by ``by``.

    Round robin ignores key skew entirely; placing by an expression puts
    every distinct value in one partition.
    """
    return df.repartition(partitions) if by is None else df.repartition(partitions, by)
