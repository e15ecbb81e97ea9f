"""Joins that bring a key's result back to its rows, whatever share of the rows it has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key counts as hot from this share of all rows on, so there are at most as many as this.
HOT_SHARE = 1_000
#: Tasks that the rows of one hot key are dealt over.
SEATS = 256


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, deal_by: Column) -> DataFrame:
    """Join `rows` with `groups`, which has one row per `key` and its number of rows in `size`.

    Keys with over a thousandth of all rows are fewer than a thousand, so their list
    is broadcast.  Their rows are dealt over many tasks by `deal_by`, a value that
    differs between them, and meet a repeat of their group's row in each.  Rows with
    a null key, or one without a group, drop out.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) * HOT_SHARE > total
    hot = F.broadcast(groups.where(is_hot).select(key, F.lit(True).alias("__hot")))
    dealt = rows.join(hot, key, "left").withColumn(
        "__seat", F.when(F.col("__hot"), F.pmod(F.xxhash64(deal_by), F.lit(SEATS))).otherwise(F.lit(0)).cast("int"))
    seats = F.sequence(F.lit(0), F.when(is_hot, F.lit(SEATS - 1)).otherwise(F.lit(0)))
    return dealt.drop("__hot").join(groups.withColumn("__seat", F.explode(seats)), [key, "__seat"]).drop("__seat")
