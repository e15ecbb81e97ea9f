"""Pairs of members that share a group, such as items bought by one user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import running

#: Members of one block; a task joins two blocks at a time.
BLOCK = 1_000
#: Pairs that one task makes, as their counts are combined in its memory.
TASK_PAIRS = 1 << 19


def member_pairs(rows: DataFrame, group: str, member: str, block: int = BLOCK) -> DataFrame:
    """Each pair of different members of a group once, as columns `low` and `high`.

    `rows` holds each member of a group once.  A group with more than `block` members
    is cut into blocks, and each two of its blocks meet under a key of their own, so the
    pairs of a very large group are made by many tasks.
    """
    return _pairs(rows, group, member, block)[0]


def shared_groups(rows: DataFrame, group: str, member: str, name: str) -> DataFrame:
    """How many groups hold each pair of members: columns `low`, `high` and ``name``.

    Pairs are counted in tasks of bounded size, so more pairs take more tasks and not larger ones.
    """
    met, pairs = _pairs(rows, group, member, BLOCK)
    dealt = running.in_bounded_tasks(met.select("low", "high"), ["low", "high"], pairs, TASK_PAIRS)
    return dealt.groupBy("low", "high").agg(F.count("*").alias(name))


def _pairs(rows: DataFrame, group: str, member: str, block: int) -> tuple[DataFrame, int]:
    """The pairs of all groups, and how many there are."""
    sizes = rows.groupBy(group).count()
    pairs = int(sizes.agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0] or 0)
    large = sizes.where(F.col("count") > block).select(
        group, F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    dealt = rows.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    first = dealt.select(group, F.col(member).alias("a"), F.col("own").alias("i"),
                         F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"))
    second = dealt.select(group, F.col(member).alias("b"), F.explode(F.sequence(F.lit(0), "own")).alias("i"),
                          F.col("own").alias("j"))
    # Within a block both sides hold all members, between two blocks each side holds one.
    first, second = (running.in_bounded_tasks(side, [group, "i", "j"], pairs, TASK_PAIRS) for side in (first, second))
    met = first.join(second, [group, "i", "j"]).where("i < j OR a < b")
    return met.select(group, F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")), pairs
