"""Connected components of a graph by DataFrame joins (alternating star contraction)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that one task handles at most.  Few links need few tasks, as every task of every shuffle writes files of its own.
TASK_LINKS = 1 << 18


def _star(links: DataFrame, both_ways: bool, tasks: int) -> DataFrame:
    # Hang the neighbours of every node on the smallest of them.  The smallest is
    # found by an aggregate, so a node with very many neighbours is combined
    # map-side and its rows may be split over tasks in the join.
    sides = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))) if both_ways else links
    least = sides.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root")).coalesce(tasks)
    moved = sides.join(least, "high")
    if both_ways:
        moved = moved.where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low"))
    else:
        moved = moved.select(F.col("low").alias("high"), F.col("root").alias("low")).unionByName(least.select("high", F.col("root").alias("low")))
    return moved.where("high <> low").coalesce(tasks).distinct().coalesce(tasks)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from every node of `edges`, as columns node and component.

    Each round hangs neighbours on ever smaller nodes; the number of rounds grows
    with the logarithm of the longest path.  Rounds are cut by checkpoint(), so a
    lost executor costs one round.  Edges with a null end are ignored, and a node
    whose only edges lead to itself is its own component.
    """
    whole = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    links = whole.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, -(-links.count() // TASK_LINKS))
    alone = links.where("high = low").select(F.col("high").alias("node"), F.col("low").alias("component"))
    links = links.where("high <> low").coalesce(tasks)
    state = None
    while True:
        links = _star(_star(links, True, tasks), False, tasks).checkpoint()
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if now == state:
            break
        state = now
    found = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = found.select(F.col("component").alias("node"), "component").distinct()
    joined = found.unionByName(roots)
    return joined.unionByName(alone.join(joined, "node", "left_anti"))
