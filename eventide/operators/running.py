"""Running (prefix) aggregates in arrival order: one output row per input row.

A keyed running aggregate is an analytic window
``partitionBy(keys).orderBy(seq).rowsBetween(unboundedPreceding, 0)``.
Run as a single window, a hot key (or an unkeyed, global prefix) lands in
one task.  ``prefix_aggregate`` instead cuts the arrival order into chunks
(for example ``line_no div 2^18``) and works in three steps:

1. per key and chunk, the chunk's aggregate (partial aggregation, small);
2. per key, an exclusive prefix over those chunk aggregates (the carry-in),
   computed on the small chunk table;
3. per key and chunk, the running aggregate inside the chunk, combined with
   the carry-in joined back on ``(keys, chunk)``.

The rows of one key are spread over as many tasks as the key has chunks,
so a key holding a third of all rows still runs in parallel, and the big
side is shuffled once, on ``(keys, chunk)``.

Supported kinds are ``sum``, ``min`` and ``max``; ``min`` and ``max``
accept struct values, which gives arg-min / arg-max ("the whole row holding
the extreme", "the first row's fields") through struct ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_CHUNK_ROWS = 1 << 18
# Rows one task may sort for a single key.  Operators whose plain plan keeps
# a key in one task check the largest key first and switch to their chunked
# plan beyond this.
HOT_KEY_ROWS = 1 << 22
# Rows that one task sorts or groups when rows are dealt to tasks by key.
TASK_ROWS = 1 << 17


def in_bounded_tasks(df: DataFrame, keys: list[str], rows: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """Deal the rows by ``keys`` to tasks of about ``task_rows`` each; ``rows`` is how many there are.

    The number of tasks grows with the table and not their memory.  Spark would join
    small shuffle partitions into as few tasks as there are cores.
    """
    tasks = -(-rows // task_rows)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys) if tasks > 1 else df


def key_rows(df: DataFrame, keys: list[str]) -> tuple[int, int]:
    """Row count of the table and of the largest group of ``keys``."""
    total, top = df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    return int(total or 0), int(top or 0)


def largest_key_rows(df: DataFrame, keys: list[str]) -> int:
    """Row count of the largest group of ``keys`` (one aggregate value to the driver)."""
    top = df.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return int(top or 0)


def _agg(kind: str, c: Column) -> Column:
    if kind == "sum":
        return F.sum(c)
    if kind == "min":
        return F.min(c)
    if kind == "max":
        return F.max(c)
    raise ValueError(f"unsupported running aggregate {kind!r}")


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carry + local, carry, local)
    if kind == "min":
        return F.coalesce(F.least(carry, local), carry, local)
    return F.coalesce(F.greatest(carry, local), carry, local)


def prefix_aggregate(df: DataFrame, keys: list[str], order: list[Column], chunk: Column,
                     aggs: dict[str, tuple[str, Column]], inclusive: bool = True) -> DataFrame:
    """Add running aggregates over each key's rows in ``order``.

    ``chunk`` must be non-decreasing along ``order`` (a coarse version of
    it); ``order`` must be unique within a key so results do not depend on
    partitioning.  ``aggs`` maps an output name to ``(kind, value)``.  With
    ``inclusive=False`` a row sees only the rows strictly before it (null
    when there are none).
    """
    names = list(aggs)
    vals = {n: f"__v_{i}" for i, n in enumerate(names)}
    d = df.withColumn("__chunk", chunk)
    for n in names:
        d = d.withColumn(vals[n], aggs[n][1])

    part = keys + ["__chunk"]
    chunk_totals = d.groupBy(*part).agg(*[_agg(aggs[n][0], F.col(vals[n])).alias(vals[n]) for n in names])
    before = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_totals.select(
        *part, *[_agg(aggs[n][0], F.col(vals[n])).over(before).alias(f"__c_{vals[n]}") for n in names])

    frame_end = 0 if inclusive else -1
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = d
    for n in names:
        local = local.withColumn(vals[n], _agg(aggs[n][0], F.col(vals[n])).over(w))
    carry = carry.withColumnsRenamed({c: f"__k_{i}" for i, c in enumerate(part)})
    # Rows with a null key are one group, as in the windows above.
    same = [local[c].eqNullSafe(carry[f"__k_{i}"]) for i, c in enumerate(part)]
    out = local.join(carry, same, "left")
    for n in names:
        out = out.withColumn(n, _combine(aggs[n][0], F.col(f"__c_{vals[n]}"), F.col(vals[n])))
    return out.drop("__chunk", *vals.values(), *[f"__c_{v}" for v in vals.values()], *[f"__k_{i}" for i in range(len(part))])


def neighbors(df: DataFrame, keys: list[str], seq: str, chunk: Column, cols: list[str],
              prev: str = "__prev", nxt: str = "__next") -> DataFrame:
    """Add the previous and next row of the same key in ``seq`` order.

    ``prev`` and ``nxt`` are structs of ``cols`` (null at a key's first or
    last row).  Rows are windowed per key and chunk, so a key's rows spread
    over as many tasks as it has chunks; each chunk's first and last rows
    take their outside neighbour from a table with one row per key and
    chunk (its first and last rows), joined back on key and chunk (null
    keys match null keys).
    """
    part = keys + ["__chunk"]
    d = df.withColumn("__chunk", chunk)
    packed = F.struct(*[F.col(c) for c in cols])
    w = Window.partitionBy(*part).orderBy(seq)
    d = d.withColumn("__lp", F.lag(packed).over(w)).withColumn("__ln", F.lead(packed).over(w))
    edges = d.groupBy(*part).agg(F.max_by(packed, F.col(seq)).alias("__last"),
                                 F.min_by(packed, F.col(seq)).alias("__first"))
    wc = Window.partitionBy(*keys).orderBy("__chunk")
    edges = edges.select(*[F.col(c).alias(f"__e_{c}") for c in part],
                         F.lag("__last").over(wc).alias("__cp"), F.lead("__first").over(wc).alias("__cn"))
    cond = [d[c].eqNullSafe(edges[f"__e_{c}"]) for c in part]
    out = d.join(edges, cond, "left")
    return (out.withColumn(prev, F.coalesce("__lp", "__cp")).withColumn(nxt, F.coalesce("__ln", "__cn"))
               .drop("__lp", "__ln", "__cp", "__cn", "__chunk", *[f"__e_{c}" for c in part]))


def chunk_of(seq: Column, rows: int = DEFAULT_CHUNK_ROWS) -> Column:
    """A chunk id for a dense, rising integer order column such as ``line_no``."""
    return F.floor(seq / F.lit(rows)).cast("bigint")


def running_count(df: DataFrame, keys: list[str], order: list[Column], chunk: Column,
                  name: str = "running_count") -> DataFrame:
    """Number of the key's rows at or before each row."""
    return prefix_aggregate(df, keys, order, chunk, {name: ("sum", F.lit(1).cast("bigint"))})


def changelog(df: DataFrame, count_col: str, flag: str = "is_add", step: str = "step") -> DataFrame:
    """Retract changelog of a running count: the k-th update of a key retracts
    ``k - 1`` and adds ``k``; the first update only adds."""
    k = F.col(count_col)
    entries = F.array(
        F.struct(F.lit(0).alias(step), F.lit(False).alias(flag), (k - 1).alias("__n")),
        F.struct(F.lit(1).alias(step), F.lit(True).alias(flag), k.alias("__n")))
    out = df.withColumn("__e", F.explode(entries)).where((F.col("__e.__n") > 0) | F.col(f"__e.{flag}"))
    return (out.withColumn(step, F.col(f"__e.{step}")).withColumn(flag, F.col(f"__e.{flag}"))
               .withColumn(count_col, F.col("__e.__n")).drop("__e"))


def category_snapshot(df: DataFrame, category: str, order: list[Column], chunk: Column,
                      max_categories: int = 1000) -> DataFrame:
    """After every row, a map of each category's running count plus the total.

    The distinct categories are read first (at most ``max_categories``, or
    the job fails), then one running conditional sum per category runs as
    a single global prefix scan.  Rows with a null category count in the
    total only.  Adds ``counts`` and ``total``.
    """
    values = [r[0] for r in df.select(category).where(F.col(category).isNotNull())
              .distinct().limit(max_categories + 1).collect()]
    if len(values) > max_categories:
        raise ValueError(f"more than {max_categories} distinct values in {category!r}")
    values.sort()
    aggs = {f"__n{i}": ("sum", F.when(F.col(category) == F.lit(v), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
            for i, v in enumerate(values)}
    aggs["total"] = ("sum", F.lit(1).cast("bigint"))
    out = prefix_aggregate(df, [], order, chunk, aggs)
    entries = F.array(*[F.struct(F.lit(v).alias("k"), F.col(f"__n{i}").alias("v")) for i, v in enumerate(values)]) \
        if values else F.array().cast("array<struct<k:string,v:bigint>>")
    counts = F.map_from_entries(F.filter(entries, lambda e: e["v"] > 0))
    return out.withColumn("counts", counts).drop(*[f"__n{i}" for i in range(len(values))])
