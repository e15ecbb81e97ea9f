"""Chat training texts from logged conversations, without logged snapshots of longer ones.

A client that sends the whole history with each request leaves a log of growing
snapshots.  Rolling hashes of every conversation's first turns tell which
conversations are the beginning of a longer one; anti-joins leave the longest
ones, which are then rendered.  Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Turns per rendered part; a longer conversation gives several rows.
PART_TURNS = 1_000


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    # The hash of the first turns is the XOR of one hash per turn that includes the
    # turn's number.  It is summed up inside parts and then over the parts'
    # totals, so a conversation of any length is spread over many tasks.
    names = ("h1", "h2")
    hashed = turns.select("conv_id", "turn", "part", *[F.xxhash64(F.lit(i), "turn", "role", "text").alias(h) for i, h in enumerate(names)])
    single = hashed.groupBy("conv_id", "part", "turn").agg(*[F.bit_xor(h).alias(h) for h in names])
    inside = Window.partitionBy("conv_id", "part").orderBy("turn")
    inner = single.select("conv_id", "part", "turn", *[F.bit_xor(h).over(inside).alias(h) for h in names])
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = single.groupBy("conv_id", "part").agg(*[F.bit_xor(h).alias(h) for h in names])
    before = totals.select("conv_id", "part", *[F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"{h}_before") for h in names], (F.lead("part").over(Window.partitionBy("conv_id").orderBy("part")).isNull()).alias("last_part"))
    last = F.lead("turn").over(inside).isNull()
    return inner.withColumn("last", last).join(before, ["conv_id", "part"]).select(
        "conv_id", *[F.col(h).bitwiseXOR(F.col(f"{h}_before")).alias(h) for h in names], (F.col("last") & F.col("last_part")).alias("whole")
    )


def render_conversations(turns: DataFrame) -> DataFrame:
    """The maximal conversations as chat texts.

    Returns conv_id, part, n_turns and text: each turn as `<|role|>`, a line break,
    its text and another line break, in the order of turns.  A conversation gives
    one row per thousand turn numbers.  Conversations equal to the beginning of
    another one are left out; of equal ones the smallest conv_id stays.  Repeated
    rows count once.  Turns without a conv_id are left out, a null turn number comes
    before all others, a null role is `unknown` and a null text empty.
    """
    clean = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    clean = clean.withColumn("part", F.floor(F.col("turn") / PART_TURNS))
    hashes = _prefix_hashes(clean)
    wholes = hashes.where("whole").groupBy("h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    beginnings = hashes.where("NOT whole").select("h1", "h2").distinct()
    longest = wholes.join(beginnings, ["h1", "h2"], "left_anti").select("conv_id")
    kept = clean.join(longest, "conv_id", "left_semi")
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    rendered = F.array_join(F.transform(ordered, lambda t: F.concat(F.lit("<|"), t.role, F.lit("|>\n"), t.text, F.lit("\n"))), "")
    return kept.groupBy("conv_id", "part").agg(F.count("*").alias("n_turns"), rendered.alias("text"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation of the log as chat text."""
    return render_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))
