"""Documents that contain benchmark texts, also with some words substituted.

Spaced seeds are joined between documents and benchmark: hashes of the words that a
fixed mask selects, taken at every word.  Twelve words with two of them substituted,
wherever these stand, still hold four in a row; the mask with a gap finds texts in
which every third, fourth or fifth word is another.  Around the places where seeds
agree, the item is laid beside the document and the words are counted that agree
along one alignment.  Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Places of the words that a seed takes, counted from its first word.
MASKS = ((0, 1, 2, 3), (0, 1, 3, 4))
#: Items with fewer words than this are one seed each.
SEED = 4
#: Shorter items must stand in the document word for word, as a few common words are no sign of a leak.
WHOLE_BELOW = 12
#: Share of an item's words that must stand in the document in their order.
MIN_SHARE = 0.6
#: A stretch of so many words of an item, all but so many of them agreeing, is a leak whatever the item's length.
STRETCH, SUBSTITUTED = 20, 2
#: Item hashes up to this number are broadcast (24 bytes each); more are joined by a shuffle.
BROADCAST_HASHES = 1_000_000


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[ \t-\r]+", " ")), " ")


def _seeds(table: DataFrame, keep: list[str], position: str, masks: list[tuple[int, ...]]) -> DataFrame:
    """One row per word and mask.  Seeds that run over the text's end hash the words that are left."""
    # Hashing after the explode keeps lambda functions, which Spark doesn't compile, out of the widest step.
    starts = table.select(*keep, "words", F.explode(F.expr("sequence(0, size(words) - 1)")).alias(position))
    hashes = [F.xxhash64(F.lit(m), *[F.get("words", F.col(position) + k) for k in mask]) for m, mask in enumerate(masks)]
    return starts.select(*keep, position, F.posexplode(F.array(*hashes)).alias("mask", "seed"))


def _item_seeds(items: DataFrame, masks: list[tuple[int, ...]]) -> DataFrame:
    """The seeds that lie within their item; an item of under four words has one, which is the whole item."""
    span = F.get(F.array(*[F.lit(mask[-1] + 1) for mask in masks]), F.col("mask"))
    fits = (F.col("item_at") + span <= F.col("n")) & ((span >= SEED) | (span == F.col("n")))
    seeds = _seeds(items.withColumn("n", F.size("words")), ["item_id", "n"], "item_at", masks)
    return seeds.where(fits).select("item_id", "item_at", "seed").distinct()


#: Places in the document where a word of the item agrees at one of the sorted `shifts`: word by word, latest place first.
_PLACES = """flatten(transform(sequence(0, size(item) - 1), i -> reverse(filter(transform(shifts, s -> s + i),
    p -> get(words, p) <=> item[i]))))"""
#: The length of the longest run of rising places, so each word of the item stands after the one before it.
#: Element n of `ends` is the earliest place at which a run of n + 1 words can end.
_ALIGNED = f"""size(aggregate({_PLACES}, cast(array() as array<int>), (ends, p) -> concat(
    slice(ends, 1, size(filter(ends, e -> e < p))), array(p), slice(ends, size(filter(ends, e -> e < p)) + 2, size(ends)))))"""


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, whole or a good part of it.

    Returns doc_id, item_id, item_words, matched_words and share: how many of the
    item's words stand in the document in their order, substitutions left out.
    Items under twelve words are found word for word only, however short they are.
    Null and empty items and documents match nothing.  Repeated rows give one pair.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    items = benchmark.select("item_id", _words(F.col("text").cast("string")).alias("words")).where("words[0] <> ''").distinct()
    # At most three lengths; documents are hashed for those that occur.
    short = items.where(F.size("words") < SEED).select(F.size("words").alias("n")).distinct().collect()
    masks = [*MASKS, *[tuple(range(r.n)) for r in sorted(short)]]
    item_seeds = _item_seeds(items, masks)
    if item_seeds.limit(BROADCAST_HASHES + 1).count() <= BROADCAST_HASHES:
        item_seeds = F.broadcast(item_seeds)
    found = _seeds(texts.select("doc_id", _words(F.col("text")).alias("words")), ["doc_id"], "doc_at", masks).join(item_seeds, "seed")
    shifts = found.select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct()
    # All shifts of an item in a document go to the document as one row, bounded by its length.
    grouped = shifts.groupBy("doc_id", "item_id").agg(F.array_sort(F.collect_set("shift")).alias("shifts"))
    beside = grouped.join(items.withColumnRenamed("words", "item"), "item_id")
    # The two tables are joined on all ids, so that documents without an id take part.
    laid = beside.join(texts.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id"))).withColumn("words", _words(F.col("text")))
    # Words that agree at any shift are at least as many as those along one alignment, and quicker to count.
    anywhere = F.expr("size(filter(item, (w, i) -> exists(shifts, s -> s + i >= 0 AND get(words, s + i) <=> w)))")
    whole = F.expr("exists(shifts, s -> s >= 0 AND slice(words, greatest(s, 0) + 1, size(item)) = item)")
    # A stretch lies between two differing words with SUBSTITUTED others between them; the item's ends count as differing.
    differing = "concat(array(-1), filter(sequence(0, size(item) - 1), i -> NOT get(words, s + i) <=> item[i]), array(size(item)))"
    longest = f"array_max(transform(d, (start, j) -> d[least(j + {SUBSTITUTED + 1}, size(d) - 1)] - start - 1))"
    stretch = F.expr(f"exists(transform(shifts, s -> {differing}), d -> {longest} >= {STRETCH})")
    likely = laid.where((F.size("item") >= WHOLE_BELOW) | whole).withColumn("stretch", stretch).where((anywhere >= MIN_SHARE * F.size("item")) | F.col("stretch"))
    aligned = F.when(F.size("shifts") == 1, anywhere).otherwise(F.expr(_ALIGNED)).cast("bigint")
    matched = likely.select("doc_id", "item_id", F.size("item").cast("bigint").alias("item_words"), aligned.alias("matched_words"), "stretch")
    best = matched.groupBy("doc_id", "item_id").agg(F.max_by("item_words", "matched_words").alias("item_words"), F.max("matched_words").alias("matched_words"), F.max("stretch").alias("stretch"))
    return best.withColumn("share", F.col("matched_words") / F.col("item_words")).where((F.col("share") >= MIN_SHARE) | F.col("stretch")).drop("stretch")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
