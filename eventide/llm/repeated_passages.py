"""Removal of word passages that occur earlier in the corpus.

A window of 20 words is repeated if the same 20 words also start earlier: in a
document with a smaller id, or further up in the same one.  Comparing all
windows would shuffle a row per word.  Instead eight-word anchors are taken
only where the position modulo 13 is in {0, 1, 3, 9}.  Every difference of two
positions occurs among these four numbers, so any two equal windows, wherever
they start, hold an anchor at the same place.  Only windows around an anchor
that occurs twice are then compared whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.columns import map_texts
from eventide.llm.words import covered, find_words, inside_text, text_bytes, window_hashes

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1


def _positions(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    # Text number and position in the text of the first n words of a slice.
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[:n]
    return owner, np.arange(n) - first[owner]


def _anchors(batch: pa.RecordBatch) -> tuple[np.ndarray, dict]:
    data, bounds = text_bytes(batch.column(batch.schema.get_field_index("text")))
    words = find_words(data, bounds)
    hashes = window_hashes(words.hashes, ANCHOR, 5)
    owner, position = _positions(words.first, len(hashes))
    # A text shorter than a window can't hold one.
    taken = np.isin(np.arange(PERIOD), COVER)[position % PERIOD] & inside_text(words.first, ANCHOR, len(hashes))
    taken &= words.counts()[owner] >= WINDOW
    return owner[taken], {"anchor": hashes[taken].view(np.int64), "position": position[taken].astype(np.int32)}


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    # Row number and value of every element.
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy(zero_copy_only=False)


def _windows_around(batch: pa.RecordBatch) -> tuple[np.ndarray, dict]:
    data, bounds = text_bytes(batch.column(batch.schema.get_field_index("text")))
    words = find_words(data, bounds)
    row, position = _flat(batch.column(batch.schema.get_field_index("positions")))
    # The windows that hold an anchor start at most PERIOD - 1 words before it.
    n = len(words.hashes)
    ends = words.first[row] + position + 1
    near = covered(np.maximum(ends - PERIOD, words.first[row]), PERIOD, n)[: max(0, n - WINDOW + 1)]
    starts = np.flatnonzero(near & inside_text(words.first, WINDOW, len(near)))
    owner, place = _positions(words.first, n)
    owner, place = owner[starts], place[starts]
    high, low = (window_hashes(words.hashes, WINDOW, seed)[starts].view(np.int64) for seed in (7, 11))
    known = _later_in_slice(batch, owner, place, high ^ low)
    # These need no comparison with other slices.  They are dealt out by document, so
    # a passage that very many documents share doesn't meet in one task.
    high[known], low[known] = batch.column(batch.schema.get_field_index("key")).to_numpy()[owner[known]], 0
    return owner, {"high": high, "low": low, "start": place.astype(np.int32), "known": known}


def _later_in_slice(batch: pa.RecordBatch, owner: np.ndarray, place: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Which windows have an equal one at an earlier place among the texts at hand."""
    nameless, key, version = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False)[owner] for c in ("nameless", "key", "version"))
    order = np.lexsort((version, place, key, nameless, window))
    new = np.r_[True, window[order][1:] != window[order][:-1]][: len(order)]
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    later = np.zeros(len(order), bool)
    # Rows that repeat whole are one document, not an earlier and a later one.
    later[order] = (key[order] != key[first]) | (place[order] != place[first]) | (version[order] != version[first]) | (nameless[order] != nameless[first])
    return later


def _without_repeats(batch: pa.RecordBatch) -> tuple[None, dict]:
    texts = batch.column(batch.schema.get_field_index("text"))
    data, bounds = text_bytes(texts)
    words = find_words(data, bounds)
    row, start = _flat(batch.column(batch.schema.get_field_index("starts")))
    gone = covered(words.first[row] + start, WINDOW, len(words.hashes))
    counts = words.counts()
    copy = batch.column(batch.schema.get_field_index("copied")).to_numpy(zero_copy_only=False).astype(bool) & (counts >= WINDOW)
    gone |= np.repeat(copy, counts)
    kept, removed = [], []
    for i in range(len(texts)):
        text = data[bounds[i] : bounds[i + 1]].tobytes().split()
        out = gone[words.first[i] : words.first[i + 1]]
        removed.append(int(out.sum()))
        kept.append(b" ".join([text[k] for k in np.flatnonzero(~out)] if removed[-1] else text).decode())
    return None, {"n_words": counts, "n_removed": removed, "kept_text": kept}


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the words that a repeated 20-word window covers.

    Returns doc_id, n_words, n_removed and kept_text, the words left joined by one
    space.  Windows are judged on the input, so a passage's first occurrence stays
    whole.  Null and empty texts have no words.  Documents without an id come last.
    Rows equal in id and text are one document and get the same result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Everything is joined by this one key, so the texts are shuffled once.  Rows may
    # share it; the version tells them apart.
    texts = texts.select(F.coalesce("doc_id", F.xxhash64("text")).alias("key"), F.col("doc_id").isNull().alias("nameless"), F.hash("text").alias("version"), "text")

    # Whole copies need no comparison: everything in them occurs earlier, and what occurs
    # in them and later also occurs in their original.
    ids = texts.where("text <> ''").select("key", "nameless", "version", F.md5("text").alias("digest"))
    place = F.struct("nameless", "key")
    firsts = ids.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("latest")).where("first <> latest").drop("latest")
    copies = ids.join(firsts, "digest").where(place > F.col("first")).groupBy("key").agg(F.collect_set("version").alias("copied_versions"))

    copied = F.coalesce(F.array_contains("copied_versions", F.col("version")), F.lit(False))
    # All columns of the texts stay, so that their one shuffle serves this join and those below.
    originals = texts.join(copies, "key", "left").where(~copied).select("key", "nameless", "version", "text")

    anchors = map_texts(originals, _anchors, {"anchor": "bigint", "position": "int"}, keep=("key",))
    beside = Window.partitionBy("anchor").orderBy("key", "position")
    again = anchors.withColumn("twice", F.lag("position").over(beside).isNotNull() | F.lead("position").over(beside).isNotNull())
    found = again.where("twice").groupBy("key").agg(F.collect_list("position").alias("positions"))

    suspects = originals.join(found, "key")
    windows = map_texts(suspects, _windows_around, {"high": "bigint", "low": "bigint", "start": "int", "known": "boolean"}, keep=("key", "nameless", "version"))
    order = Window.partitionBy("high", "low").orderBy("nameless", "key", "start", "version")
    repeats = windows.withColumn("place", F.rank().over(order)).where("known OR place > 1")
    # Version and start travel as the halves of one number, a quarter of the size of a struct.
    repeats = repeats.groupBy("key").agg(F.collect_list(F.shiftleft(F.col("version").cast("bigint"), 32).bitwiseOR(F.col("start"))).alias("repeats"))

    own = F.transform(F.filter("repeats", lambda r: F.shiftright(r, 32) == F.col("version")), lambda r: r.bitwiseAND(F.lit(2**31 - 1)))
    marked = texts.join(repeats, "key", "left").join(copies, "key", "left")
    marked = marked.select(F.when(~F.col("nameless"), F.col("key")).alias("doc_id"), "text", own.alias("starts"), copied.alias("copied"))
    return map_texts(marked, _without_repeats, {"n_words": "bigint", "n_removed": "bigint", "kept_text": "string"})


def passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of every document without repeated passages."""
    kept = drop_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
