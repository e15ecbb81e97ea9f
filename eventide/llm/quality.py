"""Text quality: counted rules, and a calibrated classifier over hashed n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.columns import per_text
from eventide.llm.labelled import fit_logistic, labelled_sample, sigmoid
from eventide.llm.words import WHITE_SPACE, Words, covered, find_words, inside_text, mix, sum_by_text, text_bytes, window_hashes

#: Labelled documents that the classifier is fitted on.
TRAINING_DOCUMENTS = 3_000
#: Documents below this probability of being good are dropped.
KEEP_FROM = 0.5
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SLOTS = 1 << 16
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_LINE_SPACE = " \t\n\v\f\r"


def following(values: np.ndarray, bounds: np.ndarray, by: int) -> np.ndarray:
    """The value `by` places after each one, or 0 where the text has ended."""
    out = np.zeros_like(values)
    out[:-by] = values[by:]
    for back in range(1, by + 1):
        last = bounds[1:] - back
        out[last[last >= 0]] = 0
    return out


def ngram_slots(data: np.ndarray, bounds: np.ndarray, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature slots of word 1- and 2-grams and of byte 3-grams, each with the bounds of the texts.

    An n-gram that would run over the end of its text is filled up with zeros.
    """
    mask = np.uint64(SLOTS - 1)
    pairs = words.hashes + following(words.hashes, words.first, 1) * np.uint64(0x9E3779B97F4A7C15)
    second, third = (following(data, bounds, by).astype(np.uint32) for by in (1, 2))
    grams = (data.astype(np.uint32) * np.uint32(0x9E3779B1)) ^ (second * np.uint32(0x85EBCA6B)) ^ (third * np.uint32(0xC2B2AE35))
    return [
        ((words.hashes & mask).astype(np.int64), words.first),
        ((mix(pairs) & mask).astype(np.int64) + SLOTS, words.first),
        ((grams >> np.uint32(16)).astype(np.int64) + 2 * SLOTS, bounds),
    ]


@dataclass
class QualityModel:
    """Weights per slot, and the slope and intercept that calibrate their sum."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, data: np.ndarray, bounds: np.ndarray, words: Words) -> np.ndarray:
        # Each kind of n-gram counts by its mean weight, whatever the text's length.
        total = np.zeros(len(bounds) - 1)
        for slots, ends in ngram_slots(data, bounds, words):
            total += sum_by_text(self.weights[slots], ends) / np.maximum(np.diff(ends), 1)
        return total

    def probabilities(self, data: np.ndarray, bounds: np.ndarray, words: Words) -> np.ndarray:
        return sigmoid(self.slope * self.margins(data, bounds, words) + self.intercept)


def fit_quality_model(texts: pa.Array, labels: np.ndarray, rounds: int = 100, rate: float = 0.3) -> QualityModel:
    """Logistic regression over hashed n-grams; every fifth text is held back to calibrate it.

    With fewer than 50 texts or only one label the model gives every text the
    share of good labels, or 1 without any labels.
    """
    n, good = len(texts), float(labels.mean()) if len(labels) else 1.0
    if n < 50 or good in (0.0, 1.0):
        share = (good * n + 1) / (n + 1)
        return QualityModel(np.zeros(3 * SLOTS), 0.0, float(np.log(share / (1 - share))) if share < 1 else 30.0)
    rows, slots, values = [], [], []
    for i in range(n):
        data, bounds = text_bytes(texts.slice(i, 1))
        for found, ends in ngram_slots(data, bounds, find_words(data, bounds)):
            slot, count = np.unique(found, return_counts=True)
            rows.append(np.full(len(slot), i))
            slots.append(slot)
            values.append(count / max(1, ends[-1]))
    row, slot, value = map(np.concatenate, (rows, slots, values))
    held = np.arange(n) % 5 == 0
    balance = np.where(labels == 1, 0.5 / good, 0.5 / (1 - good)) * ~held
    weights, bias = np.zeros(3 * SLOTS), 0.0
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        margin = np.bincount(row, weights[slot] * value, n) + bias
        error = (sigmoid(margin) - labels) * balance / n
        gradient = np.bincount(slot, error[row] * value, len(weights)) + 1e-7 * weights
        mean += 0.1 * (gradient - mean)
        spread += 0.01 * (gradient**2 - spread)
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        bias -= rate * error.sum()
    # Sums of such rounded weights are exact, so a text's score doesn't depend on the texts beside it.
    weights = np.round(weights * (1 << 24)) / (1 << 24)
    margin = np.bincount(row, weights[slot] * value, n)
    return QualityModel(weights, *fit_logistic(margin[held], labels[held]))


def count_rules(texts: pa.Array, data: np.ndarray, bounds: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    """The counted rules of each text."""
    counts = words.counts()
    begins_character = (data & 0xC0) != 0x80
    windows = window_hashes(words.hashes, REPEAT_WINDOW, 3)
    inside = np.flatnonzero(inside_text(words.first, REPEAT_WINDOW, len(windows)))
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)[inside]
    _, group, size = np.unique(windows[inside] ^ mix(owner + np.uint64(1)), return_inverse=True, return_counts=True)
    repeated = covered(inside[size[group] > 1], REPEAT_WINDOW, len(words.hashes))
    copies = []
    for text in texts.to_pylist():
        lines = [line for line in (text or "").split("\n") if line.strip(_LINE_SPACE)]
        copies.append(len(lines) - len(set(lines)))
    return {
        "n_words": counts,
        "word_chars": sum_by_text(begins_character & ~WHITE_SPACE[data], bounds),
        "n_symbols": sum_by_text(_SYMBOL[data], bounds),
        "n_dup_lines": np.array(copies, dtype=np.int64),
        "n_repeat_words": sum_by_text(repeated, words.first),
    }


def rate_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counted rules, the model's probability and the verdict for every whole text.

    `base_failed` marks texts with fewer than 20 words, or with more than 30 % of
    the words in 8-word windows that the text repeats.  `kept` is false for these
    and where `good_probability` is under 0.5.  A null text counts as empty: all
    counts are 0 and it is not kept.  Repeated rows are rated each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(texts: pa.Array) -> dict[str, np.ndarray]:
        data, bounds = text_bytes(texts)
        words = find_words(data, bounds)
        out = count_rules(texts, data, bounds, words)
        failed = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
        good = shared.value.probabilities(data, bounds, words)
        return out | {"base_failed": failed, "kept": ~failed & (good >= KEEP_FROM), "good_probability": good}

    counts = dict.fromkeys(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), "bigint")
    return per_text(docs, rate, counts | {"base_failed": "boolean", "kept": "boolean", "good_probability": "double"}, text_column, keep)


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every document with a model fitted on the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return rate_quality(docs, fit_quality_model(*labelled_sample(docs, labels, "quality", TRAINING_DOCUMENTS)))
