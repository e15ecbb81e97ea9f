"""A bounded sample of labelled texts for fitting a classifier on the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, allowed: Column | None = None) -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of at most `most` documents, the same ones on every run.

    The documents are chosen among all labelled ids by a hash of the id, so the
    choice doesn't favour any part of the table.  `allowed` is a condition on
    `doc_id`.  Rows without id, label or text are left out, as are repeated ids.
    """
    known = labels.select("doc_id", F.col(f"`{label}`").cast("int").alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)")
    known = known.where(allowed) if allowed is not None else known
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    found = rows.join(F.broadcast(chosen), "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    if not len(found):
        return pa.array([], pa.string()), np.zeros(0)
    ids = found["doc_id"].to_numpy()
    found = found.filter(pa.array(np.r_[True, ids[1:] != ids[:-1]]))
    return found["text"].combine_chunks().cast(pa.large_string()), found["label"].to_numpy().astype(np.float64)


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> tuple[float, float]:
    """Slope and intercept that turn a score into a probability, by Newton's method with a small penalty."""
    a = np.stack([x, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        hessian = (a * (p * (1 - p))[:, None]).T @ a + np.diag([1e-2, 1e-2])
        w += np.linalg.solve(hessian, a.T @ (y - p) - 1e-2 * w)
    return float(w[0]), float(w[1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
