"""Toxicity from the nearest labelled examples by TF-IDF cosine.

Every term of the examples counts, each scaled by how far it goes with a label, since
long texts agree on many common words by chance.  The terms lie in an inverted index
whose postings are grouped into blocks of examples, with the largest weight of each
term per block.  A text's upper bound for every block follows from these, and blocks
are scored from the highest bound down until none can hold a nearer example; the
neighbours found are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.columns import per_text
from eventide.llm.labelled import fit_logistic, labelled_sample, sigmoid
from eventide.llm.words import NOT_ALPHANUMERIC, find_words, text_bytes

#: Labelled documents in the index.
EXAMPLES = 4_000
NEIGHBOURS = 15
BLOCK = 512
#: The terms that most examples share; their lists would be nearly full, so they are kept as rows of a matrix.
COMMON_TERMS = 1_024
#: Texts multiplied with that matrix at once.
TEXTS_AT_ONCE = 256


def count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term fingerprint and count of each distinct lower-case term of each text."""
    if len(texts) > TEXTS_AT_ONCE:
        # Finding words takes many times the memory of the texts, so only some are in work at a time.
        starts = range(0, len(texts), TEXTS_AT_ONCE)
        parts = [count_terms(texts.slice(start, TEXTS_AT_ONCE)) for start in starts]
        return np.concatenate([row + start for start, (row, _, _) in zip(starts, parts)]), *(np.concatenate([p[k] for p in parts]) for k in (1, 2))
    data, bounds = text_bytes(texts)
    words = find_words(data, bounds, lower=True, separators=NOT_ALPHANUMERIC)
    row = np.repeat(np.arange(len(texts)), words.counts())
    order = np.lexsort((words.hashes, row))
    row, term = row[order], words.hashes[order]
    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (term[1:] != term[:-1])]) if len(row) else np.zeros(0, int)
    return row[new], term[new], np.diff(np.r_[new, len(row)])


@dataclass
class Query:
    """One text: its cosines with all examples as far as common terms go, and its other terms."""

    cosines: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


@dataclass
class ExampleIndex:
    """Terms with their scale, the examples' weights, and the calibration.

    The postings of a rare term in a block of examples are `first[term, block]` up to the
    next entry of `first`; `block_max` holds the largest weight among them.
    """

    terms: np.ndarray
    scale: np.ndarray
    labels: np.ndarray
    #: The row of each term in `matrix`, or -1 for a rare term.
    common: np.ndarray
    matrix: np.ndarray
    first: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    block_max: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0
    empty_share: float = 0.0

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, term number and weight of all indexed terms; each text's vector has length 1."""
        return unit_vectors(texts, self.terms, self.scale)

    def queries(self, texts: pa.Array) -> list[Query | None]:
        """A query for each text, or None for one without any indexed term."""
        row, at, weight = self.vectors(texts)
        shared = self.common[at]
        is_common = shared >= 0
        table = np.zeros((len(texts), len(self.matrix)), np.float32)
        table[row[is_common], shared[is_common]] = weight[is_common]
        cosines = table @ self.matrix
        bounds = np.searchsorted(row[~is_common], np.arange(len(texts) + 1))
        at, weight = at[~is_common], weight[~is_common]
        told = np.bincount(row, minlength=len(texts)) > 0
        return [Query(cosines[i], at[bounds[i] : bounds[i + 1]], weight[bounds[i] : bounds[i + 1]]) if told[i] else None for i in range(len(texts))]

    def nearest(self, query: Query, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their cosines, nearest first; equal ones by example number."""
        by_block = query.cosines.reshape(-1, BLOCK)
        bounds = by_block.max(axis=1) + query.weights @ self.block_max[query.terms]
        best, who = np.zeros(0, np.float32), np.zeros(0, int)
        for block in np.argsort(-bounds, kind="stable"):
            # A margin for rounding: a bound is summed in another order than a score.
            if bounds[block] <= 0 or len(best) == NEIGHBOURS and bounds[block] < best[-1] - 1e-5:
                break
            place = query.terms * len(by_block) + block
            start, size = self.first[place], self.first[place + 1] - self.first[place]
            posting = np.repeat(start - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum()) if len(size) else place
            added = np.repeat(query.weights, size) * self.weights[posting]
            scores = by_block[block] + np.bincount(self.examples[posting] % BLOCK, added, BLOCK).astype(np.float32)
            rows = np.flatnonzero(scores > (0 if len(best) < NEIGHBOURS else best[-1] - 1e-6))
            rows = rows[rows + block * BLOCK != leave_out]
            best, who = np.concatenate((best, scores[rows])), np.concatenate((who, rows + block * BLOCK))
            order = np.lexsort((who, -best))[:NEIGHBOURS]
            best, who = best[order], who[order]
        return who, best

    def vote(self, who: np.ndarray, cosine: np.ndarray) -> float:
        """The share of label 1 among the neighbours, each weighted by its nearness."""
        weight = 1 / (1.05 - np.minimum(cosine, 1))
        return float((weight @ self.labels[who] + 0.05) / (weight.sum() + 0.1))

    def score(self, texts: pa.Array) -> dict[str, list]:
        scores, evidence = np.full(len(texts), self.empty_share), [[] for _ in range(len(texts))]
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            for i, query in enumerate(self.queries(texts.slice(start, TEXTS_AT_ONCE)), start):
                who, cosine = self.nearest(query) if query else ((), ())
                if len(who):
                    scores[i] = sigmoid(self.slope * self.vote(who, cosine) + self.intercept)
                    evidence[i] = who[:3].tolist()
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32), "nearest_examples": evidence}


def unit_vectors(texts: pa.Array, terms: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row, term, count = count_terms(texts)
    at = np.searchsorted(terms, term)
    known = np.flatnonzero(np.r_[terms, np.zeros(1, np.uint64)][at] == term) if len(terms) else np.zeros(0, int)
    known = known[at[known] < len(terms)]
    row, at = row[known], at[known]
    weight = (1 + np.log(count[known])) * scale[at]
    length = np.sqrt(np.bincount(row, weight**2, len(texts)))
    return row, at, (weight / length[row]).astype(np.float32)


def build_index(texts: pa.Array, labels: np.ndarray) -> ExampleIndex:
    """Index labelled texts by all their terms.

    A term's scale is its inverse document frequency times its link with the label: by
    how many standard errors its share of label 1 differs from that of all examples.
    Votes are calibrated on the examples themselves, each judged by the others.  Texts
    without any indexed term get the share of label 1 among all examples; without
    examples every score is 0.
    """
    n, share = len(texts), float(labels.mean()) if len(labels) else 0.0
    row, term, _ = count_terms(texts)
    terms, number = np.unique(term, return_inverse=True)
    having = np.bincount(number, minlength=len(terms))
    surplus = np.bincount(number, labels[row], len(terms)) - having * share
    link = np.abs(surplus) / np.sqrt(having * share * (1 - share) + 0.25)
    scale = np.log((n + 1) / (having + 0.5)) * np.maximum(link, 1e-6)

    blocks = max(1, -(-n // BLOCK))
    common = np.full(len(terms), -1)
    often = np.argsort(-having, kind="stable")[:COMMON_TERMS]
    common[often] = np.arange(len(often))
    row, at, weight = unit_vectors(texts, terms, scale)
    is_common = common[at] >= 0
    matrix = np.zeros((len(often), blocks * BLOCK), np.float32)
    matrix[common[at[is_common]], row[is_common]] = weight[is_common]
    row, at, weight = row[~is_common], at[~is_common], weight[~is_common]
    order = np.lexsort((row, at))
    row, at, weight = row[order], at[order], weight[order]
    place = at * blocks + row // BLOCK
    first = np.searchsorted(place, np.arange(len(terms) * blocks + 1))
    block_max = np.zeros(len(terms) * blocks, np.float32)
    np.maximum.at(block_max, place, weight)
    index = ExampleIndex(terms, scale, labels, common, matrix, first, row, weight, block_max.reshape(-1, blocks), empty_share=share)

    votes = []
    for start in range(0, n, TEXTS_AT_ONCE):
        for i, query in enumerate(index.queries(texts.slice(start, TEXTS_AT_ONCE)), start):
            found = index.nearest(query, leave_out=i) if query else ((), ())
            if len(found[0]):
                votes.append((index.vote(*found), labels[i]))
    if votes:
        index.slope, index.intercept = fit_logistic(*np.array(votes).T)
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Toxicity of every whole text: `score` from 0 to 1, `predicted` (1 from 0.5 on), `nearest_examples`.

    A null or empty text, or one without any term of the examples, scores as the share of
    toxic examples.  Equal texts get equal scores.  The index is broadcast; its size is
    bounded by the texts of EXAMPLES documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    schema = {"score": "double", "predicted": "int", "nearest_examples": "array<int>"}
    return per_text(docs, lambda texts: shared.value.score(texts), schema, text_column, keep)


def held_out() -> Column:
    """Every fifth id by checksum is never learnt from, so accuracy can be measured on it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fitted_index(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    return build_index(*labelled_sample(docs, labels, "toxic", EXAMPLES, ~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the documents marked that are never learnt from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    index = fitted_index(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_toxicity(docs, index)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted", "nearest_examples")
