"""Personal data in texts: exact patterns, and spans that a trained tagger adds."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.columns import per_text
from eventide.llm.span_tagger import SpanTagger, character_inputs

KINDS = ("email", "ip", "card", "phone")
#: Documents whose pattern spans the tagger learns from.
TRAINING_DOCUMENTS = 1_500
#: Characters that the tagger sees at once; each window decides on its middle half.
WINDOW = 96
_MIDDLE = WINDOW // 2
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin with a run of digits, so no position inside one is tried.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")

Span = tuple[int, int, int]


def _emails(text: str) -> list[tuple[int, int]]:
    # From each @ outwards, which reads a long text without one only once.
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, free))
        at = text.find("@", free)
    return found


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Kind number, start and end of every span that the exact patterns find."""
    spans = [(0, *s) for s in _emails(text)]
    # Leading zeros aside, a part over 255 has more than three digits or is compared.
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def _windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and inputs of the windows that hold a digit or an @; no other can hold a span."""
    places = np.array([m.start() for m in _TELLING.finditer(text)])
    if not len(places):
        return places, np.zeros((0, WINDOW), np.int64)
    # Window k reads from _MIDDLE * k - _MIDDLE / 2 on, so each place lies in two.
    first = (places + _MIDDLE // 2) // _MIDDLE
    numbers = np.unique(np.r_[first, np.maximum(first - 1, 0)])
    starts = numbers * _MIDDLE
    padded = np.pad(character_inputs(text), (_MIDDLE // 2, WINDOW * 2))
    return starts, padded[starts[:, None] + np.arange(WINDOW)]


def _training_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    x, y = [], []
    for text in texts:
        starts, inputs = _windows(text)
        tags = np.zeros(len(text) + 3 * WINDOW, np.int64)
        for kind, start, end in pattern_spans(text):
            tags[start + _MIDDLE // 2 : end + _MIDDLE // 2] = kind + 1
        x.append(inputs)
        y.append(tags[starts[:, None].astype(int) + np.arange(WINDOW)] if len(starts) else inputs)
    return np.concatenate(x), np.concatenate(y)


def fit_tagger(texts: list[str], most_windows: int = 1_500) -> SpanTagger | None:
    """Train a tagger on the spans that the patterns label; None if they label none."""
    if not texts:
        return None
    x, y = _training_windows(texts)
    if not y.any():
        return None
    order = np.random.default_rng(5).permutation(len(x))[:most_windows]
    return SpanTagger(len(KINDS) + 1).fit(x[order], y[order])


def tagged_spans(texts: list[str], tagger: SpanTagger) -> list[list[Span]]:
    """The tagger's spans in each text, put together from its windows' middles."""
    cut = [_windows(text) for text in texts]
    inputs = np.concatenate([w for _, w in cut]) if cut else np.zeros((0, WINDOW), np.int64)
    tags = np.concatenate([tagger.tag(inputs[k : k + 1024]) for k in range(0, len(inputs), 1024)]) if len(inputs) else inputs
    out, at = [], 0
    for text, (starts, _) in zip(texts, cut):
        whole = np.zeros(len(text) + 2 * WINDOW, np.int8)
        for start in starts:
            whole[start : start + _MIDDLE] = tags[at][_MIDDLE // 2 : _MIDDLE // 2 + _MIDDLE]
            at += 1
        edges = np.flatnonzero(np.diff(np.r_[0, whole[: len(text)], 0]))
        spans = []
        for start, end in zip(edges[:-1], edges[1:]):
            part = text[start:end]
            kind = int(whole[start]) - 1
            start, end = start + len(part) - len(part.lstrip()), end - len(part) + len(part.rstrip())
            digits = sum(c in "0123456789" for c in part)
            # An address has an @ and the other kinds have at least seven digits or four numbers.
            if kind >= 0 and ("@" in part if kind == 0 else part.count(".") >= 3 and digits >= 4 if kind == 1 else digits >= 7):
                spans.append((kind, int(start), int(end)))
        out.append(spans)
    return out


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_personal_data(docs: DataFrame, tagger: SpanTagger | None, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Email and IP addresses, card and phone numbers in every whole text.

    `n_email`, `n_ip`, `n_card`, `n_phone` and `base_sha256` tell of the patterns'
    spans.  `spans` lists these and the tagger's that overlap none of them, as
    kind:start:end in code points, by kind and start.  A null or empty text has
    none.  Repeated rows are searched each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def find(column: pa.Array) -> dict[str, list]:
        texts = [text or "" for text in column.to_pylist()]
        base = [pattern_spans(t) if _TELLING.search(t) else [] for t in texts]
        more = tagged_spans(texts, shared.value) if shared.value else [[] for _ in texts]
        out: dict[str, list] = {f"n_{kind}": [sum(s[0] == k for s in spans) for spans in base] for k, kind in enumerate(KINDS)}
        out["base_sha256"] = [hashlib.sha256(_listed(spans).encode()).hexdigest() for spans in base]
        out["spans"] = []
        for spans, added in zip(base, more):
            taken = sorted((s, e) for _, s, e in spans)
            starts = np.array([s for s, _ in taken])
            ends = np.maximum.accumulate([e for _, e in taken]) if taken else starts
            # The spans that begin before an added one's end must all end before its start.
            free = [a for a in added if not (before := np.searchsorted(starts, a[2])) or ends[before - 1] <= a[1]]
            out["spans"].append(_listed(spans + free))
        return out

    return per_text(docs, find, {f"n_{kind}": "bigint" for kind in KINDS} | {"base_sha256": "string", "spans": "string"}, text_column, keep)


def training_texts(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> list[str]:
    """At most `most` texts with a digit or an @, chosen by a hash of their id."""
    telling = docs.where(F.col("text").rlike("[0-9@]"))
    chosen = telling.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = telling.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text")
    return [row.text for row in rows.collect()]


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with a tagger trained on the documents' own pattern spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_personal_data(docs, fit_tagger(training_texts(docs)))
