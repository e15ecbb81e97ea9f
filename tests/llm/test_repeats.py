"""Repeated passages, similar documents and similar lines against plain Python."""

import re

import numpy as np
import pyarrow as pa

import pytest

from eventide.llm import components, repeated_passages
from eventide.llm.components import connected_components
from tests.llm.samples import SCHEMA, documents, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _without_repeats(rows):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        found = WORD.findall(text or "")
        gone = set()
        for i in range(len(found) - 19):
            window = tuple(found[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        out[doc_id] = (len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone))
    return out


def _groups(rows):
    sets = {}
    for doc_id, text, *_ in rows:
        found = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    root = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {d: (len(sets[d]), root[d]) for d in sets}


def test_repeated_passages_match_plain_python(spark):
    rows = documents()
    found = repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == _without_repeats(rows)


def test_rows_repeated_whole_are_one_document(spark):
    text = " ".join(words(9, 50))
    rows = [(1, text, "k", 1), (1, text, "k", 1), (None, text, "k", 1)]
    found = repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id or 0), r.n_removed) for r in found) == [(0, 50), (1, 0), (1, 0)]


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT")).collect()
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200}
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected


def test_few_links_take_few_tasks(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)], "high BIGINT, low BIGINT")
    moved = components._star(links, True, 3)
    assert moved.rdd.getNumPartitions() <= 3 and {(r.high, r.low) for r in moved.collect()} == {(1, 0)} | {(i, i - 2) for i in range(2, 41)}
