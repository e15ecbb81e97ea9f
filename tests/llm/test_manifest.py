"""The hash tree against a plain Python version."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from eventide.llm import manifest

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING, found STRING, tree INT, root STRING"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """The root over `nodes`, and for each of them the hashes left and right of its way up."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    paths[leaf].append(("".join(nodes[run.start:i]), "".join(nodes[i + 1:run.stop])))
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [_hash(*nodes[run.start:run.stop]) for run in runs]
    return nodes[0], paths


def _expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0))
        trees[source] = own, *_tree([_leaf(*r[:5]) for r in own])
    root, tops = _tree([trees[s][1] for s in sources])
    out = {}
    for source, top in zip(sources, tops):
        own, subroot, paths = trees[source]
        for row, path in zip(own, paths):
            folded = _leaf(*row[:4], row[5])
            for left, right in path + top:
                folded = _hash(left, folded, right)
            beside = _hash(*[p for step in path + top for p in step])
            out[row[0]] = (_leaf(*row[:5]), subroot, root, beside, folded, folded == root)
    return out


def _rows(sizes):
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 1
            text = [None, "", "Ä漢 Text", f"Text {n}"][min(n % 50, 3)]
            # A made-up change to some texts.
            found = text.lower() if text and zlib.crc32(str(n).encode()) % 5 == 0 else text
            rows.append((n, source, None if n % 7 == 0 else "en", n if n % 3 else None, text, found, 1, "x"))
    return rows


@pytest.mark.parametrize("block_levels", [1, 3])
def test_tree_matches_plain_python(spark, monkeypatch, block_levels):
    # Blocks of 16 leaves make a small table climb by several rounds of exchange.
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    sizes = {"web": 4_400, "": 17, None: 16, "é": 1, "zz": 272, "a": 257}
    rows = _rows(sizes | {f"s{i}": 1 for i in range(14)})
    found = manifest.verify_documents(spark.createDataFrame(rows, SCHEMA), "found").collect()
    assert len(found) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in found} == _expected(rows)


@pytest.mark.parametrize("n", [0, 1, 2])
def test_tree_of_few_documents(spark, n):
    rows = _rows({"only": n})
    found = manifest.verify_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.verified for r in found)
    assert {r.doc_id: tuple(r)[1:5] for r in found} == {k: v[:4] for k, v in (_expected(rows) if rows else {}).items()}


def test_repeated_and_missing_ids_are_leaves_of_their_own(spark):
    row = (5, "s", "en", 1, "text", "text", 1, "x")
    rows = [row, row, (None, "s", "en", 1, "text", "text", 1, "x"), (None, None, None, None, None, None, 1, "x")]
    found = manifest.verify_documents(spark.createDataFrame(rows, SCHEMA).orderBy(F.rand(1))).collect()
    assert len(found) == 4 and all(r.verified for r in found) and len({r.root for r in found}) == 1
