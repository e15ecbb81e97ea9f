"""Whitened vectors against NumPy on the whole table."""

import math

import numpy as np
import pytest

from eventide.llm import whitening

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, x INT, copies STRING"


def _rows(n, dimensions=6):
    made = np.random.default_rng(3).normal(size=(n, dimensions)) * np.arange(1, dimensions + 1)
    return [(i, [float(v) for v in row], 1, "c") for i, row in enumerate(made.astype("float32"))]


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_matches_numpy(spark, by_count):
    rows = _rows(200)
    rows += [(1_000 + i, rows[7][1], 1, "c") for i in range(150)]  # a vector with many copies
    odd = [(900, None, 1, "c"), (901, [None] + [0.5] * 5, 1, "c"), (902, [math.nan] * 6, 1, "c"),
           (903, [math.inf] + [0.0] * 5, 1, "c"), (904, [], 1, "c"), (905, [1.0], 1, "c")]
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA), by_count=by_count).collect()
    x = np.floor(np.array([r[1] for r in rows]) * 256)
    fit = x if by_count else np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    assert len(found) == 4 * len(rows)
    assert {r.vec_id for r in found} == {r[0] for r in rows}
    signs = {}
    for r in found:
        at = next(i for i, row in enumerate(rows) if row[0] == r.vec_id)
        expected = (x[at] - fit.mean(axis=0)) @ directions[:, -r.component] / math.sqrt(values[-r.component])
        sign = signs.setdefault(r.component, math.copysign(1, expected * r.whitened))
        assert r.whitened == pytest.approx(sign * expected, abs=1e-8)
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        assert r.n == len(fit) and r.identity_error < 1e-9
        assert r.deviation == sum(int(d) ** 2 for d in len(fit) * x[at] - fit.sum(axis=0))


@pytest.mark.parametrize("rows", [[], [(1, None, 1, "c")], [(1, [0.5, 1.0], 1, "c"), (1, [0.5, 1.0], 1, "c")]])
def test_tables_without_variance_give_no_rows(spark, rows):
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
    assert found.collect() == [] and found.columns[0] == "vec_id"


def test_components_without_variance_are_left_out(spark):
    rows = [(i, [i / 4, 1.0, i / 2], 1, "c") for i in range(9)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted({r.component for r in found}) == [1] and len(found) == 9
