"""Iteration with a feedback edge: apply a step until rows stop qualifying.

Each round applies ``step`` to the rows still in the loop, emits the rows
that fail ``again`` and feeds the others back.  Every row takes at least
one step.  The work of a round is proportional to the rows still looping,
so the total work is the total number of steps.  Every ``cut_every``
rounds the looping rows and those just emitted are checkpointed to the
session's checkpoint folder, which keeps the plan (lineage) short and lets
a lost executor recompute only from the last checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame


def iterate_until(df: DataFrame, step: Callable[[DataFrame], DataFrame],
                  again: Callable[[DataFrame], Column], cut_every: int = 10) -> DataFrame:
    """Loop ``step`` over ``df`` until no row is left; return the emitted rows of all rounds."""
    active, kept, recent = df, [], []
    while True:
        for _ in range(cut_every):
            stepped = step(active)
            cond = again(stepped)
            recent.append(stepped.where(~cond))
            active = stepped.where(cond)
        active = active.checkpoint(eager=True)
        # Emitted rows are written once, when they leave the loop.
        kept.append(reduce(DataFrame.unionByName, recent).checkpoint(eager=True))
        recent = []
        if active.isEmpty():
            return reduce(DataFrame.unionByName, kept)
