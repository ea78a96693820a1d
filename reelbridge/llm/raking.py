"""Iterative proportional fitting of sampling rates (Deming and Stephan, 1940).

A *cell* is one level of each dimension. Its rate is a product of one factor per dimension, cut off at 1. A *sweep*
scales the cells to each dimension's targets in turn. `rake` sweeps over arrays and `rake_table` over a table of any
size; both take the same steps and stop by the same rule.
"""

import warnings
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.llm.steps import Steps
from reelbridge.operators.joins import lookup_join
from reelbridge.sources.scratch import IterationState

_MAX_ITERATIONS = 2000
_TOLERANCE = 1e-9
_MAX_ODDS = 1e100

_State = TypeVar("_State")


def rake(
    masses: np.ndarray,
    levels: Sequence[np.ndarray],
    wanted: Sequence[np.ndarray],
    share: float,
) -> np.ndarray:
    """Fit each cell's rate, given per dimension the cells' `levels` and the `wanted` weight of each level."""
    start = np.full(len(masses), float(share))
    for level, weights in zip(levels, wanted):
        start[weights[level] == 0] = 0
    usable = masses * (start > 0)
    supplies = [
        np.bincount(level, usable, len(weights))
        for level, weights in zip(levels, wanted)
    ]
    targets = [
        _allocate_capped_budget(weights, supply, share * masses.sum())
        for weights, supply in zip(wanted, supplies)
    ]

    def sweeps(odds: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        while True:
            miss = 0.0
            for level, target in zip(levels, targets):
                reached = np.bincount(level, usable * np.minimum(odds, 1), len(target))
                miss = max(miss, np.abs(reached - target).max(initial=0))
                factors = np.divide(
                    target, reached, out=np.ones(len(target)), where=reached > 0
                )
                odds = np.where(
                    usable > 0,
                    np.clip(odds * factors[level], 1 / _MAX_ODDS, _MAX_ODDS),
                    odds,
                )
            yield odds, miss

    return np.minimum(_iterate_until_converged(sweeps(start), usable.sum()), 1)


def rake_table(cells: DataFrame, weights: Mapping[str, str], share: float) -> DataFrame:
    """Fit the `rate` of each `cell` of a table that has its `mass` and, per dimension, its level and that one's weight.

    `weights` maps each column of levels to its column of weights. Each step is written to the shared folder, and
    only a few totals are collected.
    """
    wanted = F.array_min(F.array(*weights.values())) > 0
    start = {"odds": F.lit(float(share)), "usable": F.col("mass")}
    cells = cells.withColumns(
        {name: F.when(wanted, value).otherwise(0.0) for name, value in start.items()}
    )
    total, usable = cells.agg(
        *[F.zeroifnull(F.sum(name)) for name in ("mass", "usable")]
    ).first()
    aimed = cells.select("cell", "odds", "usable", *weights)
    iterate = IterationState()
    with Steps() as steps:
        for level, weight in weights.items():
            values = cells.groupBy(level).agg(
                F.max(weight).alias("weight"), F.sum("usable").alias("supply")
            )
            values = steps.settle(values)
            target = _capped_target_column(values, share * total).alias(
                f"{level}_target"
            )
            aimed = lookup_join(aimed, values.select(level, target), level)
        aimed = iterate.advance(aimed)

    def sweeps(state: DataFrame) -> Iterator[tuple[DataFrame, float]]:
        while True:
            state = state.withColumn("miss", F.lit(0.0))
            for level in weights:
                state = iterate.advance(_scale_to_targets(state, level))
            yield state, state.agg(F.zeroifnull(F.max("miss"))).first()[0]

    return _iterate_until_converged(sweeps(aimed), usable).selectExpr(
        "cell", "least(odds, 1D) AS rate"
    )


def _scale_to_targets(cells: DataFrame, level: str) -> DataFrame:
    """Scale the `odds` so that one dimension meets its targets, noting in `miss` how far off it was."""
    sums = cells.groupBy(level).agg(F.expr("sum(usable * least(odds, 1D)) AS reached"))
    target = F.col(f"{level}_target")
    reached = F.col("reached")
    scaled = F.least(
        F.greatest(F.col("odds") * F.try_divide(target, reached), F.lit(1 / _MAX_ODDS)),
        F.lit(_MAX_ODDS),
    )
    updates = {
        "odds": F.when(F.col("usable") > 0, scaled).otherwise(F.col("odds")),
        "miss": F.greatest("miss", F.abs(reached - target)),
    }
    return lookup_join(cells, sums, level).withColumns(updates).drop("reached")


def _iterate_until_converged(
    sweeps: Iterator[tuple[_State, float]], tokens: float
) -> _State:
    """Return the state after the first sweep that misses no target, or else the last one with a warning."""
    for state, miss in islice(sweeps, _MAX_ITERATIONS):
        if miss <= _TOLERANCE * tokens:
            break
    if miss > 1e-3 * tokens:
        warnings.warn(
            f"the targets conflict: one is missed by {miss:.0f} tokens", stacklevel=3
        )
    return state


def _allocate_capped_budget(
    weights: np.ndarray, supply: np.ndarray, budget: float
) -> np.ndarray:
    """Share a budget by weight, passing on what a value cannot supply."""
    exhausted = supply == 0
    while not exhausted.all():
        targets = np.where(
            exhausted,
            supply,
            weights * (budget - supply[exhausted].sum()) / weights[~exhausted].sum(),
        )
        if (targets <= supply).all():
            return targets
        exhausted |= targets > supply
    return supply


def _capped_target_column(values: DataFrame, budget: float) -> Column:
    """Like `_within_supply`, for a table: raise the tokens per unit of `weight` until no further `supply` runs out."""
    per_weight, n_open = 0.0, None
    while True:
        is_open = F.col("supply") > per_weight * F.col("weight")
        still_open, open_weight, taken_whole = values.agg(
            F.count_if(is_open),
            F.sum(F.when(is_open, F.col("weight"))),
            F.sum(F.when(~is_open, F.col("supply"))),
        ).first()
        if still_open in (0, n_open):
            return F.least("supply", per_weight * F.col("weight"))
        per_weight = max(per_weight, (budget - (taken_whole or 0)) / open_weight)
        n_open = still_open
