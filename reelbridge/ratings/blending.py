"""Learn per-feature blend weights from the training titles using stacked regression (Breiman, 1996).

Each penalty gives one estimate of a feature value's effect: its regularized mean residual. Excluding a title's
own rows from those means measures how each estimate performs on an unseen title. The ratings are then regressed
jointly on the leave-one-out estimates for all features and penalties, with non-negative coefficients. Uninformative
features get zero weight, correlated features share weight, and the result is independent of feature order.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelbridge.operators.joins import lookup_join
from reelbridge.sources.scratch import materialize

# Support, in titles, at which an effect shrinks to half the mean residual. Blending covers intermediate penalties.
PENALTIES = (0.25, 2.0, 16.0)

# Strength, in titles, of the prior toward uniform blend weights. It dominates only for small training sets.
_PRIOR_TITLES = 10.0

_EFFECT_KEYS = ["model", "feature", "value"]


def fit_blended_effects(
    title_residuals: DataFrame,
    row_residuals: DataFrame,
    features: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return the `effect` per `model`, `feature` and `value` for each model's features.

    `title_residuals` has one row per feature value and `title_id`, with its `share` of the title, `weight` and
    mean `residual`. `row_residuals` is the same data before aggregation; it gives the same sums without that shuffle.
    """
    sums = row_residuals.groupBy(*_EFFECT_KEYS).agg(
        F.expr("sum(weight * residual) AS total"), F.expr("sum(weight) AS support")
    )
    sums = materialize(sums)
    estimators = list(
        product(
            sorted({name for names in features.values() for name in names}), PENALTIES
        )
    )
    moments = {
        row.model: row
        for row in _leave_one_out_moments(
            lookup_join(title_residuals, sums, _EFFECT_KEYS), estimators
        ).collect()
    }

    cases = []
    for model, row in moments.items():
        weights = _solve_blend_weights(
            row, np.array([feature in features[model] for feature, _ in estimators])
        )
        for feature in features[model]:
            terms = [
                f"{w!r}D / (support + {p}D)"
                for (name, p), w in zip(estimators, weights.tolist())
                if name == feature
            ]
            cases.append(
                (
                    (F.col("model") == model) & (F.col("feature") == feature),
                    F.expr(" + ".join(terms)),
                )
            )
    shrinkage_factor = F.coalesce(*[F.when(*case) for case in cases], F.lit(0.0))
    return sums.select(
        *_EFFECT_KEYS, (F.col("total") * shrinkage_factor).alias("effect")
    )


def _leave_one_out_moments(
    title_residuals: DataFrame, estimators: Sequence[tuple[str, float]]
) -> DataFrame:
    """Compute each model's Gram matrix (`products`) and residual cross-products (`gains`), with weight 1 per title.

    Within a title, the values of different features are cross-joined, so their means multiply. Only those means
    and the variance need per-title aggregation. The other terms use one group per model with a null title key,
    so each task aggregates them map-side before the shuffle.
    """
    indices = range(len(estimators))
    pairs = list(combinations_with_replacement(indices, 2))
    same_feature_pairs = [
        (a, b) for a, b in pairs if estimators[a][0] == estimators[b][0]
    ]
    loo_estimates = [
        f"if(feature = '{feature}', (total - weight * residual) / (support - weight + {penalty}D), 0D) AS z{index}"
        for index, (feature, penalty) in enumerate(estimators)
    ]
    agg_exprs = [f"sum(if(by_title, share * z{a}, NULL)) AS mean{a}" for a in indices]
    agg_exprs.append("avg(if(by_title, residual * residual, NULL)) AS variance")
    agg_exprs += [
        f"sum(if(by_title, NULL, share * z{a} * residual)) AS gain{a}" for a in indices
    ]
    agg_exprs += [
        f"sum(if(by_title, NULL, share * z{a} * z{b})) AS product{a}_{b}"
        for a, b in same_feature_pairs
    ]
    exploded = title_residuals.selectExpr("*", *loo_estimates).selectExpr(
        "*", "explode(array(true, false)) AS by_title"
    )
    partial_moments = exploded.groupBy(
        "model", F.expr("if(by_title, title_id, NULL)")
    ).agg(*map(F.expr, agg_exprs))
    products = [
        (
            f"sum(product{a}_{b})"
            if (a, b) in same_feature_pairs
            else f"sum(mean{a} * mean{b})"
        )
        for a, b in pairs
    ]
    return partial_moments.groupBy("model").agg(
        F.expr(f"array({', '.join(products)}) AS products"),
        F.expr(f"array({', '.join(f'sum(gain{a})' for a in indices)}) AS gains"),
        F.avg("variance").alias("variance"),
    )


def _solve_blend_weights(moments: Row, feature_mask: np.ndarray) -> np.ndarray:
    """Solve for one model's blend weights, falling back to uniform weights if the squared ratings overflow."""
    uniform_weights = feature_mask / feature_mask.sum()
    prior = _PRIOR_TITLES * (moments.variance or 1.0)
    if not np.isfinite([prior, *moments.products, *moments.gains]).all():
        return uniform_weights
    gram = np.zeros((len(feature_mask), len(feature_mask)))
    gram[np.triu_indices(len(feature_mask))] = moments.products
    return _solve_non_negative(
        gram + np.triu(gram, 1).T + prior * np.eye(len(feature_mask)),
        moments.gains + prior * uniform_weights,
    )


def _solve_non_negative(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve small positive definite normal equations under non-negativity constraints, using Murty's pivoting (1974)."""
    free = np.ones(len(rhs), bool)
    tolerance = 1e-12 * np.abs(rhs).max()
    while True:
        solution = np.zeros(len(rhs))
        solution[free] = np.linalg.solve(matrix[np.ix_(free, free)], rhs[free])
        violations = np.where(free, solution < 0, rhs - matrix @ solution > tolerance)
        if not violations.any():
            return solution
        free[violations.argmax()] ^= True
