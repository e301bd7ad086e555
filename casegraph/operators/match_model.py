"""Train and apply a model that predicts which candidate record pairs are true matches.

Each comparison of two records yields one of a few levels, such as equal, close or different. Spark aggregates
the labelled pairs to a count per combination of levels, and those counts are sufficient statistics for
logistic regression. The number of counts depends on the comparisons rather than the size of the data, and
because they are integers the fit is exactly reproducible.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, count, count_if, exp, expr, lit

from casegraph.functions.codes import decode
from casegraph.operators.selection import route

# Maps each comparison to its levels and their SQL conditions, which are evaluated in order.
Comparisons = Mapping[str, Mapping[str, str]]
Weights = dict[str, dict[str, float]]

OTHER_LEVEL = "other"

_PENALTY = 0.5
_NEWTON_STEPS = 50


def comparison_levels(comparisons: Comparisons) -> list[Column]:
    """Return one column per comparison with the first level whose condition the pair meets, or ``other``."""
    return [
        route(
            {level: expr(condition) for level, condition in levels.items()}, OTHER_LEVEL
        ).alias(name)
        for name, levels in comparisons.items()
    ]


def fit_folds(
    pairs: DataFrame,
    comparisons: Comparisons,
    is_match: Column,
    fold: Column,
    num_folds: int,
) -> list[Weights]:
    """Fit one model per cross-validation fold of the labelled, compared pairs, training on the other folds only."""
    patterns = pairs.groupBy(fold.alias("fold"), *comparisons)
    rows = sorted(
        patterns.agg(
            count("*").alias("trials"), count_if(is_match).alias("matches")
        ).collect()
    )
    features = [
        (name, level)
        for name, levels in comparisons.items()
        for level in (*levels, OTHER_LEVEL)
    ]
    indicators = [row[name] == level for row in rows for name, level in features]
    design = np.array(indicators, float).reshape(len(rows), len(features))
    fold_ids, trials, matches = (
        np.array([row[name] for row in rows], float)
        for name in ("fold", "trials", "matches")
    )

    def fit(train_mask: np.ndarray) -> Weights:
        model: Weights = {name: {} for name in comparisons}
        for (name, level), weight in zip(
            features,
            _fit_logistic_regression(
                design[train_mask], trials[train_mask], matches[train_mask]
            ),
        ):
            model[name][level] = float(weight)
        return model

    return [fit(fold_ids != held_out) for held_out in range(num_folds)]


def _fit_logistic_regression(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method, capping the step size to avoid overshooting."""
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (successes - trials * probability) - _PENALTY * weights
        neg_hessian = (
            design.T * (trials * probability * (1 - probability))
        ) @ design + _PENALTY * np.eye(len(weights))
        step = np.linalg.solve(neg_hessian, gradient)
        step_norm = np.abs(step).max()
        weights += step / max(1.0, step_norm)
        if step_norm < 1e-9:
            break
    return weights


def match_probability(models: Sequence[Weights], model_index: Column) -> Column:
    """Return a pair's match probability from its comparison columns, using the model at ``model_index``."""
    log_odds = lit(0.0)
    for name, levels in models[0].items():
        weights = {
            f"{index}:{level}": model[name][level]
            for index, model in enumerate(models)
            for level in levels
        }
        log_odds += decode(concat_ws(":", model_index, name), weights)
    return 1 / (1 + exp(-log_odds))
