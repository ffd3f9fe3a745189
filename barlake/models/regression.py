"""Linear and logistic regression with L2 regularisation towards prior weights instead of zero.

The same procedure handles any dataset size: it returns the prior for empty input, and the prior's influence
vanishes as the data grows. Each Newton step is one aggregation over all examples that returns a single row.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_MAX_ITERATIONS = 25
_CONVERGENCE_TOLERANCE = 1e-2


def fit_weights(
    examples: DataFrame,
    prior: Sequence[float],
    reg_param: float,
    logistic: bool = False,
) -> np.ndarray:
    """Fit weights that predict ``label`` from the ``features`` array, with penalty ``reg_param * |w - prior|**2 / 2``."""
    weights = np.array(prior, float)
    n_features = len(prior)
    pairs = list(combinations_with_replacement(range(n_features), 2))
    agg_exprs = [f"sum((label - fitted) * features[{i}])" for i in range(n_features)]
    agg_exprs += [
        f"sum({'fitted * (1 - fitted)' if logistic else 1} * features[{i}] * features[{j}])"
        for i, j in pairs
    ]
    for _ in range(_MAX_ITERATIONS if logistic else 1):
        agg_row = (
            examples.withColumn("fitted", fitted(weights, logistic))
            .selectExpr(*agg_exprs)
            .first()
        )
        totals = np.array([total or 0.0 for total in agg_row])
        hessian = np.zeros((n_features, n_features))
        for (i, j), total in zip(pairs, totals[n_features:], strict=True):
            hessian[i, j] = hessian[j, i] = total
        step = np.linalg.solve(
            hessian + reg_param * np.eye(n_features),
            totals[:n_features] - reg_param * (weights - prior),
        )
        weights += step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return weights


def fitted(weights: np.ndarray, logistic: bool = False) -> Column:
    """Return the model's prediction for each row's ``features``."""
    linear_expr = " + ".join(
        f"{weight!r}D * features[{i}]" for i, weight in enumerate(weights.tolist())
    )
    return expr(f"1 / (1 + exp(-({linear_expr})))" if logistic else linear_expr)
