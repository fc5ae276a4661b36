"""Stepwise feature selection by backward elimination or collinearity pruning.

Every sub-model is derived from the same small moment matrix, so the data is scanned once
regardless of how many models are evaluated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from hearthline.operators.ranking import RANKING_DECIMALS
from hearthline.sources.tables import create_local_dataframe
from hearthline.stats.regression import (
    generalised_inverse,
    moment_matrices,
    unpack_symmetric_matrices,
)

ELIMINATION_SCHEMA = "round_no int, removed string, predictors int, r_squared double, adj_r_squared double"
COLLINEARITY_SCHEMA = "round_no int, predictor string, r_squared double, inflation double, removed boolean"


@dataclass(frozen=True)
class _Moments:
    variables: Sequence[str]
    n: int
    scatter: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, variables: Sequence[str]) -> _Moments:
        row = moment_matrices(df, variables).first()
        return cls(
            variables,
            row.n,
            unpack_symmetric_matrices(np.array(row.scatter or [0.0]), len(variables)),
        )

    def varies(self, name: str) -> bool:
        index = self.variables.index(name)
        return bool(self.scatter[index, index] > 0)

    def r_squared(self, target: str, predictors: Sequence[str]) -> float:
        """Return the centred R-squared of a fit with an intercept, or 1 for a constant target."""
        if not self.varies(target):
            return 1.0
        y = self.variables.index(target)
        xs = [self.variables.index(name) for name in predictors]
        inverse, _ = generalised_inverse(self.scatter[np.ix_(xs, xs)])
        explained = self.scatter[y, xs] @ inverse @ self.scatter[xs, y]
        return min(float(explained / self.scatter[y, y]), 1.0)


def _argmax(scores: Mapping[str, float]) -> str:
    """Return the name with the highest score, breaking ties in favour of the last one listed."""
    return max(
        reversed(list(scores)), key=lambda name: round(scores[name], RANKING_DECIMALS)
    )


def backward_elimination(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Repeatedly drop the predictor whose removal reduces R-squared least, until one remains.

    Returns one row for the full model and one per removal, with the resulting R-squared. The result
    is empty if the target is constant or the full model has no residual degrees of freedom.
    """
    moments = _Moments.of(df, [*predictors, target])
    if not moments.varies(target) or moments.n < len(predictors) + 2:
        return create_local_dataframe(df.sparkSession, [], ELIMINATION_SCHEMA)

    def remaining_except(name: str | None) -> list[str]:
        return [other for other in remaining if other != name]

    remaining, removed, steps = list(predictors), None, []
    for step in range(len(predictors)):
        if step:
            removed = _argmax(
                {p: moments.r_squared(target, remaining_except(p)) for p in remaining}
            )
        remaining = remaining_except(removed)
        r_squared = moments.r_squared(target, remaining)
        penalty = (moments.n - 1) / (moments.n - len(remaining) - 1)
        steps.append(
            (step, removed, len(remaining), r_squared, 1 - (1 - r_squared) * penalty)
        )
    return create_local_dataframe(df.sparkSession, steps, ELIMINATION_SCHEMA)


def prune_collinear(
    df: DataFrame, predictors: Sequence[str], keep: int = 2
) -> DataFrame:
    """Repeatedly drop the predictor best explained by the others, until ``keep`` remain.

    Returns, for each step, every remaining predictor's R-squared on the others and its variance
    inflation factor (VIF). The VIF is null for a perfectly collinear predictor.
    """
    if keep < 1:
        raise ValueError("at least one predictor must be kept")
    moments = _Moments.of(df, predictors)
    remaining, steps = list(predictors), []
    while moments.n and len(remaining) > keep:
        step = len(predictors) - len(remaining) + 1
        scores = {
            name: moments.r_squared(
                name, [other for other in remaining if other != name]
            )
            for name in remaining
        }
        removed = _argmax(scores)
        for name, score in scores.items():
            vif = None if round(score, RANKING_DECIMALS) == 1 else 1 / (1 - score)
            steps.append((step, name, score, vif, name == removed))
        remaining.remove(removed)
    return create_local_dataframe(df.sparkSession, steps, COLLINEARITY_SCHEMA)
