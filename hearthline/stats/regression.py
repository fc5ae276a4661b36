"""Ordinary least squares, overall or in each group.

One aggregate reduces the rows to a matrix of moments with a row and a column per variable. Only
that matrix is solved, on the executors, and all inference is column arithmetic on the solution.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    log,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from hearthline.functions.columns import all_of, quoted_col, columns, finite
from hearthline.functions.distributions import (
    f_test_p_value,
    t_critical,
    t_test_p_value,
)
from hearthline.scratch import materialize
from hearthline.stats.moments import pairwise_moments

INTERCEPT = "const"
# A share of variance below this is rounding noise: predictors are collinear, or a fit is perfect.
NUMERICAL_TOLERANCE = 1e-12

SOLUTION_SCHEMA = (
    "coefficients array<double>, variance_factors array<double>, "
    "rss double, tss double, condition_number double"
)


def filter_complete_rows(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """The rows in which every variable is finite."""
    return df.where(all_of(finite(value).isNotNull() for value in columns(variables)))


def moment_matrices(
    df: DataFrame, variables: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Per group of complete rows: ``n``, the ``means``, and the upper triangle of ``scatter``."""
    cells = array_sort(collect_list(struct("i", "j", "mean_y", "sxy")))
    return (
        pairwise_moments(filter_complete_rows(df, variables), variables, by)
        .groupBy(columns(by))
        .agg(
            coalesce(F.max("n"), lit(0)).alias("n"),
            F.slice(cells["mean_y"], 1, len(variables)).alias("means"),
            cells["sxy"].alias("scatter"),
        )
    )


def unpack_symmetric_matrices(triangles: np.ndarray, size: int) -> np.ndarray:
    """Full matrices from upper triangles that are listed row by row along the last axis."""
    matrices = np.empty((*triangles.shape[:-1], size, size))
    rows, cols = np.triu_indices(size)
    matrices[..., rows, cols] = matrices[..., cols, rows] = triangles
    return matrices


def generalised_inverse(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Invert scatter matrices, singular ones too, and say which had full rank.

    They are scaled to a unit diagonal first, so that units of measure cannot decide the rank.
    """
    spread = np.sqrt(np.diagonal(scatter, axis1=-2, axis2=-1))
    spread = np.where(spread > 0, spread, 1.0)
    scale = _outer_product(spread)
    full_rank = (
        np.linalg.matrix_rank(scatter / scale, rtol=NUMERICAL_TOLERANCE)
        == scatter.shape[-1]
    )
    return (
        np.linalg.pinv(scatter / scale, rtol=NUMERICAL_TOLERANCE, hermitian=True)
        / scale,
        full_rank,
    )


def _outer_product(vectors: np.ndarray) -> np.ndarray:
    return vectors[..., :, None] * vectors[..., None, :]


def _solve(
    n: np.ndarray, means: np.ndarray, scatter: np.ndarray, intercept: bool
) -> pa.Array:
    """Solve a batch of moment matrices whose last variable is the target; null where singular."""
    uncentred = scatter + n[:, None, None] * _outer_product(means)
    moments = scatter if intercept else uncentred
    inverse, unique = generalised_inverse(moments[:, :-1, :-1])
    coefficients = np.einsum("gij,gj->gi", inverse, moments[:, :-1, -1])
    factors = np.diagonal(inverse, axis1=1, axis2=2)
    tss = moments[:, -1, -1]
    rss = tss - np.einsum("gi,gi->g", coefficients, moments[:, :-1, -1])
    design = uncentred[:, :-1, :-1]
    if intercept:
        centre = means[:, :-1]
        constant = means[:, -1] - np.einsum("gi,gi->g", coefficients, centre)
        constant_factor = 1 / n + np.einsum("gi,gij,gj->g", centre, inverse, centre)
        coefficients = np.column_stack([coefficients, constant])
        factors = np.column_stack([factors, constant_factor])
        design = n[:, None, None] * _outer_product(
            np.column_stack([centre, np.ones(len(n))])
        )
        design[:, :-1, :-1] += scatter[:, :-1, :-1]
    solutions = {
        "coefficients": list(coefficients),
        "variance_factors": list(factors),
        "rss": np.where(rss > NUMERICAL_TOLERANCE * tss, rss, 0.0),
        "tss": tss,
        "condition_number": np.sqrt(np.linalg.cond(design)),
    }
    return pa.StructArray.from_arrays(
        solutions.values(), list(solutions), mask=pa.array(~unique)
    )


@dataclass(frozen=True)
class LeastSquaresFit:
    """A lazily computed fit, with a row in ``solutions`` for each group."""

    solutions: DataFrame
    target: str
    predictors: Sequence[str]
    intercept: bool
    by: Sequence[str]

    @property
    def terms(self) -> list[str]:
        """The predictors, then the intercept if there is one."""
        return (
            [*self.predictors, INTERCEPT] if self.intercept else list(self.predictors)
        )

    def materialized(self) -> LeastSquaresFit:
        """The same fit, computed once for several reports."""
        return replace(self, solutions=materialize(self.solutions))

    def estimates(self) -> DataFrame:
        """``n``, a column per term and ``r_squared``; null where the fit isn't unique."""
        coefficients = (
            col("coefficients")[at].alias(term) for at, term in enumerate(self.terms)
        )
        return self.solutions.select(
            *columns(self.by), "n", *coefficients, _r_squared()
        )

    def coefficients(self, confidence: float = 0.95) -> DataFrame:
        """A row per term with its estimate, classical standard error, t-test and interval."""
        degrees = self._residual_degrees()
        terms = self._testable().select(
            "*", posexplode(lit(self.terms)).alias("position", "term")
        )
        coefficient = col("coefficients")[col("position")]
        error = sqrt(
            self._residual_variance() * col("variance_factors")[col("position")]
        )
        t_value = try_divide(coefficient, error)
        return terms.withColumn(
            "margin", t_critical(confidence, degrees) * error
        ).select(
            *columns(self.by),
            "term",
            "n",
            coefficient.alias("coefficient"),
            error.alias("std_error"),
            t_value.alias("t_value"),
            t_test_p_value(t_value, degrees).alias("p_value"),
            (coefficient - col("margin")).alias("ci_low"),
            (coefficient + col("margin")).alias("ci_high"),
            _r_squared(),
        )

    def summary(self) -> DataFrame:
        """Explained variance, the F-test of all slopes, likelihood criteria and conditioning."""
        n = col("n")
        rss = col("rss")
        tss = col("tss")
        slopes = len(self.predictors)
        parameters = len(self.terms)
        total_variance = try_divide(tss, n - int(self.intercept))
        f_value = try_divide((tss - rss) / slopes, self._residual_variance())
        log_likelihood = -n / 2 * (log(try_divide(2 * math.pi * rss, n)) + 1)
        return self._testable().select(
            *columns(self.by),
            "n",
            _r_squared(),
            (1 - try_divide(self._residual_variance(), total_variance)).alias(
                "adj_r_squared"
            ),
            f_value.alias("f_value"),
            f_test_p_value(f_value, slopes, self._residual_degrees()).alias(
                "f_p_value"
            ),
            log_likelihood.alias("log_likelihood"),
            (2 * parameters - 2 * log_likelihood).alias("aic"),
            (parameters * log(n) - 2 * log_likelihood).alias("bic"),
            "condition_number",
        )

    def residual(self) -> Column:
        """The target less its fitted value; null if the fit isn't unique. Runs the fit."""
        if self.by:
            raise ValueError("a fit per group has no single residual expression")
        solution = self.solutions.first()
        if solution.coefficients is None:
            return lit(None).cast("double")
        if solution.rss == 0:
            return lit(0.0)
        values = [*columns(self.predictors), lit(1.0)]
        return quoted_col(self.target) - sum(
            c * v for c, v in zip(solution.coefficients, values)
        )

    def _residual_degrees(self) -> Column:
        return col("n") - len(self.terms)

    def _residual_variance(self) -> Column:
        return try_divide("rss", self._residual_degrees())

    def _testable(self) -> DataFrame:
        """The solutions, blanked where no degree of freedom is left to test them with."""
        solved = self.solutions.columns[len(self.by) + 1 :]
        judged = self._residual_degrees() > 0
        return self.solutions.withColumns(
            {name: when(judged, col(name)) for name in solved}
        )


def _r_squared() -> Column:
    return (1 - try_divide("rss", "tss")).alias("r_squared")


def fit_least_squares(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    intercept: bool = True,
    by: Sequence[str] = (),
) -> LeastSquaresFit:
    """Regress ``target`` on ``predictors`` over the complete rows, plain or folded.

    Without an intercept, R-squared is uncentred. Collinear predictors give nulls, not an error.
    """
    variables = [*predictors, target]

    @arrow_udf(SOLUTION_SCHEMA)
    def solve(n: pa.Array, means: pa.Array, scatter: pa.Array) -> pa.Array:
        # Only an ungrouped fit can be empty, and then it is the only one.
        if not n[0].as_py():
            return pa.nulls(1)
        means, triangles = (
            a.flatten().to_numpy().reshape(len(n), -1) for a in (means, scatter)
        )
        return _solve(
            n.to_numpy() * 1.0,
            means,
            unpack_symmetric_matrices(triangles, len(variables)),
            intercept,
        )

    solutions = (
        moment_matrices(df, variables, by)
        .withColumn("solution", solve("n", "means", "scatter"))
        .select(*columns(by), "n", "solution.*")
    )
    return LeastSquaresFit(solutions, target, list(predictors), intercept, list(by))
