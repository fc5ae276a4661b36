"""Least squares regression on numeric and categorical features, without one-hot encoding.

Each row has only one level per categorical feature, so its design matrix row is a short list of
terms regardless of cardinality. A single aggregation sums the cross products of terms that occur in
the same row, and the conjugate gradient method solves the resulting sparse normal equations. The
same algorithm is used at any data size.

Indicators for all levels are collinear with the intercept, so the coefficients are not
identifiable. The fitted values and explained variance are still unique, so only these are exposed.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    struct,
    zeroifnull,
)

from hearthline.functions.columns import quoted_col, columns, nan_as_null
from hearthline.scratch import drop_materialized, materialize
from hearthline.sources.tables import create_local_dataframe
from hearthline.stats.moments import WEIGHT_COL, weighted_count, mean_of, row_weight
from hearthline.stats.regression import filter_complete_rows

# Maximum number of cross products (about 100 MB) to collect to the driver for solving.
MAX_CROSS_PRODUCTS = 2_000_000
# Relative residual tolerances: the solver targets the first and fails unless it reaches the second.
AIMED_RESIDUAL, ACCEPTED_RESIDUAL = 1e-14, 1e-10
MAX_ITERATIONS = 20_000


class AdditiveModel:
    """A linear model with an intercept, a slope per numeric feature and an effect per level.

    Accepts raw or pre-aggregated rows, and excludes those with a missing numeric feature or target.
    A missing categorical value contributes no effect. ``df`` is scanned several times, so
    materialize it if it is expensive to compute.
    """

    def __init__(
        self,
        df: DataFrame,
        target: str,
        numeric_cols: Sequence[str],
        categories: Sequence[str],
        max_products: int = MAX_CROSS_PRODUCTS,
        max_iterations: int = MAX_ITERATIONS,
    ):
        self._rows = complete_df = filter_complete_rows(df, [*numeric_cols, target])
        self._max_iterations = max_iterations
        self.n, self._varies, self._centre, *means = complete_df.agg(
            weighted_count(complete_df),
            F.min(quoted_col(target)) < F.max(quoted_col(target)),
            *(
                coalesce(mean_of(complete_df, name), lit(0.0))
                for name in (target, *numeric_cols)
            ),
        ).first()
        # Each slot is a (variable name, level, value) tuple. Mean-centring keeps the problem
        # well conditioned, even when the numeric values are far from zero.
        default_level, one = lit(""), lit(1.0)
        self._slots = [
            (None, default_level, one),
            *(
                (name, default_level, quoted_col(name) - mean)
                for name, mean in zip(numeric_cols, means)
            ),
            *(
                (name, nan_as_null(df.schema[name]).cast("string"), one)
                for name in categories
            ),
            (target, default_level, quoted_col(target) - self._centre),
        ]
        self._first_category = 1 + len(numeric_cols)
        self._fetch_products(max_products)

    def r_squared(self, features: Collection[str]) -> float | None:
        """Return R-squared for the intercept plus ``features``; None if the target doesn't vary."""
        if not self._varies:
            return None
        target_products = self._multiply(self._term_slots == len(self._slots) - 1)
        return float(self._solve(features) @ target_products / target_products[-1])

    def with_fitted_values(self, output_col: str) -> DataFrame:
        """Return the training rows with the full model's predictions in ``output_col``."""
        coefs = self._solve([feature for feature, _, _ in self._slots[:-1]]).tolist()
        fitted_df = self._rows.withColumn("_fitted", lit(self._centre))
        for slot, (_, level, value) in enumerate(self._slots[:-1]):
            level_coefs = [
                (label, coef)
                for (term_slot, label), coef in zip(self._terms, coefs)
                if term_slot == slot
            ]
            if slot < self._first_category:
                fitted_df = fitted_df.withColumn(
                    "_effect", value * dict(level_coefs).get("", 0.0)
                )
            else:
                lookup_df = create_local_dataframe(
                    fitted_df.sparkSession, level_coefs, "_level string, _effect double"
                )
                fitted_df = fitted_df.join(
                    broadcast(lookup_df), level == col("_level"), "left"
                )
            total = col("_fitted") + zeroifnull("_effect")
            fitted_df = fitted_df.select(
                *columns(self._rows.columns), total.alias("_fitted")
            )
        return fitted_df.withColumnRenamed("_fitted", output_col)

    def _fetch_products(self, max_products: int) -> None:
        """Collect the Gram matrix of the terms. A term is a (slot, level); the target is last."""
        terms = [
            struct(lit(slot).alias("slot"), level.alias("level"), value.alias("amount"))
            for slot, (_, level, value) in enumerate(self._slots)
        ]
        products_df = materialize(
            self._rows.select(
                row_weight(self._rows).alias(WEIGHT_COL), array(*terms).alias("terms")
            )
            .withColumn("a", explode("terms"))
            .withColumn("b", explode(F.slice("terms", col("a.slot") + 1, len(terms))))
            .where(col("a.level").isNotNull() & col("b.level").isNotNull())
            .groupBy("a.slot", "a.level", "b.slot", "b.level")
            .agg(F.sum(col(WEIGHT_COL) * col("a.amount") * col("b.amount")))
            .toDF("slot", "level", "other_slot", "other_level", "product")
        )
        if (count := products_df.count()) > max_products:
            raise ValueError(
                f"{count} pairs of levels exceed {max_products}; merge rare levels"
            )
        products_pdf = products_df.toArrow().to_pandas()
        drop_materialized(products_df)
        # Every term is paired with itself, so both groupings assign the same term indices.
        term_groups = products_pdf.groupby(["slot", "level"])
        self._terms = term_groups.size().index
        self._term_slots = self._terms.get_level_values("slot").to_numpy()
        self._first = term_groups.ngroup().to_numpy()
        self._second = (
            products_pdf.groupby(["other_slot", "other_level"]).ngroup().to_numpy()
        )
        self._products = products_pdf["product"].to_numpy()

    def _multiply(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the symmetric Gram matrix, stored as its upper triangle, by ``vector``."""
        lower_products = (
            self._products * vector[self._first] * (self._first != self._second)
        )
        upper_sums = np.bincount(
            self._first, self._products * vector[self._second], len(vector)
        )
        return upper_sums + np.bincount(self._second, lower_products, len(vector))

    def _solve(self, features: Collection[str]) -> np.ndarray:
        """Solve for each term's coefficient. Terms of unselected features get 0."""
        selected_slots = [
            idx
            for idx, slot in enumerate(self._slots[:-1])
            if slot[0] in (None, *features)
        ]
        diagonal = np.bincount(
            self._first, self._products * (self._first == self._second)
        )
        is_active = np.isin(self._term_slots, selected_slots) & (diagonal > 0)
        scale = is_active / np.sqrt(np.where(is_active, diagonal, 1))

        residual = direction = scale * self._multiply(
            self._term_slots == len(self._slots) - 1
        )
        solution = best_solution = np.zeros(len(scale))
        initial_sq_norm = sq_norm = best_sq_norm = residual @ residual
        for _ in range(self._max_iterations):
            matvec = scale * self._multiply(scale * direction)
            if (
                best_sq_norm <= AIMED_RESIDUAL**2 * initial_sq_norm
                or direction @ matvec <= 0
            ):
                break
            step = sq_norm / (direction @ matvec)
            solution = solution + step * direction
            residual = residual - step * matvec
            sq_norm, prev_sq_norm = residual @ residual, sq_norm
            direction = residual + sq_norm / prev_sq_norm * direction
            if sq_norm < best_sq_norm:
                best_solution, best_sq_norm = solution, sq_norm
        if best_sq_norm > ACCEPTED_RESIDUAL**2 * initial_sq_norm:
            raise ArithmeticError(
                f"least squares did not converge in {self._max_iterations} steps"
            )
        return scale * best_solution
