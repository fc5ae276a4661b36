"""Per-group distribution statistics: quartiles and kernel density estimates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from hearthline.functions.columns import quoted_col, columns, finite
from hearthline.operators.aggregate import group_by_non_null
from hearthline.operators.ordered import with_running_total
from hearthline.operators.skew import lookup_join
from hearthline.scratch import materialize
from hearthline.stats.moments import WEIGHT_COL, group_moments, value_counts

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The size of the density grid, and how many bandwidths it extends beyond the min and max.
GRID_POINTS = 200
GRID_MARGIN = 3
# At 39 bandwidths the Gaussian kernel underflows to 0, so skipping farther points is lossless.
EXACT_KERNEL_CUTOFF = 39
# Replacing a bin's values with their mean gives the kernel at z bandwidths a relative error of at
# most (z^2 - 1) / (8 * 32^2). This is under 1% up to z = 9, where the kernel has decayed to 1e-18.
BINS_PER_BANDWIDTH = 32
BINNED_KERNEL_CUTOFF = 9


class Distribution:
    """Per-group value counts, materialized once and reused for each statistic.

    Rows with a missing group key or value are excluded. No group is collected into a single task.
    """

    def __init__(self, df: DataFrame, value_col: str, by: Sequence[str] = ()):
        counts_df = value_counts(df, value_col, by)
        # The constant field provides a join key when there are no grouping columns.
        group_key = struct(lit(0).alias("_all"), *columns(by)).alias("group")
        self._by = [col("group")[name].alias(name) for name in by]
        self._counts = materialize(
            counts_df.select(
                group_key, quoted_col(value_col).alias("value"), WEIGHT_COL
            )
        )
        self._groups = materialize(group_moments(self._counts, "value", ["group"]))

    def describe(self) -> DataFrame:
        """Return ``n, mean, std, min, q1, median, q3, max``, with exact, interpolated quartiles."""
        cumulative_df = with_running_total(
            self._counts, "through", col(WEIGHT_COL), ["value"], ["group"]
        )

        def value_at_rank(rank: Column) -> Column:
            return F.min(when(col("through") > rank, col("value")))

        def quantile(q: float) -> Column:
            rank = q * (col("n") - 1)
            low = value_at_rank(floor(rank))
            high = value_at_rank(ceil(rank))
            return low + (high - low) * (rank - floor(rank))

        return (
            lookup_join(cumulative_df, self._groups, ["group"])
            .groupBy(self._groups.columns)
            .agg(*(quantile(q).alias(name) for name, q in QUARTILES.items()))
            .select(*self._by, "n", "mean", "std", "min", *QUARTILES, "max")
        )

    def density(self, binned: bool = False, num_points: int = GRID_POINTS) -> DataFrame:
        """Return a Gaussian kernel density estimate using Scott's rule, as ``point, x, density``.

        Groups whose values are all equal produce no rows. ``binned`` first aggregates values into
        bins much narrower than the bandwidth, which keeps the error under 1% and makes the cost
        independent of the number of distinct values.
        """
        bandwidth = col("std") * F.pow("n", -0.2)
        start = col("min") - GRID_MARGIN * bandwidth
        end = col("max") + GRID_MARGIN * bandwidth
        grids_df = self._groups.where(col("min") < col("max")).select(
            "group",
            "n",
            bandwidth.alias("bandwidth"),
            start.alias("start"),
            ((end - start) / (num_points - 1)).alias("step"),
        )
        values_df = lookup_join(self._counts, grids_df, ["group"])
        if binned:
            values_df = _bin_values(values_df, grids_df.columns)
        sums_df = _kernel_sums(
            values_df,
            num_points,
            BINNED_KERNEL_CUTOFF if binned else EXACT_KERNEL_CUTOFF,
        )
        normalizer = col("n") * col("bandwidth") * math.sqrt(2 * math.pi)
        return (
            grids_df.withColumn("point", explode(sequence(lit(0), lit(num_points - 1))))
            .join(sums_df, ["group", "point"], "left")
            .select(
                *self._by,
                "point",
                _grid_position().alias("x"),
                coalesce(col("kernel_sum") / normalizer, lit(0.0)).alias("density"),
            )
        )


def _grid_position() -> Column:
    return col("start") + col("point") * col("step")


def _bin_values(values_df: DataFrame, grid_cols: Sequence[str]) -> DataFrame:
    offset = col("value") - col("start")
    bin_number = floor(offset / col("bandwidth") * BINS_PER_BANDWIDTH)
    return values_df.groupBy(*grid_cols, bin_number).agg(
        (col("start") + F.sum(offset * col(WEIGHT_COL)) / F.sum(WEIGHT_COL)).alias(
            "value"
        ),
        F.sum(WEIGHT_COL).alias(WEIGHT_COL),
    )


def _kernel_sums(values_df: DataFrame, num_points: int, cutoff: float) -> DataFrame:
    """Sum the weighted kernels at each grid point, truncating them at ``cutoff`` bandwidths."""
    centre = (col("value") - col("start")) / col("step")
    radius = cutoff * col("bandwidth") / col("step")
    first_point = greatest(floor(centre - radius), lit(0)).cast("int")
    last_point = least(ceil(centre + radius), lit(num_points - 1)).cast("int")
    z = (_grid_position() - col("value")) / col("bandwidth")
    return (
        values_df.withColumn("point", explode(sequence(first_point, last_point)))
        .groupBy("group", "point")
        .agg(F.sum(col(WEIGHT_COL) * exp(-z * z / 2)).alias("kernel_sum"))
    )


def approximate_quartiles(
    df: DataFrame, value_col: str, by: Sequence[str] = (), rank_error: float = 0.002
) -> DataFrame:
    """Compute ``n, min, q1, median, q3, max`` per group in one pass, using mergeable sketches."""
    finite_value = finite(quoted_col(value_col))
    estimates = percentile_approx(
        finite_value, list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    return group_by_non_null(df, *by).agg(
        count(finite_value).alias("n"),
        F.min(finite_value).alias("min"),
        *(estimates[idx].alias(name) for idx, name in enumerate(QUARTILES)),
        F.max(finite_value).alias("max"),
    )
