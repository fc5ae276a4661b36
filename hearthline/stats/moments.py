"""Means and sums of squares over raw rows or weighted, pre-aggregated rows.

:func:`fold` pre-aggregates a fact table to one row per key, keeping the sufficient statistics for
means, variances, correlations and regressions. Pre-aggregating before a join eliminates hot keys
and most of the shuffle, and the statistics in this package give the same results for pre-aggregated
rows as for the original rows. They all exclude rows with a missing group key.

Spark's built-in moment aggregates are numerically stable far from zero but don't support weights.
Rows of equal weight are therefore aggregated first, and the partial results are then pooled around
their overall mean. Weights that sum to n have fewer than sqrt(2n) distinct values, which bounds the
size of the second step.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    explode,
    get,
    lit,
    regr_sxy,
    sequence,
    sqrt,
    try_divide,
    when,
)

from hearthline.functions.columns import quoted_col, columns, finite
from hearthline.operators.rows import drop_missing

# Frequency weight: the number of original rows that a pre-aggregated row represents.
WEIGHT_COL = "_weight"


def _scatter_column_name(col_a: str, col_b: str) -> str:
    """Return the name of the column holding a pre-aggregated row's centred sum of products."""
    return "_scatter:" + ":".join(sorted((col_a, col_b)))


def _min_max_column_names(value: str) -> tuple[str, str]:
    """Return the names of the columns holding a pre-aggregated row's minimum and maximum."""
    return f"_min:{value}", f"_max:{value}"


def _varies(value: Column) -> Column:
    return F.min(value) != F.max(value)


def _mean(value: Column) -> Column:
    return when(_varies(value), avg(value)).otherwise(F.min(value))


def _scatter(x: Column, y: Column) -> Column:
    # Constant columns must give exactly 0, not rounding error, as 0 makes a statistic undefined.
    return when(_varies(x) & _varies(y), regr_sxy(x, y)).otherwise(0.0)


def fold(df: DataFrame, by: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Pre-aggregate to one weighted row per group, with the mean of each of ``value_cols``.

    All values must be finite.
    """
    double_cols = {name: quoted_col(name).cast("double") for name in value_cols}
    return df.groupBy(columns(by)).agg(
        count("*").alias(WEIGHT_COL),
        *(_mean(col).alias(name) for name, col in double_cols.items()),
        *(
            agg_fn(col).alias(alias)
            for name, col in double_cols.items()
            for agg_fn, alias in zip((F.min, F.max), _min_max_column_names(name))
        ),
        *(
            _scatter(double_cols[col_a], double_cols[col_b]).alias(
                _scatter_column_name(col_a, col_b)
            )
            for col_a, col_b in combinations_with_replacement(value_cols, 2)
        ),
    )


def row_weight(df: DataFrame) -> Column:
    """Return the frequency weight of each row, or 1 if ``df`` is not pre-aggregated."""
    return F.col(WEIGHT_COL) if WEIGHT_COL in df.columns else lit(1).cast("bigint")


def weighted_count(df: DataFrame) -> Column:
    """Return an aggregate expression for the number of original rows."""
    return coalesce(F.sum(row_weight(df)), lit(0))


def mean_of(df: DataFrame, value: Column | str) -> Column:
    """Return an aggregate expression for the weighted mean, ignoring nulls."""
    value = quoted_col(value) if isinstance(value, str) else value
    weight = row_weight(df)
    return F.sum(value * weight) / F.sum(when(value.isNotNull(), weight))


def value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Count each finite value per group. Unlike :func:`fold`, this preserves the distribution."""
    if _scatter_column_name(value, value) in df.columns:
        raise ValueError(
            f"{value} has been folded to means, so its distribution is gone"
        )
    finite_df = drop_missing(
        df.withColumn(value, finite(quoted_col(value))), [*by, value]
    )
    return finite_df.groupBy(columns([*by, value])).agg(
        weighted_count(df).alias(WEIGHT_COL)
    )


def pairwise_moments(
    df: DataFrame, value_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the moments of each column pair, over the rows where both values are finite.

    Returns one row per group and pair of column indices ``i <= j`` that has such rows, with ``n``,
    ``mean_x``, ``mean_y`` and the centred sums of squares and products ``sxx``, ``syy``, ``sxy``.
    """
    x, y = F.col("x"), F.col("y")
    group_keys = columns([*by, "i", "j"])
    partial_df = (
        _explode_column_pairs(drop_missing(df, by), value_cols, by)
        .groupBy(*group_keys, WEIGHT_COL)
        .agg(
            F.sum(WEIGHT_COL).alias("n"),
            _mean(x).alias("x"),
            _mean(y).alias("y"),
            *(
                (_scatter(left, right) * F.col(WEIGHT_COL) + F.sum(name)).alias(name)
                for name, left, right in (("sxx", x, x), ("syy", y, y), ("sxy", x, y))
            ),
        )
    )
    dx, dy = x - F.col("mean_x"), y - F.col("mean_y")
    return (
        partial_df.withColumns(
            {
                "mean_x": _pooled_mean(x, group_keys),
                "mean_y": _pooled_mean(y, group_keys),
            }
        )
        .groupBy(*group_keys, "mean_x", "mean_y")
        .agg(
            F.sum("n").alias("n"),
            *(
                F.sum(F.col(name) + F.col("n") * left * right).alias(name)
                for name, left, right in (
                    ("sxx", dx, dx),
                    ("syy", dy, dy),
                    ("sxy", dx, dy),
                )
            ),
        )
    )


def _pooled_mean(value: Column, group_keys: Sequence[Column]) -> Column:
    """Average a group's partial means, weighted by ``n``. Exact if they are all equal."""
    window = Window.partitionBy(*group_keys)
    min_value = F.min(value).over(window)
    max_value = F.max(value).over(window)
    mean = F.sum(value * F.col("n")).over(window) / F.sum("n").over(window)
    return when(min_value == max_value, min_value).otherwise(mean)


def _explode_column_pairs(
    df: DataFrame, value_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Explode each row into its pairs of finite values, which are aggregated in the same stage."""
    preagg_cols = [
        name for name in value_cols if _scatter_column_name(name, name) in df.columns
    ]
    scatter_cols = [
        quoted_col(_scatter_column_name(col_a, col_b))
        for col_a in preagg_cols
        for col_b in preagg_cols
    ]
    preagg_indices = lit(
        [preagg_cols.index(name) if name in preagg_cols else -1 for name in value_cols]
    )
    i, j = F.col("i"), F.col("j")

    def get_within_scatter(idx_a: Column, idx_b: Column) -> Column:
        both_preaggregated = (preagg_indices[idx_a] >= 0) & (preagg_indices[idx_b] >= 0)
        scatter = get(
            "_inner", preagg_indices[idx_a] * len(preagg_cols) + preagg_indices[idx_b]
        )
        return when(both_preaggregated, scatter).otherwise(0.0)

    return (
        df.select(
            *columns(by),
            row_weight(df).alias(WEIGHT_COL),
            array(*map(finite, columns(value_cols))).alias("_values"),
            array(*scatter_cols).cast("array<double>").alias("_inner"),
        )
        .withColumn("i", explode(sequence(lit(0), lit(len(value_cols) - 1))))
        .withColumn("j", explode(sequence(i, lit(len(value_cols) - 1))))
        .select(
            *columns([*by, WEIGHT_COL, "i", "j"]),
            get("_values", i).alias("x"),
            get("_values", j).alias("y"),
            get_within_scatter(i, i).alias("sxx"),
            get_within_scatter(j, j).alias("syy"),
            get_within_scatter(i, j).alias("sxy"),
        )
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    )


def group_moments(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute ``n, mean, sum_of_squares, min, max`` and the sample ``std`` per group."""
    x = finite(quoted_col(value))
    group_keys = columns(by)
    ss_within, min_value, max_value = lit(0.0), x, x
    if _scatter_column_name(value, value) in df.columns:
        ss_within, min_value, max_value = columns(
            [_scatter_column_name(value, value), *_min_max_column_names(value)]
        )
    partial_df = (
        drop_missing(df, by)
        .where(x.isNotNull())
        .withColumn(WEIGHT_COL, row_weight(df))
        .groupBy(*group_keys, WEIGHT_COL)
        .agg(
            F.sum(WEIGHT_COL).alias("n"),
            _mean(x).alias("x"),
            (_scatter(x, x) * F.col(WEIGHT_COL) + F.sum(ss_within)).alias("sxx"),
            F.min(min_value).alias("min"),
            F.max(max_value).alias("max"),
        )
    )
    ss_between = F.col("n") * (F.col("x") - F.col("mean")) ** 2
    pooled_df = (
        partial_df.withColumn("mean", _pooled_mean(F.col("x"), group_keys))
        .groupBy(*group_keys, "mean")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.col("sxx") + ss_between).alias("sum_of_squares"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
        )
    )
    return pooled_df.withColumn(
        "std", sqrt(try_divide("sum_of_squares", F.col("n") - 1))
    )


def moments_to_weighted_rows(
    moments_df: DataFrame, value: str, by: Sequence[str]
) -> DataFrame:
    """Convert per-group ``n, mean, std, min, max`` to pre-aggregated rows for further pooling."""
    scatter = coalesce(F.col("std") ** 2 * (F.col("n") - 1), lit(0.0))
    return moments_df.select(*columns(by), "n", "mean", "min", "max", scatter).toDF(
        *by,
        WEIGHT_COL,
        value,
        *_min_max_column_names(value),
        _scatter_column_name(value, value),
    )
