"""Two-sample t-test with pooled variance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, try_divide, when

from hearthline.functions.columns import quoted_col, columns
from hearthline.functions.distributions import t_test_p_value
from hearthline.operators.rows import filter_by_values
from hearthline.stats.moments import group_moments


def two_sample_t_test(
    df: DataFrame,
    value_col: str,
    sample_col: str,
    samples: Mapping[str, Any],
    by: Sequence[str] = (),
) -> DataFrame:
    """Test whether two samples have the same mean, overall or per group.

    Args:
        sample_col: The column that identifies which sample a row belongs to.
        samples: Maps the name of each of the two samples to its value in ``sample_col``.

    Returns:
        ``<name>_n`` and ``<name>_mean`` for both samples, then ``mean_gap`` (first minus second),
        ``t_value``, ``degrees_of_freedom`` and the two-sided ``p_value``. Statistics that are
        undefined because of too few rows or zero variance are null.
    """
    first, second = samples
    moments_df = group_moments(
        filter_by_values(df, sample_col, samples.values()), value_col, [*by, sample_col]
    )

    def get_stat(name: str, stat_col: str) -> Column:
        return F.max(when(quoted_col(sample_col) == samples[name], col(stat_col)))

    mean_diff = get_stat(first, "mean") - get_stat(second, "mean")
    dof = get_stat(first, "n") + get_stat(second, "n") - 2
    pooled_variance = try_divide(F.sum("sum_of_squares"), dof)
    std_error = sqrt(
        pooled_variance * (1 / get_stat(first, "n") + 1 / get_stat(second, "n"))
    )
    tests_df = moments_df.groupBy(columns(by)).agg(
        *(coalesce(get_stat(name, "n"), lit(0)).alias(f"{name}_n") for name in samples),
        *(get_stat(name, "mean").alias(f"{name}_mean") for name in samples),
        mean_diff.alias("mean_gap"),
        try_divide(mean_diff, std_error).alias("t_value"),
        dof.alias("degrees_of_freedom"),
    )
    return tests_df.withColumn(
        "p_value", t_test_p_value(col("t_value"), col("degrees_of_freedom"))
    )
