"""Test residuals for non-normality and serial correlation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    cbrt,
    coalesce,
    col,
    exp,
    lag,
    lit,
    log1p,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from hearthline.functions.columns import columns
from hearthline.operators.sizing import estimate_task_count
from hearthline.stats.moments import row_weight

# The skewness test is undefined for fewer residuals.
MIN_RESIDUALS = 8

SLICE_SUMMARY_SCHEMA = (
    "slice int, first double, last double, jumps double, power_sums array<double>"
)


def residual_diagnostics(
    df: DataFrame, residual: Column, order_by: Sequence[str]
) -> DataFrame:
    """Return one row with ``n, skew, kurtosis``, two normality tests and ``durbin_watson``.

    The tests are Jarque-Bera and omnibus, each with its p-value. All columns except ``n`` are null
    if the residuals are null, constant or too few. A pre-aggregated row must represent rows with
    equal residuals.

    Durbin-Watson needs a global ordering by ``order_by``. The rows are range-partitioned and
    sorted, and each partition is reduced to one summary row. Only those summaries pass through a
    global window, which adds the squared differences across partition boundaries.
    """
    keys = columns(order_by)
    num_tasks = estimate_task_count(df)
    residuals_df = df.select(
        *keys, residual.alias("_residual"), row_weight(df).alias("_copies")
    )
    partitioned_df = (
        residuals_df.repartitionByRange(num_tasks, *keys)
        if num_tasks
        else residuals_df.repartitionByRange(*keys)
    )
    summaries_df = (
        partitioned_df.sortWithinPartitions(keys)
        .select(spark_partition_id(), coalesce("_residual", lit(0.0)), "_copies")
        .toDF("slice", "residual", "copies")
        .mapInArrow(_summarise_slice, SLICE_SUMMARY_SCHEMA)
    )
    boundary_diff = col("first") - lag("last").over(Window.orderBy("slice"))
    n, *sums = (F.sum(col("power_sums")[power]) for power in range(5))
    mean, raw2, raw3, raw4 = (total / n for total in sums)
    m2 = raw2 - mean**2
    m3 = raw3 - 3 * mean * raw2 + 2 * mean**3
    m4 = raw4 - 4 * mean * raw3 + 6 * mean**2 * raw2 - 3 * mean**4
    is_defined = (n >= MIN_RESIDUALS) & (m2 > 0)
    stats_df = summaries_df.withColumn(
        "edge", coalesce(boundary_diff**2, lit(0.0))
    ).agg(
        coalesce(n, lit(0.0)).alias("n"),
        when(is_defined, m3 / m2**1.5).alias("skew"),
        when(is_defined, m4 / m2**2).alias("kurtosis"),
        when(is_defined, F.sum(col("jumps") + col("edge")) / sums[1]).alias(
            "durbin_watson"
        ),
    )
    skew, kurtosis = col("skew"), col("kurtosis")
    size = when(skew.isNotNull(), col("n"))
    statistics = {
        "jarque_bera": size / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4),
        "omnibus": _skewness_z_score(skew, size) ** 2
        + _kurtosis_z_score(kurtosis, size) ** 2,
    }
    # Both statistics are chi-squared with two degrees of freedom, so the p-value is exp(-x / 2).
    tests = (
        (x.alias(name), exp(-x / 2).alias(f"{name}_p"))
        for name, x in statistics.items()
    )
    return stats_df.select(
        col("n").cast("bigint"), skew, kurtosis, *chain(*tests), "durbin_watson"
    )


def _summarise_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary = None
    for batch in filter(len, batches):
        partition_ids, residuals, weights = (
            values.to_numpy() for values in batch.columns
        )
        if summary is None:
            first = residuals[0]
            summary = dict(
                slice=partition_ids[0],
                first=first,
                last=first,
                jumps=0.0,
                power_sums=0.0,
            )
        summary["jumps"] += np.square(np.diff(residuals, prepend=summary["last"])).sum()
        summary["power_sums"] += weights @ np.vander(residuals, 5, increasing=True)
        summary["last"] = residuals[-1]
    if summary is not None:
        yield pa.RecordBatch.from_pylist([summary])


def _skewness_z_score(skew: Column, n: Column) -> Column:
    """Convert sample skewness to a z-score (D'Agostino, 1970)."""
    standardised = skew * sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    # Excess kurtosis of the sample skewness, expanded to avoid losing precision for very large n.
    excess = 36 * (n - 7) * (n**2 + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w_squared_minus_one = 2 * excess / (sqrt(4 + 2 * excess) + 2)
    transformed = asinh(standardised * sqrt(w_squared_minus_one / 2))
    return transformed / sqrt(log1p(w_squared_minus_one) / 2)


def _kurtosis_z_score(kurtosis: Column, n: Column) -> Column:
    """Convert sample kurtosis to a z-score (Anscombe and Glynn, 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardised = (kurtosis - 3 * (n - 1) / (n + 1)) / sqrt(variance)
    kurtosis_skew = 6 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9))
    kurtosis_skew *= sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    dof = 6 + 8 / kurtosis_skew * (2 / kurtosis_skew + sqrt(1 + 4 / kurtosis_skew**2))
    ratio = try_divide(1 - 2 / dof, 1 + standardised * sqrt(2 / (dof - 4)))
    return (1 - 2 / (9 * dof) - cbrt(ratio)) / sqrt(2 / (9 * dof))
