"""Pearson correlations, computed over pairwise complete observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    floor,
    greatest,
    least,
    lit,
    signum,
    sqrt,
    try_divide,
    when,
)

from hearthline.stats.moments import pairwise_moments

# Correlations above this threshold are considered strong.
STRONG_CORRELATION_THRESHOLD = 0.6


def _pairwise_correlations(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    r = try_divide("sxy", sqrt(F.col("sxx") * F.col("syy")))
    clipped = when(F.abs(r) > 1, signum(r)).otherwise(r)
    return pairwise_moments(df, value_cols).select("i", "j", "n", clipped.alias("r"))


def _pair_name_columns(
    value_cols: Sequence[str], idx_a: Column, idx_b: Column
) -> list[Column]:
    names = lit(list(value_cols))
    return [names[idx_a].alias("col_a"), names[idx_b].alias("col_b")]


def correlation(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Return one row with the correlation ``r`` of two columns, which is null if undefined."""
    pairs_df = _pairwise_correlations(df, [col_a, col_b])
    return pairs_df.where(F.col("i") != F.col("j")).agg(F.max("r").alias("r"))


def correlation_matrix(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return ``col_a, col_b, n, r`` per ordered pair; ``r`` is null if either side is constant."""
    num_cols = len(value_cols)
    row = floor(F.col("id") / num_cols).cast("int")
    col = (F.col("id") % num_cols).cast("int")
    cells_df = df.sparkSession.range(num_cols * num_cols, numPartitions=1).select(
        *_pair_name_columns(value_cols, row, col),
        least(row, col).alias("i"),
        greatest(row, col).alias("j"),
    )
    # Safe to broadcast: one row per column pair, regardless of the input row count.
    pairs_df = broadcast(_pairwise_correlations(df, value_cols))
    return (
        cells_df.join(pairs_df, ["i", "j"], "left")
        .select("col_a", "col_b", "n", "r")
        .fillna({"n": 0})
    )


def strong_correlations(
    df: DataFrame,
    value_cols: Sequence[str],
    threshold: float = STRONG_CORRELATION_THRESHOLD,
) -> DataFrame:
    """Return unique pairs whose signed ``r`` exceeds the threshold, with the later column first."""
    pairs_df = _pairwise_correlations(df, value_cols)
    return pairs_df.where((F.col("i") != F.col("j")) & (F.col("r") > threshold)).select(
        *_pair_name_columns(value_cols, F.col("j"), F.col("i")), "r"
    )
