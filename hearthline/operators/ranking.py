"""Sorting, top-k and ranking operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, try_divide

from hearthline.functions.columns import columns, nan_as_null
from hearthline.functions.scalars import round_half_even

# Compare means at this precision so that floating-point summation order cannot break ties.
RANKING_DECIMALS = 9


def rounded_sort_order(
    name: str, descending: bool = False, decimals: int = RANKING_DECIMALS
) -> Column:
    """Build a sort expression on a rounded double column, with nulls last."""
    value = F.round(name, decimals)
    return value.desc_nulls_last() if descending else value.asc_nulls_last()


def sort_rows(
    df: DataFrame, name: str, descending: bool = False, ties: Sequence[str] = ()
) -> DataFrame:
    """Sort by one column with missing values last, using the ``ties`` columns as tiebreakers."""
    value = nan_as_null(df.schema[name])
    order = value.desc_nulls_last() if descending else value.asc_nulls_last()
    return df.orderBy(order, *columns(ties))


def get_first_row(df: DataFrame, *order: str) -> DataFrame:
    """Return the first row ordered by the given columns, or no rows if ``df`` is empty."""
    return df.orderBy(columns(order)).limit(1)


def top_k(
    df: DataFrame, k: int, *order: Column | str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or per group, with their rank in ``place``.

    Spark limits each partition to ``k`` rows (per group) before the shuffle.
    """
    if not per:
        return with_rank(df.orderBy(*order).limit(k), *order)
    rank = row_number().over(Window.partitionBy(columns(per)).orderBy(*order))
    return df.withColumn("place", rank).where(col("place") <= k)


def with_rank(summary: DataFrame, *order: Column | str) -> DataFrame:
    """Add a 1-based row number to a summary table as ``place``.

    The window runs in a single task, so it only suits small tables with one row per category or
    column. To number a table that grows with the data, use
    :func:`hearthline.operators.ordered.with_running_total`.
    """
    return summary.withColumn("place", row_number().over(Window.orderBy(*order)))


def percent_of_total(count_col: str, decimals: int | None = None) -> Column:
    """Compute each row's percentage of the ``count_col`` total in a summary table.

    Like :func:`with_rank`, this runs in a single task. If ``decimals`` is set, the result is
    rounded half to even.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    if decimals is None:
        return try_divide(col(count_col) * 100, total)
    # Scale before dividing so that exact halves are not lost to floating-point error.
    scaled = try_divide(col(count_col) * 10 ** (decimals + 2), total)
    return round_half_even(scaled, 0) / 10**decimals
