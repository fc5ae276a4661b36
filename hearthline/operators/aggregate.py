"""Grouped aggregations and pivots. Rows with a missing grouping key are excluded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_distinct,
    stddev_samp,
    when,
)

from hearthline.functions.columns import (
    all_of,
    quoted_col,
    columns,
    nan_as_null,
    deduplicate_names,
)
from hearthline.functions.scalars import ColumnFunction
from hearthline.operators.columns import MAX_NEW_COLUMNS
from hearthline.operators.rows import drop_missing
from hearthline.scratch import materialize

# ``len`` counts all rows, including those with missing values; the others skip missing values.
AGGREGATES: dict[str, ColumnFunction] = {
    "len": lambda _: count("*"),
    "count": count,
    "nunique": count_distinct,
    "sum": F.sum,
    "mean": avg,
    "std": stddev_samp,
    "min": F.min,
    "max": F.max,
}

# A key of ``AGGREGATES``, or a ``(name, function)`` pair defining a custom aggregate.
Aggregate = str | tuple[str, ColumnFunction]


def _resolve_aggregate(chosen: Aggregate) -> tuple[str, ColumnFunction]:
    if not isinstance(chosen, str):
        return chosen
    if chosen not in AGGREGATES:
        raise ValueError(
            f"unknown aggregate {chosen!r}; choose from {list(AGGREGATES)}"
        )
    return chosen, AGGREGATES[chosen]


def group_by_non_null(df: DataFrame, *by: str) -> GroupedData:
    """Group by the given columns, excluding rows with a missing value in any of them."""
    return drop_missing(df, by).groupBy(columns(by))


def aggregate(
    df: DataFrame,
    by: Sequence[str],
    value_cols: Sequence[str],
    aggregates: Sequence[Aggregate],
) -> DataFrame:
    """Apply each aggregate to each value column per group, as ``<aggregate>_<value>`` columns.

    Groups whose aggregates are all null are dropped. A custom aggregate is an expression over
    Spark's built-in ones, such as ``("range", lambda v: F.max(v) - F.min(v))``, so it still
    benefits from partial aggregation before the shuffle.
    """
    agg_exprs = {
        f"{name}_{value_col}": agg_func(nan_as_null(df.schema[value_col]))
        for name, agg_func in map(_resolve_aggregate, aggregates)
        for value_col in value_cols
    }
    aggregated = group_by_non_null(df, *by).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return aggregated.where(~all_of(agg_col.isNull() for agg_col in columns(agg_exprs)))


def pivot_wider(
    long_df: DataFrame,
    index: Sequence[str],
    pivot_cols: Sequence[str],
    value_col: str,
    levels: Mapping[str, Sequence[Any]] | None = None,
) -> DataFrame:
    """Pivot a long table, with one row per cell, into one column per level of ``pivot_cols``.

    Rows are sorted by the index, and missing cells are null. ``levels`` maps each output column to
    its values of ``pivot_cols``. If omitted, the levels with a non-missing value are collected and
    sorted, which costs an extra scan of ``long_df``.
    """
    if levels is None:
        levels = _find_levels(
            drop_missing(long_df, [*pivot_cols, value_col]), pivot_cols, taken=index
        )
    if not levels:
        return long_df.select(columns(index)).distinct()

    def matches_level(values: Sequence[Any]) -> Column:
        return all_of(
            quoted_col(name) == level for name, level in zip(pivot_cols, values)
        )

    # Pivot on position so levels that differ only in case or contain punctuation stay distinct.
    position = coalesce(
        *(when(matches_level(v), i) for i, v in enumerate(levels.values()))
    )
    keys = [f"_index_{i}" for i in range(len(index))]
    wide_df = (
        long_df.select(*columns(index), position, quoted_col(value_col))
        .toDF(*keys, "position", "cell")
        .groupBy(keys)
        .pivot("position", list(range(len(levels))))
        .agg(F.max("cell"))
    )
    return (wide_df.orderBy(keys) if keys else wide_df).toDF(*index, *levels)


def _find_levels(
    df: DataFrame, pivot_cols: Sequence[str], taken: Sequence[str]
) -> dict[str, Sequence[Any]]:
    levels = sorted(
        df.select(columns(pivot_cols)).distinct().limit(MAX_NEW_COLUMNS + 1).collect()
    )
    if len(levels) > MAX_NEW_COLUMNS:
        raise ValueError(
            f"{list(pivot_cols)} has too many levels for columns; keep the table long"
        )
    names = deduplicate_names(
        ("_".join(map(str, level)) or "_" for level in levels), taken
    )
    return dict(zip(names, levels))


def pivot_table(
    df: DataFrame,
    index: Sequence[str],
    pivot_cols: Sequence[str],
    value_col: str,
    agg_func: Aggregate = "mean",
    levels: Mapping[str, Sequence[Any]] | None = None,
) -> DataFrame:
    """Compute one aggregate and pivot it with :func:`pivot_wider`, scanning the input only once."""
    aggregated = aggregate(df, [*index, *pivot_cols], [value_col], [agg_func])
    if levels is None:
        aggregated = materialize(aggregated)
    return pivot_wider(aggregated, index, pivot_cols, aggregated.columns[-1], levels)
