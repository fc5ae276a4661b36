"""Skew-tolerant joins that disambiguate overlapping column names with suffixes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

from hearthline.functions.columns import quoted_col, columns
from hearthline.operators.columns import rename_columns
from hearthline.operators.pruning import drop_sparse_columns
from hearthline.operators.skew import SkewedSide, skew_join

# Left and right suffixes for column names that appear on both sides of a join.
SUFFIXES = ("_x", "_y")


def merge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
    match_nulls: bool = True,
    skewed: SkewedSide = "either",
) -> DataFrame:
    """Join two tables, with the left columns first. Duplicate keys give one row per matching pair.

    Args:
        on: Join key names, or a mapping from left to right key names. A key with the same name on
            both sides gives one column; otherwise both columns are kept.
        how: ``inner``, ``left`` or ``full``.
        match_nulls: Whether to use null-safe equality, so null keys fan out like any other key.
        skewed: The side that may have hot keys: ``left``, ``either`` or ``neither``.
    """
    key_mapping = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    shared_keys = [
        left_key for left_key, right_key in key_mapping.items() if left_key == right_key
    ]
    aliased_keys = {
        f"_key_{i}": pair
        for i, pair in enumerate(key_mapping.items())
        if pair[0] != pair[1]
    }
    overlapping_cols = [
        name
        for name in left.columns
        if name in right.columns and name not in shared_keys
    ]

    def prepare_side(df: DataFrame, side: int) -> DataFrame:
        keyed = df.withColumns(
            {alias: quoted_col(pair[side]) for alias, pair in aliased_keys.items()}
        )
        return rename_columns(
            keyed, {name: name + SUFFIXES[side] for name in overlapping_cols}
        )

    join_keys = [*shared_keys, *aliased_keys]
    joined = skew_join(
        prepare_side(left, 0),
        prepare_side(right, 1),
        join_keys,
        how,
        match_nulls,
        skewed,
    )
    return joined.drop(*aliased_keys)


def drop_sparse_columns_and_join(
    left: DataFrame, right: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Drop the sparse non-key columns from both tables, then left join them."""
    return merge(
        drop_sparse_columns(left, keep=list(on)),
        drop_sparse_columns(right, keep=list(on.values())),
        on,
        "left",
    )


def join_aggregates(
    df: DataFrame, facts: DataFrame, on: Mapping[str, str], *aggregates: Column
) -> DataFrame:
    """Left join per-key aggregates of ``facts`` to ``df``. Unmatched rows get nulls.

    ``on`` maps keys in ``df`` to keys in ``facts``. The facts are pre-aggregated to one row per
    key, so their hot keys do not skew the join.
    """
    group_keys = [quoted_col(fact_key).alias(key) for key, fact_key in on.items()]
    aggregated = facts.groupBy(group_keys).agg(*aggregates)
    agg_cols = aggregated.columns[len(on) :]
    return df.join(aggregated, list(on), "left").select(
        columns([*df.columns, *agg_cols])
    )


def join_on_row_key(dfs: Sequence[DataFrame], row_key: Sequence[str]) -> DataFrame:
    """Full outer join the tables on a unique row key, padding unmatched rows with nulls."""
    return reduce(
        lambda left, right: merge(left, right, row_key, "full", skewed="neither"), dfs
    )
