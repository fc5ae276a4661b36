"""Drop sparse and constant columns. Only column names are collected to the driver."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, when

from hearthline.operators.columns import drop_columns
from hearthline.operators.profile import (
    profile_constant_columns,
    profile_missing_values,
)

# A column is sparse if strictly more than this percentage of its values are missing.
MAX_MISSING_PCT = 50


def _is_sparse(max_missing_pct: float) -> Column:
    return col("missing_rows") * 100 > col("total_rows") * max_missing_pct


def get_matching_columns(profile: DataFrame, condition: Column) -> list[str]:
    """Return the names of the profiled columns that match ``condition``."""
    return [
        row.column_name
        for row in profile.where(condition).select("column_name").collect()
    ]


def get_sparse_columns(
    profile: DataFrame, max_missing_pct: float = MAX_MISSING_PCT
) -> list[str]:
    """Return the names of the sparse columns in a missing-value profile."""
    return get_matching_columns(profile, _is_sparse(max_missing_pct))


def get_sparse_pruning_decisions(
    profile: DataFrame, max_missing_pct: float = MAX_MISSING_PCT
) -> DataFrame:
    """Report whether each column in a missing-value profile is ``kept``, and its new position."""
    is_kept = ~_is_sparse(max_missing_pct)
    new_ordinal = count_if(is_kept).over(Window.orderBy("ordinal")).cast("int") - 1
    return profile.select(
        "column_name",
        "missing_pct",
        is_kept.alias("kept"),
        when(is_kept, new_ordinal).alias("new_ordinal"),
    )


def drop_sparse_columns(
    df: DataFrame, max_missing_pct: float = MAX_MISSING_PCT, keep: Collection[str] = ()
) -> DataFrame:
    """Drop the columns that exceed ``max_missing_pct``, except those in ``keep``."""
    sparse_cols = get_sparse_columns(profile_missing_values(df), max_missing_pct)
    return drop_columns(df, [name for name in sparse_cols if name not in keep])


def get_constant_columns(df: DataFrame) -> list[str]:
    """Return the names of the constant columns, treating missing as a distinct value."""
    return get_matching_columns(profile_constant_columns(df), col("is_constant"))


def drop_constant_columns(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Drop the constant columns, except those in ``keep``."""
    return drop_columns(
        df, [name for name in get_constant_columns(df) if name not in keep]
    )
