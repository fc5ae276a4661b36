"""Filter, fill, recode, deduplicate and union rows. Null and NaN both count as missing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, inline, lit, struct

from hearthline.functions.columns import all_of, quoted_col, columns, nan_as_null
from hearthline.functions.scalars import recode
from hearthline.operators.columns import resolve_columns


def filter_by_values(df: DataFrame, col_name: str, values: Iterable[Any]) -> DataFrame:
    """Keep rows where ``col_name`` is in ``values``. Missing values never match."""
    return df.where(nan_as_null(df.schema[col_name]).isin(list(values)))


def filter_between(
    df: DataFrame, col_name: str, above: Any = None, below: Any = None
) -> DataFrame:
    """Keep rows where ``col_name`` is not missing and lies within the given exclusive bounds."""
    value = quoted_col(col_name)
    conditions = [nan_as_null(df.schema[col_name]).isNotNull()]
    if above is not None:
        conditions.append(value > above)
    if below is not None:
        conditions.append(value < below)
    return df.where(all_of(conditions))


def drop_missing(df: DataFrame, subset: Iterable[str | int] | None = None) -> DataFrame:
    """Drop rows with a missing value in any ``subset`` column, given by name or position."""
    names = df.columns if subset is None else resolve_columns(df, subset)
    return df.where(all_of(nan_as_null(df.schema[name]).isNotNull() for name in names))


def fill_missing(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill missing values using a per-column default."""
    filled_cols = {
        name: coalesce(nan_as_null(df.schema[name]), lit(default))
        for name, default in defaults.items()
    }
    return df.withColumns(filled_cols)


def recode_values(
    df: DataFrame, mappings: Mapping[str, Mapping[Any, Any]]
) -> DataFrame:
    """Apply one value mapping per column. Unmapped values are kept; absent columns are ignored."""
    existing_cols = [name for name in mappings if name in df.columns]
    return df.withColumns(
        {name: recode(quoted_col(name), mappings[name]) for name in existing_cols}
    )


def deduplicate_with_counts(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Deduplicate rows and add an occurrence count. Duplicates are combined before the shuffle."""
    return df.groupBy(columns(df.columns)).agg(count("*").alias(count_col))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by the ``order_by`` columns, with nulls sorting first.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_row = F.max(struct(*columns([*order_by, *other_cols]))).alias("_latest")
    latest_df = (
        df.groupBy(columns(keys)).agg(latest_row).select(*columns(keys), "_latest.*")
    )
    return latest_df.select(columns(df.columns))


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending a column that identifies each row's source."""
    labelled_dfs = [
        df.select(lit(label).alias(source_col), "*") for label, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def evaluate_once(df: DataFrame, *names: str) -> DataFrame:
    """Prevent downstream filters and lambdas from recomputing the given expensive columns.

    Catalyst inlines a derived column's expression wherever it is referenced. It cannot inline
    generator output, so the columns are passed through a generator that emits exactly one row.
    """
    if not names:
        return df
    other_cols = [name for name in df.columns if name not in names]
    generator = inline(array(struct(*columns(names))))
    return df.select(*columns(other_cols), generator).select(columns(df.columns))
