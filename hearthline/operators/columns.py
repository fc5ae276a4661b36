"""Select, drop, rename and split columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, get, split
from pyspark.sql.types import AtomicType, NumericType

from hearthline.functions.columns import (
    quoted_col,
    columns,
    is_floating,
    nan_as_null,
    deduplicate_names,
)

# Maximum number of columns an operator may generate from data values. Above this limit the
# operator raises an error, and the result should be kept in long format instead.
MAX_NEW_COLUMNS = 10_000


def require_columns(
    df: DataFrame, names: Iterable[str], source: str = "the table"
) -> None:
    """Raise ``ValueError`` listing any required columns that are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{source} lacks the column(s) {missing}; it has {df.columns}")


def resolve_columns(df: DataFrame, selectors: Iterable[str | int]) -> list[str]:
    """Resolve column names or zero-based positions to column names."""
    names = [
        df.columns[selector] if isinstance(selector, int) else selector
        for selector in selectors
    ]
    require_columns(df, names)
    return names


def select_columns(df: DataFrame, selectors: Iterable[str | int]) -> DataFrame:
    """Select and reorder columns by name or position."""
    return df.select(columns(resolve_columns(df, selectors)))


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, including id columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def atomic_columns(df: DataFrame) -> list[Column]:
    """Return the columns with atomic types, excluding arrays, maps and structs."""
    return [
        quoted_col(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]


def select_numeric(df: DataFrame) -> DataFrame:
    """Select only the numeric columns."""
    return select_columns(df, numeric_columns(df))


def drop_columns(
    df: DataFrame, names: Sequence[str], must_exist: bool = False
) -> DataFrame:
    """Drop columns by exact name. Unknown names are ignored unless ``must_exist`` is set."""
    if must_exist:
        require_columns(df, names)
    return select_columns(df, [name for name in df.columns if name not in names])


def drop_columns_like(df: DataFrame, substring: str) -> DataFrame:
    """Drop the columns whose name contains ``substring`` (case-sensitive)."""
    return drop_columns(df, [name for name in df.columns if substring in name])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, raising on missing ones that Spark would silently ignore."""
    require_columns(df, mapping)
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def nans_as_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_fields = [field for field in df.schema if is_floating(field)]
    return df.withColumns({field.name: nan_as_null(field) for field in float_fields})


def split_to_columns(
    df: DataFrame, name: str, separator: str, num_parts: int | None = None
) -> DataFrame:
    """Replace a string column with its parts ``<name>_0``, ``<name>_1``, ..., padded with nulls.

    If ``num_parts`` is omitted, the column is scanned once to find the maximum number of parts.
    """
    parts = split(quoted_col(name), re.escape(separator))
    if num_parts is None:
        num_parts = df.agg(F.max(array_size(parts))).first()[0] or 0
    if num_parts > MAX_NEW_COLUMNS:
        raise ValueError(
            f"{name} has up to {num_parts} parts, too many for columns; explode it"
        )
    other_cols = [other for other in df.columns if other != name]
    part_names = deduplicate_names(
        (f"{name}_{i}" for i in range(num_parts)), taken=other_cols
    )
    return df.withColumn(name, parts).select(
        *columns(other_cols),
        *(
            get(quoted_col(name), i).alias(part_name)
            for i, part_name in enumerate(part_names)
        ),
    )
