"""Helpers for quoting and deduplicating column names and for handling missing values."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import count
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, lit, when
from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns(names: Iterable[str]) -> list[Column]:
    """Apply :func:`quoted_col` to each name."""
    return [quoted_col(name) for name in names]


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Add numeric suffixes to names that collide with each other or with ``taken``.

    Spark resolves names case-insensitively, so given ``House`` and ``house``, the second becomes
    ``house_2``.
    """
    used = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        if name.lower() in used:
            name = next(
                f"{name}_{n}" for n in count(2) if f"{name}_{n}".lower() not in used
            )
        used.add(name.lower())
        unique_names.append(name)
    return unique_names


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(and_, conditions, lit(True))


def is_floating(field: StructField) -> bool:
    """Return whether the field has a floating-point type and can therefore hold NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def nan_as_null(field: StructField) -> Column:
    """Return the field's column with NaN replaced by null, since both count as missing."""
    value = quoted_col(field.name)
    return when(~isnan(value), value) if is_floating(field) else value


def non_null_marker(field: StructField) -> Column:
    """Return true where the field has a value and null otherwise, for missing-value profiling."""
    return when(nan_as_null(field).isNotNull(), True)


def finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return when(F.abs(number) < float("inf"), number)
