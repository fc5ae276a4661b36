"""Small arithmetic, string and category helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    left,
    length,
    lit,
    rint,
    substring,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

ColumnFunction = Callable[[Column], Column]


def share_of_total(part: Column, rest: Column) -> Column:
    """Return ``part / (part + rest)``, or null if the sum is 0."""
    return try_divide(part, part + rest)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even as NumPy does: scale, round to the nearest integer and scale back."""
    return rint(value * 10**decimals) / 10**decimals


def drop_last_chars(text: Column, num_chars: int) -> Column:
    """Drop the last ``num_chars`` characters, returning an empty string if none remain."""
    return left(text, length(text) - num_chars)


def last_character(text: Column) -> Column:
    """Return the last character, or an empty string for empty input."""
    return substring(text, -1, 1)


def recode(value: Column, mapping: Mapping[Any, Any]) -> Column:
    """Replace values found in ``mapping`` and leave all others unchanged."""
    replacements = [when(value == old, lit(new)) for old, new in mapping.items()]
    return coalesce(*replacements, value)


def indicator(value: Column, level: Any) -> Column:
    """Return 1 if the value equals ``level`` and 0 otherwise, using null-safe equality."""
    return value.eqNullSafe(level).cast("int")


def tag_by_membership(
    value: Column, members: Iterable[Any], in_tag: str, out_tag: str
) -> Column:
    """Return ``in_tag`` if the value is in ``members``, else ``out_tag``. Null never matches."""
    return when(value.isin(list(members)), in_tag).otherwise(out_tag)


def make_scalar_udf(
    func: Callable[[Any], Any], return_type: DataType
) -> ColumnFunction:
    """Wrap a plain Python function as an Arrow UDF, for logic with no built-in equivalent.

    Values are transferred in Arrow batches. Nulls stay null and are never passed to the function.
    """
    arrow_type = to_arrow_type(return_type)

    def apply(values: pa.Array) -> pa.Array:
        results = [
            None if value is None else func(value) for value in values.to_pylist()
        ]
        return pa.array(results, arrow_type)

    return arrow_udf(apply, return_type)
