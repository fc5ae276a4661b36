"""Parse money, percent, number and date strings into typed values. Invalid input becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    month,
    raise_error,
    replace,
    when,
    year,
)

from hearthline.functions.scalars import drop_last_chars

DECIMAL_PATTERN = r"\A *-?[0-9]+(?:\.[0-9]+)? *\z"
ISO_DATE_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d\z"
INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")


def _parse_number(text: Column, symbols: str) -> Column:
    for symbol in symbols:
        text = replace(text, lit(symbol))
    return when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def parse_money(text: Column) -> Column:
    """Parse a dollar amount: ``$1,250.00`` becomes 1250.0."""
    return _parse_number(text, "$,")


def parse_percent_points(text: Column) -> Column:
    """Parse a percentage as percentage points: ``96%`` becomes 96.0."""
    return _parse_number(text, "%")


def parse_percent(text: Column) -> Column:
    """Parse a percentage as a fraction: ``96%`` becomes 0.96."""
    return parse_percent_points(text) / 100


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``YYYY-MM-DD`` format."""
    # The cast alone would also accept padded, signed, truncated and timestamp-like strings.
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def date_parts(date: Column) -> dict[str, Column]:
    """Return the ``year`` and ``month`` of a date as a mapping for ``withColumns``."""
    return {"year": year(date), "month": month(date)}


def require_parsed(parsed: Column, text: Column, what: str) -> Column:
    """Return ``parsed``, failing the job if a non-null ``text`` could not be parsed."""
    error_message = concat(lit(f"bad {what}: '"), text, lit("'"))
    return coalesce(parsed, when(text.isNotNull(), raise_error(error_message)))


def cast_text(
    text: Column, type_name: str, strict: bool = True, what: str = "value"
) -> Column:
    """Cast a string column. Invalid input fails the job if ``strict``, or else becomes null."""
    normalized = text
    if type_name in INTEGRAL_TYPES:
        # Tools that store nullable integers as floats export 3 as 3.0.
        normalized = when(text.endswith(".0"), drop_last_chars(text, 2)).otherwise(text)
    parsed = normalized.try_cast(type_name)
    return require_parsed(parsed, text, what) if strict else parsed
