"""Parse packed label strings: semicolon-delimited ``name-digit`` items like ``roads-1;fuel-0``.

Items are matched to labels by position, and only an item's last character is used as its value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    regexp_replace,
    rpad,
    split,
    substring,
    transform,
    when,
)

from hearthline.functions.scalars import last_character, drop_last_chars

SEPARATOR = ";"
UNKNOWN_DIGIT = "?"


def items(packed: Column) -> Column:
    """Split a packed string into items, including empty ones."""
    return split(packed, SEPARATOR)


def item_names(packed: Column) -> Column:
    """Extract the label names by dropping the last two characters of each item."""
    return transform(items(packed), lambda item: drop_last_chars(item, 2))


def digits(packed: Column, label_count: int) -> Column:
    """Encode each label as one character: its digit, or ``?`` if it is missing or not a digit.

    This compact string is deduplicated and shuffled instead of the full packed string.
    """
    chars = transform(
        items(packed), lambda item: rpad(last_character(item), 1, UNKNOWN_DIGIT)
    )
    fixed_width = rpad(concat_ws("", chars), label_count, UNKNOWN_DIGIT)
    return regexp_replace(fixed_width, "[^0-9]", UNKNOWN_DIGIT)


def is_complete(label_digits: Column) -> Column:
    """Return whether every label has a digit."""
    return ~label_digits.contains(UNKNOWN_DIGIT)


def digit_at(label_digits: Column, index: int) -> Column:
    """Return the label value at a zero-based index, or null if it is unknown."""
    character = substring(label_digits, index + 1, 1)
    return when(character != UNKNOWN_DIGIT, character.cast("int"))


def digit_list(complete_digits: Column) -> Column:
    """Convert a digit string to an integer array. The string must have no unknown labels."""
    return split(complete_digits, "").cast("array<int>")
