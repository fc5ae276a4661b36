"""Parse RFC 4180 CSV text stored in a column and infer its field types.

Spark's CSV reader takes files and doesn't expose a record's field count, so uploads that arrive as
rows are split with regular expressions. The patterns use possessive quantifiers, so matching takes
linear time and constant stack space regardless of record length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# Strings that are treated as missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n)|")++'
FIELD_PATTERN = r'((?:"(?:[^"]++|"")*+")?+[^,]*+),'
INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?\z"

# Ordered from narrowest to widest: each type can hold the values of the types before it.
TYPE_PROMOTION_ORDER = ("bigint", "double", "string")


def records(content: Column) -> Column:
    """Split CSV text into raw records, skipping empty lines and preserving quoted line breaks."""
    return regexp_extract_all(content, lit(RECORD_PATTERN), 0)


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields without unquoting. A quote only opens at the start of a field."""
    return regexp_extract_all(concat(record, lit(",")), lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled ones in a field from :func:`split_raw_fields`."""
    inner = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def fields(record: Column) -> Column:
    """Split a record into unquoted fields, with no other cleanup."""
    return transform(split_raw_fields(record), unquote)


def is_marker(field: Column) -> Column:
    """Return whether the field is empty or exactly matches a missing-value marker."""
    return field.isin(*MISSING_MARKERS)


def marker_as_null(field: Column) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return when(~is_marker(field), field)


def infer_type_index(field: Column) -> Column:
    """Return the index in ``TYPE_PROMOTION_ORDER`` of the narrowest type that fits the field.

    A null field is inferred as double, so integer columns with missing values are read as doubles.
    """
    return (
        when(field.rlike(INTEGER_PATTERN), 0)
        .when(field.isNull() | field.rlike(NUMBER_PATTERN), 1)
        .otherwise(2)
    )
