"""Parse and validate tables of packed labels, with the columns ``id`` and ``categories``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    forall,
    lit,
    posexplode,
    size,
    when,
)

from hearthline.functions import packed
from hearthline.functions.columns import columns, deduplicate_names
from hearthline.operators.ranking import get_first_row
from hearthline.operators.rows import evaluate_once

# Standard label names, in the order they appear in the packed string.
LABELS = (
    "relevant",
    "asks_help",
    "offers_help",
    "eyewitness",
    "needs_relief",
    "first_aid",
    "medicine",
    "drinking_water",
    "meals",
    "tents",
    "blankets",
    "cash_aid",
    "fuel",
    "sanitation",
    "evacuation",
    "trapped",
    "lost_relative",
    "casualties",
    "livestock",
    "looting",
    "damage",
    "roads",
    "bridges",
    "homes",
    "power_cut",
    "phone_lines",
    "clinics",
    "schools",
    "hazard",
    "flooding",
    "windstorm",
    "wildfire",
    "tremor",
    "landslide",
    "frost",
    "eruption",
)
LABEL_COUNT = len(LABELS)
MESSAGE_COLUMNS = ("id", "message", "original", "genre")
NUM_HEAD_ROWS = 20


def parse_label_digits(categories: DataFrame, labels: int = LABEL_COUNT) -> DataFrame:
    """Parse rows into ``id`` and ``digits``: one character per label, ``?`` if it has no digit."""
    return categories.select(
        "id", packed.digits(col("categories"), labels).alias("digits")
    )


def complete_label_digits(
    categories: DataFrame, labels: int = LABEL_COUNT
) -> DataFrame:
    """Return the distinct :func:`parse_label_digits` rows that have a digit for every label."""
    parsed = evaluate_once(parse_label_digits(categories, labels), "digits")
    return parsed.where(packed.is_complete(col("digits"))).distinct()


def with_targets(df: DataFrame) -> DataFrame:
    """Replace ``digits`` with ``targets``, an array of the label values."""
    return df.withColumn("targets", packed.digit_list(col("digits"))).drop("digits")


def with_label_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace ``digits`` with one integer column per label, null where the digit is missing."""
    other_cols = [name for name in df.columns if name != "digits"]
    label_cols = [
        packed.digit_at(col("digits"), i).alias(name) for i, name in enumerate(names)
    ]
    return df.select(*other_cols, *label_cols)


def with_standard_names(df: DataFrame) -> DataFrame:
    """Rename a stored message table's columns to the standard names, by position."""
    return df.toDF(*MESSAGE_COLUMNS, *LABELS)


def _first_row_label_names(categories: DataFrame, condition: Column) -> list[str]:
    """Return the label names from the row with the smallest id that matches ``condition``."""
    sort_keys = ("id", "categories")
    # The condition is expensive, so try the first few rows before evaluating it on the full table.
    for candidates in (categories.orderBy(*sort_keys).limit(NUM_HEAD_ROWS), categories):
        first_match = get_first_row(candidates.where(condition), *sort_keys)
        if row := first_match.select(packed.item_names(col("categories"))).first():
            return row[0]
    return []


def infer_label_names(categories: DataFrame, labels: int = LABEL_COUNT) -> list[str]:
    """Infer the label names from the first row that has a digit for every label."""
    is_complete = packed.is_complete(packed.digits(col("categories"), labels))
    return _first_row_label_names(categories, is_complete)[:labels] or _pad_label_names(
        [], labels
    )


def label_names(categories: DataFrame, labels: int | None = LABEL_COUNT) -> list[str]:
    """Return label names from the first non-null row, even if malformed, numbering unnamed labels.

    If ``labels`` is None, the label count is the maximum number of items in any row.
    """
    packed_col = col("categories")
    if labels is None:
        labels = (
            categories.agg(F.max(array_size(packed.items(packed_col)))).first()[0] or 0
        )
    return _pad_label_names(
        _first_row_label_names(categories, packed_col.isNotNull()), labels
    )


def column_names(categories: DataFrame, labels: int | None = LABEL_COUNT) -> list[str]:
    """Return :func:`label_names`, suffixing any that collide with a label or message column."""
    return deduplicate_names(label_names(categories, labels), taken=MESSAGE_COLUMNS)


def label_summary(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count total, null, positive (> 0) and non-binary (> 1) values in each label column."""
    values = array(*columns(df.columns[len(df.columns) - len(names) :])).cast(
        "array<int>"
    )
    value, position = col("value"), col("at")
    label = lit(list(names)).cast("array<string>")[position]
    exploded = df.select(posexplode(values).alias("at", "value"))
    counts = exploded.groupBy(position).agg(
        count("*").alias("stored_rows"),
        count_if(value.isNull()).alias("null_values"),
        count_if(value > 0).alias("positives"),
        count_if(value > 1).alias("non_binary"),
    )
    return counts.select(
        (position + 1).alias("label_no"), label.alias("label"), *counts.columns[1:]
    )


def _pad_label_names(names: Sequence[str], labels: int) -> list[str]:
    """Pad or truncate to exactly one name per label, using ``label_<n>`` for missing names."""
    padded = [*names, *[""] * labels][:labels]
    return [name or f"label_{number}" for number, name in enumerate(padded, start=1)]


def faulty_rows(categories: DataFrame, labels: int = LABEL_COUNT) -> DataFrame:
    """Return rows whose labels would be misaligned, unparseable or silently altered.

    ``fault`` holds the reason. The expected label names come from the first well-formed row.
    """
    packed_col = col("categories")
    items = packed.items(packed_col)
    has_expected_count = size(items) == labels
    is_well_formed = forall(items, lambda item: item.rlike(r"-[0-9]\z"))
    expected_names = lit(
        _first_row_label_names(categories, has_expected_count & is_well_formed)
    ).cast("array<string>")
    fault = (
        when(packed_col.isNull(), "missing")
        .when(~has_expected_count, "wrong_count")
        .when(~is_well_formed, "bad_value")
        .when(packed.item_names(packed_col) != expected_names, "wrong_name")
        .when(packed_col.rlike(r"[2-9](?:;|\z)"), "not_binary")
    )
    validated = evaluate_once(categories.withColumn("fault", fault), "fault")
    return validated.where(col("fault").isNotNull())


def require_complete_labels(categories: DataFrame, labels: int = LABEL_COUNT) -> None:
    """Raise ``ValueError`` if any row has a missing or non-digit label."""
    invalid_row = (
        parse_label_digits(categories, labels)
        .where(~packed.is_complete(col("digits")))
        .first()
    )
    if invalid_row:
        label_no = invalid_row.digits.index(packed.UNKNOWN_DIGIT) + 1
        raise ValueError(
            f"label {label_no} of id {invalid_row.id} is missing or not a digit"
        )
