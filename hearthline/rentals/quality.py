"""Data quality checks for the raw calendar, the raw listings and their join."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from hearthline.functions.columns import non_null_marker
from hearthline.functions.parsing import parse_date, parse_money, parse_percent
from hearthline.functions.scalars import ColumnFunction
from hearthline.operators.joins import merge
from hearthline.operators.profile import profile_missing_values
from hearthline.operators.pruning import drop_sparse_columns
from hearthline.operators.rows import deduplicate_with_counts
from hearthline.rentals.fields import MONEY_COLUMNS, RESPONSE_RATE
from hearthline.rentals.market import CALENDAR_LISTING_JOIN_KEYS
from hearthline.stats.moments import WEIGHT_COL, weighted_count


def _parse_flag(text: Column) -> Column:
    return when(text.isin("t", "f"), text)


# The parser for each validated column. A value is invalid if it is non-null but parses to null.
PARSERS: dict[str, dict[str, ColumnFunction]] = {
    "calendar": {"date": parse_date, "available": _parse_flag, "price": parse_money},
    "listings": {
        **dict.fromkeys(MONEY_COLUMNS, parse_money),
        RESPONSE_RATE: parse_percent,
        "host_is_superhost": _parse_flag,
    },
}


def find_invalid_values(
    raw: DataFrame, parsers: Mapping[str, ColumnFunction]
) -> DataFrame:
    """Return each raw row once per invalid value, with ``column_name`` and ``bad_value`` added."""
    checks = [
        struct(
            lit(name).alias("column_name"),
            when(parser(col(name)).isNull(), col(name)).alias("bad_value"),
        )
        for name, parser in parsers.items()
    ]
    return raw.select("*", inline(array(*checks))).where(col("bad_value").isNotNull())


def build_parse_audit(
    raw: DataFrame, invalid_df: DataFrame, parsers: Mapping[str, ColumnFunction]
) -> DataFrame:
    """Count null, valid and invalid values per column, and find the most frequent invalid value.

    ``invalid_df`` is the stored result of :func:`find_invalid_values`, so nothing is parsed twice.
    """
    most_frequent = F.min(struct(-col("copies"), "bad_value"))["bad_value"]
    invalid_counts_df = (
        deduplicate_with_counts(invalid_df.select("column_name", "bad_value"))
        .groupBy("column_name")
        .agg(F.sum("copies").alias("bad_values"), most_frequent.alias("top_bad_value"))
    )
    valid_count = col("total_rows") - col("missing_rows") - col("bad_values")
    return (
        profile_missing_values(raw.select(*parsers))
        .join(invalid_counts_df, "column_name", "left")
        .fillna({"bad_values": 0})
        .select(
            "column_name",
            col("missing_rows").alias("null_values"),
            valid_count.alias("valid_values"),
            "bad_values",
            "top_bad_value",
        )
    )


def assert_parsable(
    invalid_df: DataFrame, parsers: Mapping[str, ColumnFunction]
) -> None:
    """Raise ``ValueError`` on the first invalid number or date.

    Invalid flags are allowed because cleaning preserves them.
    """
    typed_cols = [name for name, parser in parsers.items() if parser is not _parse_flag]
    first_invalid = invalid_df.where(col("column_name").isin(typed_cols)).first()
    if first_invalid:
        raise ValueError(
            f"bad value {first_invalid.bad_value!r} in column {first_invalid.column_name}"
        )


def require_money(raw: DataFrame) -> None:
    """Raise ``ValueError`` on the first unparsable monetary value in a raw table."""
    parsers = {
        name: parse_money for name in raw.columns if name in ("price", *MONEY_COLUMNS)
    }
    if parsers:
        assert_parsable(find_invalid_values(raw, parsers), parsers)


def joined_missing_profile(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Profile missing values in the calendar left-joined to the non-sparse listing columns.

    The calendar may be row-level or pre-aggregated. Only the presence of a value matters, so before
    the join both sides are reduced to non-null markers and the calendar is aggregated to a few
    weighted rows per listing.
    """

    def build_markers(df: DataFrame, join_key: str) -> list[Column]:
        fields = df.drop(WEIGHT_COL).schema
        return [
            col(join_key) if f.name == join_key else non_null_marker(f).alias(f.name)
            for f in fields
        ]

    day_counts_df = calendar.groupBy(build_markers(calendar, "listing_id")).agg(
        weighted_count(calendar).alias("_days")
    )
    non_sparse_df = drop_sparse_columns(listings, keep=["id"])
    listing_markers_df = non_sparse_df.select(build_markers(non_sparse_df, "id"))
    joined_df = merge(
        day_counts_df,
        listing_markers_df,
        CALENDAR_LISTING_JOIN_KEYS,
        "left",
        match_nulls=False,
        skewed="neither",
    )
    return profile_missing_values(joined_df, copies="_days").drop("total_rows")


def get_distinct_joined_listings(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the listing columns for each distinct listing ID in the calendar.

    These hold the same values as in the calendar left-joined to the listings: the listings that
    have a calendar row, and all-null rows for calendar IDs with no matching listing.
    """
    calendar_ids_df = calendar.select(col("listing_id").alias("_seen")).distinct()
    return calendar_ids_df.join(listings, col("_seen") == col("id"), "left").drop(
        "_seen"
    )
