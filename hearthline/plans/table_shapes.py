"""Single-step queries that write, project, rename and encode the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.messages.corpus import LabelledExamples, labelled_messages
from hearthline.messages.labels import (
    column_names,
    parse_label_digits,
    with_label_columns,
)
from hearthline.operators import columns, pruning
from hearthline.operators.indicators import one_hot_encode
from hearthline.rentals.cleaning import (
    listing_days,
    prune_listings,
    drop_unused_columns,
)
from hearthline.rentals.fields import (
    URL_COLUMN_SUBSTRING,
    LISTING_CATEGORICAL_COLUMNS,
    UNUSED_COLUMNS,
)
from hearthline.rentals.market import Market, typed_listings
from hearthline.sources.datasets import load, load_tables, table_path
from hearthline.sources.reports import ReportFolder
from hearthline.sources.tables import read_table


def stored_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full calendar change feed as a stored table."""
    return read_table(spark, table_path(data_dir, "calendar_updates"))


def store_typed_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the typed listings table, excluding unused columns, and read it back."""
    listings = typed_listings(drop_unused_columns(load(spark, data_dir, "listings")))
    return ReportFolder(spark, output).write("typed_listings", listings)


def calendar_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the calendar's price, date and listing ID columns by position."""
    return columns.select_columns(load(spark, data_dir, "calendar"), [3, 1, 0])


def renamed_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename calendar columns to match the listings join key and avoid a ``price`` collision."""
    column_mapping = {"listing_id": "id", "price": "nightly_price"}
    return columns.rename_columns(load(spark, data_dir, "calendar"), column_mapping)


def listings_without_unused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the free-text, address and listing price columns from the listings."""
    return columns.drop_columns(
        load(spark, data_dir, "listings"), UNUSED_COLUMNS, must_exist=True
    )


def listings_without_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the URL columns from the listings, matching them by name."""
    return columns.drop_columns_like(
        load(spark, data_dir, "listings"), URL_COLUMN_SUBSTRING
    )


def listing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the raw listings, replacing NaN with null."""
    return columns.nans_as_nulls(
        columns.select_numeric(load(spark, data_dir, "listings"))
    )


def listings_without_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listing columns in which more than half of the values are missing."""
    return pruning.drop_sparse_columns(load(spark, data_dir, "listings"))


def listings_without_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop constant columns from the listings, always keeping ``id``."""
    return pruning.drop_constant_columns(load(spark, data_dir, "listings"), keep=["id"])


def listing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical listing columns."""
    listings = load(spark, data_dir, "listings").select(
        "id", *LISTING_CATEGORICAL_COLUMNS
    )
    return one_hot_encode(listings, LISTING_CATEGORICAL_COLUMNS)


def clean_listing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruned, joined and cleaned listing-days, straight from stored raw tables."""
    calendar = load(spark, data_dir, "calendar")
    listings = load(spark, data_dir, "listings")
    return listing_days(Market.from_raw(calendar, prune_listings(calendar, listings)))


def expand_packed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the delimited category strings into one column per label.

    The string with the most items determines the number of columns.
    """
    categories = load(spark, data_dir, "categories")
    label_names = column_names(categories, labels=None)
    return with_label_columns(
        parse_label_digits(categories, len(label_names)), label_names
    )


def split_features_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and target array of each fully labelled message."""
    labelled_df = labelled_messages(
        **load_tables(spark, data_dir, "messages", "categories")
    )
    return LabelledExamples.from_table(labelled_df).rows.select(
        "id", "message", "targets"
    )
