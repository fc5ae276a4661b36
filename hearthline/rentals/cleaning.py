"""Build the cleaned listing-day table from the raw calendar and listings."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hearthline.operators.columns import drop_columns, drop_columns_like
from hearthline.operators.pruning import get_constant_columns, drop_sparse_columns
from hearthline.operators.rows import recode_values
from hearthline.rentals.fields import FLAG_LABELS, URL_COLUMN_SUBSTRING, UNUSED_COLUMNS
from hearthline.rentals.market import Market
from hearthline.rentals.quality import get_distinct_joined_listings
from hearthline.sources import schemas


def drop_unused_columns(listings: DataFrame) -> DataFrame:
    """Drop the URL, free-text, address and listing price columns."""
    return drop_columns(
        drop_columns_like(listings, URL_COLUMN_SUBSTRING), UNUSED_COLUMNS
    )


def prune_listings(
    calendar: DataFrame, listings: DataFrame, keep: Collection[str] = ()
) -> DataFrame:
    """Drop the raw listing columns that are unused, sparse, or constant across the listing-days.

    ``id`` and the columns in ``keep`` stay whatever the data says. The wide text columns go first,
    so they are never read.
    """
    keep = {"id", *keep}
    pruned_df = drop_sparse_columns(drop_unused_columns(listings), keep=keep)
    constant_columns = get_constant_columns(
        get_distinct_joined_listings(calendar, pruned_df)
    )
    return drop_columns(
        pruned_df, [name for name in constant_columns if name not in keep]
    )


def listing_days(market: Market) -> DataFrame:
    """Join calendar rows to all columns of the pruned listings and recode flags as labels."""
    listing_columns = [name for name in market.listings.columns if name != "id"]
    return recode_values(market.days(*listing_columns), FLAG_LABELS)


def conform_to_standard_schema(df: DataFrame) -> DataFrame:
    """Conform listing-days to the standard schema, filling pruned columns with nulls."""
    return df.to(StructType.fromDDL(schemas.LISTING_DAYS))
