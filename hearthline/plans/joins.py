"""Queries that join the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from hearthline.operators.joins import (
    join_aggregates,
    merge,
    drop_sparse_columns_and_join,
    join_on_row_key,
)
from hearthline.operators.rows import deduplicate_with_counts
from hearthline.rentals.cleaning import drop_unused_columns
from hearthline.rentals.market import CALENDAR_COLUMNS, CALENDAR_LISTING_JOIN_KEYS
from hearthline.rentals.upkeep import CALENDAR_FEED
from hearthline.sources.datasets import load


def messages_with_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join messages to their packed category strings on ``id``.

    Exact duplicates are counted in ``copies_x`` and ``copies_y`` instead of fanning out the join.
    """
    messages_df = load(spark, data_dir, "messages")
    categories_df = load(spark, data_dir, "categories")
    return merge(
        deduplicate_with_counts(messages_df),
        deduplicate_with_counts(categories_df),
        ["id"],
        "full",
    )


def days_with_usual_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar rows with their own price (``price_x``) and the listing's (``price_y``)."""
    listing_prices_df = load(spark, data_dir, "listings").select("id", "price")
    calendar_df = load(spark, data_dir, "calendar")
    return merge(
        calendar_df,
        listing_prices_df,
        CALENDAR_LISTING_JOIN_KEYS,
        "left",
        skewed="left",
    )


def changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join calendar rows (``_x`` columns) to their latest update (``_y`` columns)."""
    latest_updates_df = CALENDAR_FEED.winners(load(spark, data_dir, "calendar_updates"))
    calendar_df = load(spark, data_dir, "calendar")
    return merge(
        calendar_df,
        latest_updates_df.select(*CALENDAR_COLUMNS),
        CALENDAR_FEED.keys,
        skewed="left",
    )


def listing_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing with its counts of distinct updates and distinct updated dates."""
    return join_aggregates(
        load(spark, data_dir, "listings").select("id", "property_type"),
        load(spark, data_dir, "calendar_updates"),
        {"id": "listing_id"},
        count_distinct("update_id").alias("changes"),
        count_distinct("date").alias("changed_days"),
    )


def rows_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing ID's row counts in the calendar and in the change feed."""
    count_dfs = [
        deduplicate_with_counts(
            load(spark, data_dir, table).select("listing_id"), f"{table}_rows"
        )
        for table in ("calendar", "calendar_updates")
    ]
    return join_on_row_key(count_dfs, ["listing_id"])


def raw_listing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw calendar and listings, dropping unused listing columns and all sparse columns."""
    listings_df = drop_unused_columns(load(spark, data_dir, "listings"))
    return drop_sparse_columns_and_join(
        load(spark, data_dir, "calendar"), listings_df, CALENDAR_LISTING_JOIN_KEYS
    )
