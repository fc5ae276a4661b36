"""Incremental maintenance of stored rental tables from the calendar change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from hearthline.functions.parsing import parse_date
from hearthline.operators.sizing import is_broadcastable
from hearthline.rentals.fields import MONTH_COLUMNS
from hearthline.rentals.market import bookings, typed_calendar, with_year_month
from hearthline.scratch import materialize
from hearthline.sources.feeds import ChangeFeed
from hearthline.sources.keyed_table import KeyedTable

CALENDAR_FEED = ChangeFeed(
    keys=("listing_id", "date"), version=("changed_at", "update_id")
)


def filter_valid_dates(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows whose ``date`` parses as a valid date."""
    return raw_df.where(parse_date(col("date")).isNotNull())


def filter_invalid_dates(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows whose ``date`` is null or unparsable, so they can be quarantined."""
    return raw_df.where(parse_date(col("date")).isNull())


def prepare_calendar_for_storage(calendar: DataFrame) -> DataFrame:
    """Deduplicate and parse the raw calendar rows that have a valid date.

    Rows that are identical only after parsing are all kept.
    """
    return typed_calendar(filter_valid_dates(calendar).distinct())


def compute_monthly_control_totals(calendar: DataFrame) -> DataFrame:
    """Compute monthly control totals for reconciling a typed calendar with its source."""
    return (
        with_year_month(calendar)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("listing_id").alias("listings"),
            count("price").alias("priced_rows"),
            F.sum("price").alias("price_total"),
        )
    )


def refresh_ratios(
    ratios_table: KeyedTable, calendar: DataFrame, updates: DataFrame
) -> DataFrame:
    """Recompute booked ratios for the listings affected by the updates and upsert them.

    The refresh is idempotent because new values are derived from the calendar and the updates, not
    from the stored ratios. Returns the old and new values of the affected listings.
    """
    latest_updates_df = materialize(CALENDAR_FEED.winners(updates))
    affected_ids_df = latest_updates_df.select("listing_id").distinct()
    old_df = ratios_table.read().join(
        affected_ids_df, col("id") == col("listing_id"), "semi"
    )
    availability_df = calendar.select(*CALENDAR_FEED.keys, "available")
    if is_broadcastable(affected_ids_df):
        # Filtering out unaffected listings early only helps if it needs no extra shuffle.
        availability_df = availability_df.join(affected_ids_df, "listing_id", "semi")
    new_df = materialize(
        bookings(
            CALENDAR_FEED.apply(availability_df, latest_updates_df), old_df.select("id")
        )
    )
    ratios_table.upsert(new_df)

    def prefix_columns(counts_df: DataFrame, prefix: str) -> DataFrame:
        return counts_df.toDF(
            "id", f"{prefix}_booked", f"{prefix}_free", f"{prefix}_ratio"
        )

    return prefix_columns(old_df, "old").join(prefix_columns(new_df, "new"), "id")
