"""Write tables and update them incrementally from change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.messages.corpus import MESSAGE_FEED
from hearthline.rentals import upkeep
from hearthline.rentals.market import bookings
from hearthline.sources.datasets import load, load_tables
from hearthline.sources.feeds import ChangeFeed
from hearthline.sources.keyed_table import KeyedTable
from hearthline.sources.reports import ReportFolder
from hearthline.sources.tables import read_table, replace_table


def calendar_table_replace(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    name: str = "typed_calendar",
) -> DataFrame:
    """Overwrite a named table with the deduplicated, typed calendar.

    Quarantines rows with invalid dates and returns monthly control totals for reconciliation.
    """
    reports = ReportFolder(spark, output)
    calendar = load(spark, data_dir, "calendar")
    reports.write("quarantine", upkeep.filter_invalid_dates(calendar).distinct())
    replace_table(
        upkeep.prepare_calendar_for_storage(calendar), name, location=reports.path(name)
    )
    return upkeep.compute_monthly_control_totals(read_table(spark, name))


def _store_and_merge(
    feed: ChangeFeed, base_df: DataFrame, changes_df: DataFrame, path: str
) -> DataFrame:
    table = feed.open(base_df.sparkSession, path)
    feed.store(table, base_df, changes_df)
    feed.merge(table, changes_df)
    return table.read()


def calendar_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the calendar and upsert the latest change for each listing and date."""
    calendar, updates = load_tables(
        spark, data_dir, "calendar", "calendar_updates"
    ).values()
    path = ReportFolder(spark, output).path("calendar")
    return _store_and_merge(upkeep.CALENDAR_FEED, calendar, updates, path).drop(
        "changed_at"
    )


def message_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the messages and upsert the latest incoming version of each message ID."""
    messages, incoming = load_tables(
        spark, data_dir, "messages", "incoming_messages"
    ).values()
    path = ReportFolder(spark, output).path("messages")
    return _store_and_merge(MESSAGE_FEED, messages, incoming, path).drop("sent_at")


def booked_ratio_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all booked ratios, then refresh those affected by calendar updates.

    Returns the old and new values for each affected listing.
    """
    calendar = load(spark, data_dir, "calendar")
    ratios_table = KeyedTable(
        spark, ReportFolder(spark, output).path("booked_ratios"), ["id"]
    )
    ratios_table.replace(
        bookings(calendar, load(spark, data_dir, "listings").select("id"))
    )
    return upkeep.refresh_ratios(
        ratios_table, calendar, load(spark, data_dir, "calendar_updates")
    )
