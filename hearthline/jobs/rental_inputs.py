"""Input loading shared by all rental jobs, and the job that builds the listing-day table."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import chain
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, isnotnull, substring, trunc, when

from hearthline.concurrency import map_concurrently
from hearthline.functions.columns import columns, non_null_marker
from hearthline.operators.profile import profile_missing_values
from hearthline.operators.rows import union_with_source
from hearthline.operators.sizing import repartition_by_row_count
from hearthline.rentals.cleaning import listing_days, prune_listings
from hearthline.rentals.market import (
    CALENDAR_COLUMNS,
    Market,
    typed_calendar,
    typed_listings,
)
from hearthline.rentals.quality import joined_missing_profile, require_money
from hearthline.scratch import materialize
from hearthline.sources import schemas
from hearthline.sources.csv_files import read_csv
from hearthline.sources.reports import ReportFolder
from hearthline.sources.tables import qualify_table_name
from hearthline.stats.moments import WEIGHT_COL, fold


@dataclass(frozen=True)
class RentalInputs:
    """The calendar and listings, parsed from CSV once and materialized as Parquet.

    Attributes:
        calendar: The typed calendar.
        monthly: The calendar pre-aggregated by listing, month, availability, and which values were
            present in the source file and parsed successfully. ``date`` is the first of the month.
            All counts and means are computed from this table, which is small and has no key skew.
        listings: The raw listings.
    """

    calendar: DataFrame
    monthly: DataFrame
    listings: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        calendar_csv: str,
        listings_csv: str,
        strict: bool = False,
        quarantine: str | None = None,
    ) -> RentalInputs:
        """Read both inputs, failing before any result is written if a required column is missing.

        Args:
            strict: Whether an unparseable money value fails the job instead of becoming null.
            quarantine: A folder or database for records with the wrong field count, which otherwise
                fail the job.
        """

        def read_source(
            name: str, path: str, schema: str, required: Sequence[str]
        ) -> DataFrame:
            quarantine_table = quarantine and qualify_table_name(
                quarantine, f"ragged_{name}_records"
            )
            raw = read_csv(spark, path, schema, required, quarantine=quarantine_table)
            if strict:
                require_money(raw)
            return raw

        def read_calendar() -> list[DataFrame]:
            raw = read_source(
                "calendar", calendar_csv, schemas.CALENDAR, CALENDAR_COLUMNS
            )
            presence_mask = concat(
                *(non_null_marker(f).isNotNull().cast("int") for f in raw.schema)
            )
            typed = materialize(typed_calendar(raw.withColumn("_had", presence_mask)))
            derived_keys = {
                "date": trunc("date", "month"),
                "_priced": isnotnull("price"),
            }
            group_keys = ["listing_id", "available", "_had", *derived_keys]
            # Unless the files are sorted, partial aggregation before the shuffle only widens rows.
            partitioned = repartition_by_row_count(
                typed.withColumns(derived_keys), ["listing_id", "date"], typed
            )
            return [
                typed.drop("_had"),
                materialize(fold(partitioned, group_keys, ["price"])),
            ]

        def read_listings() -> list[DataFrame]:
            return [
                materialize(
                    read_source("listing", listings_csv, schemas.LISTINGS, ["id"])
                )
            ]

        return cls(
            *chain.from_iterable(
                map_concurrently(spark, call, [read_calendar, read_listings])
            )
        )

    @property
    def calendar_as_read(self) -> DataFrame:
        """Weighted monthly rows with ``listing_id`` and a non-null marker for each source value."""
        markers = {
            name: when(substring("_had", position, 1) == "1", True)
            for position, name in enumerate(self.calendar.columns, start=1)
            if name != "listing_id"
        }
        return self.monthly.withColumns(markers).select(
            *columns(self.calendar.columns), WEIGHT_COL
        )

    def missing_values(self) -> DataFrame:
        """Return the percentage of missing values in each column of both inputs."""
        profiles = {
            "calendar": profile_missing_values(
                self.calendar_as_read, copies=WEIGHT_COL
            ),
            "listings": profile_missing_values(self.listings),
        }
        return union_with_source(profiles, "table_name")

    def joined_missing_values(self) -> DataFrame:
        """Return the percentage of missing values in each column after joining the inputs."""
        return joined_missing_profile(self.calendar_as_read, self.listings)

    def cleaned(self, keep: Collection[str] = ()) -> Market:
        """Return both inputs typed, with the listings pruned except for the columns in ``keep``."""
        pruned = prune_listings(self.monthly, self.listings, keep)
        return Market(self.calendar, materialize(typed_listings(pruned)))


def build_listing_days(
    spark: SparkSession, calendar_csv: str, listings_csv: str, output: str, **checks
) -> DataFrame:
    """Profile, prune, join and clean the rental files, then write the listing-day table.

    ``checks`` holds the ``strict`` and ``quarantine`` options of :meth:`RentalInputs.read`.
    """
    reports = ReportFolder(spark, output)
    inputs = RentalInputs.read(spark, calendar_csv, listings_csv, **checks)
    results = {
        "missing_values": inputs.missing_values(),
        "listing_days": listing_days(inputs.cleaned()),
    }
    return reports.write_all(results)["listing_days"]
