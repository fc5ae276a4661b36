"""Parsing, joins and aggregations for the calendar and listings tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from hearthline.functions.parsing import (
    date_parts,
    parse_date,
    parse_money,
    parse_percent,
)
from hearthline.functions.scalars import share_of_total
from hearthline.operators.columns import nans_as_nulls, require_columns, select_columns
from hearthline.operators.joins import join_aggregates
from hearthline.operators.rows import drop_missing, evaluate_once, fill_missing
from hearthline.operators.skew import lookup_join
from hearthline.rentals.fields import (
    BOOKED,
    FREE,
    MONEY_COLUMNS,
    MONTH_COLUMNS,
    RESPONSE_RATE,
)
from hearthline.sources.datasets import load
from hearthline.stats.moments import fold, row_weight

CALENDAR_COLUMNS = ("listing_id", "date", "available", "price")
CALENDAR_LISTING_JOIN_KEYS = {"listing_id": "id"}
PRICED_DAY_REQUIRED_COLUMNS = ("date", "price", "id")


def typed_calendar(calendar: DataFrame) -> DataFrame:
    """Parse the dates and prices of a raw calendar. Invalid values become null."""
    require_columns(calendar, CALENDAR_COLUMNS, source="the calendar")
    return calendar.withColumns(
        {"date": parse_date(F.col("date")), "price": parse_money(F.col("price"))}
    )


def typed_listings(listings: DataFrame) -> DataFrame:
    """Parse any money and percent columns in the raw listings and replace NaN with null."""
    parsers = {
        **dict.fromkeys(MONEY_COLUMNS, parse_money),
        RESPONSE_RATE: parse_percent,
    }
    parsed_cols = {
        name: parsers[name](F.col(name)) for name in listings.columns if name in parsers
    }
    return nans_as_nulls(listings).withColumns(parsed_cols)


def with_year_month(df: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` columns derived from ``date``."""
    return df.withColumns(date_parts(F.col("date")))


def day_count_aggregates(calendar: DataFrame) -> list[Column]:
    """Return aggregate expressions that count booked and free days.

    The calendar may be row-level or pre-aggregated. Rows with any other ``available`` value are
    excluded from both counts.
    """

    def count_days(flag: str) -> Column:
        return F.sum(
            when(F.col("available") == flag, row_weight(calendar)).otherwise(0)
        )

    return [
        count_days(BOOKED).alias("booked_days"),
        count_days(FREE).alias("free_days"),
    ]


def with_booked_ratio(counts_df: DataFrame) -> DataFrame:
    """Add ``booked_ratio`` from the :func:`day_count_aggregates` counts, null if both are zero."""
    return counts_df.withColumn(
        "booked_ratio", share_of_total(F.col("booked_days"), F.col("free_days"))
    )


def bookings(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``booked_days``, ``free_days`` and ``booked_ratio`` to every listing, raw or typed."""
    counts_df = join_aggregates(
        listings, calendar, {"id": "listing_id"}, *day_count_aggregates(calendar)
    )
    return with_booked_ratio(
        fill_missing(counts_df, {"booked_days": 0, "free_days": 0})
    )


@dataclass(frozen=True)
class Market:
    """The typed calendar and listings, joined on demand with only the columns an analysis needs.

    The calendar has hundreds of times more rows than the listings, and the listings have many times
    more columns, so avoid joining them in full. Methods take the names of the listing columns to
    join. Flag columns keep their raw ``t`` and ``f`` values.

    A *priced day* is a calendar row with a matching listing, a valid date and a price, including
    duplicate and booked rows. All price statistics weight priced days equally.
    """

    calendar: DataFrame
    listings: DataFrame

    @classmethod
    def from_raw(cls, calendar: DataFrame, listings: DataFrame) -> Market:
        """Create a market by parsing the raw calendar and listings."""
        return cls(typed_calendar(calendar), typed_listings(listings))

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Market:
        """Load the ``calendar`` and ``listings`` tables from a data directory."""
        return cls.from_raw(
            load(spark, data_dir, "calendar"), load(spark, data_dir, "listings")
        )

    def calendar_rows(self, *required: str) -> DataFrame:
        """Drop calendar rows missing a required value, and add ``year`` and ``month``."""
        return with_year_month(
            drop_missing(evaluate_once(self.calendar, *required), required)
        )

    def days(self, *attributes: str, required: Sequence[str | int] = ()) -> DataFrame:
        """Join the calendar to the given listing attributes.

        The column order is the calendar columns, ``id``, the attributes, ``year`` and ``month``.
        Rows missing a value in a ``required`` column, given by name or position, are dropped. Rows
        with no matching listing have a null ``id`` and null attributes.
        """
        output_cols = [*self.calendar.columns, "id", *attributes, *MONTH_COLUMNS]
        required_cols = [
            output_cols[col] if isinstance(col, int) else col for col in required
        ]
        calendar_df = self.calendar_rows(
            *(name for name in self.calendar.columns if name in required_cols)
        )
        joined_df = self.look_up(
            calendar_df, *attributes, how="inner" if "id" in required_cols else "left"
        )
        return drop_missing(
            select_columns(joined_df, output_cols),
            set(required_cols) - set(self.calendar.columns),
        )

    def priced_days(self, *attributes: str) -> DataFrame:
        """Return one row per priced day."""
        return self.days(*attributes, required=PRICED_DAY_REQUIRED_COLUMNS)

    def folded_prices(
        self,
        *attributes: str,
        per: Sequence[str] = (),
        values: Sequence[str] = ("price",),
    ) -> DataFrame:
        """Pre-aggregate priced days by listing and ``per``, then join the listing attributes.

        Use this instead of :meth:`priced_days` for any statistic derived from means and
        variances; see :mod:`hearthline.stats.moments`.
        """
        aggregated_df = fold(
            self.calendar_rows("date", "price"), ["listing_id", *per], values
        )
        return self.attach(aggregated_df, *attributes)

    def look_up(self, df: DataFrame, *attributes: str, how: str = "inner") -> DataFrame:
        """Join ``id`` and listing attributes to a DataFrame with the calendar's key skew."""
        return lookup_join(
            df, self._by_key(attributes), ["listing_id"], how, probe=self.calendar
        )

    def attach(self, aggregated_df: DataFrame, *attributes: str) -> DataFrame:
        """Inner join ``id`` and listing attributes to a DataFrame with few rows per listing."""
        return aggregated_df.join(self._by_key(attributes), "listing_id")

    def _by_key(self, attributes: Sequence[str]) -> DataFrame:
        return self.listings.select(F.col("id").alias("listing_id"), "id", *attributes)
