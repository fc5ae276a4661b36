"""Listing popularity queries based on the booked ratio: booked days / (booked + free days)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.jobs.rental_models import analyze_booking_drivers
from hearthline.rentals import popularity
from hearthline.rentals.fields import MONEY_COLUMNS, RESPONSE_RATE
from hearthline.rentals.market import bookings, typed_listings
from hearthline.sources.datasets import load_tables


def _load_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings(**load_tables(spark, data_dir, "calendar", "listings"))


def booked_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's booked days, free days, booked ratio, prices and response rate."""
    output_columns = [
        "id",
        "booked_days",
        "free_days",
        "booked_ratio",
        *MONEY_COLUMNS,
        RESPONSE_RATE,
    ]
    return typed_listings(_load_bookings(spark, data_dir).select(output_columns))


def popularity_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank property types by ascending mean booked ratio, with counts and a main/other tag."""
    return popularity.rank_property_types(_load_bookings(spark, data_dir))


def popularity_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank room types by ascending mean booked ratio."""
    return popularity.rank_room_types(_load_bookings(spark, data_dir))


def top_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten neighbourhoods by mean booked ratio, with their share of all listings."""
    return popularity.top_neighbourhoods(_load_bookings(spark, data_dir))


def popularity_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean booked ratio by cancellation policy."""
    return popularity.compute_mean_ratios(
        _load_bookings(spark, data_dir), "cancellation_policy"
    )


def popularity_by_response_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean booked ratio by host response rate."""
    return popularity.mean_ratio_by_response_rate(_load_bookings(spark, data_dir))


def popularity_by_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean booked ratio by capacity, for capacities below seven guests."""
    return popularity.mean_ratio_by_capacity(_load_bookings(spark, data_dir))


def min_nights_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's minimum stay and booked ratio, for minimum stays under 100 nights."""
    return popularity.minimum_stay_points(_load_bookings(spark, data_dir))


def min_nights_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and distinct count of booked ratio and listed price by minimum stay."""
    return popularity.minimum_stay_profile(_load_bookings(spark, data_dir))


def booking_drivers_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the booked ratio variance each listing feature explains, alone and incrementally."""
    return analyze_booking_drivers(
        **load_tables(spark, data_dir, "calendar", "listings"), output=output
    )
