"""Listing popularity, measured by booked ratio.

``bookings`` has one row per listing with its booked ratio, so listings are weighted equally
regardless of how many calendar rows they have.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, row_number

from hearthline.functions.parsing import parse_money, parse_percent_points
from hearthline.functions.scalars import tag_by_membership
from hearthline.operators.aggregate import aggregate, group_by_non_null
from hearthline.operators.profile import distinct_values
from hearthline.operators.ranking import (
    RANKING_DECIMALS,
    rounded_sort_order,
    percent_of_total,
    top_k,
    with_rank,
)
from hearthline.operators.rows import drop_missing, filter_between
from hearthline.rentals.fields import MAIN_PROPERTY_TYPES, NEIGHBOURHOOD, RESPONSE_RATE
from hearthline.sources.tables import create_local_dataframe
from hearthline.stats.effects import AdditiveModel

RANKED_DIMENSIONS = ("property_type", "room_type", NEIGHBOURHOOD, "cancellation_policy")
NUMERIC_FACTORS = ("accommodates", "minimum_nights")
R_SQUARED_DECIMALS = 9
# Listings with a capacity or minimum stay at or above these thresholds are too rare to compare.
RARE_CAPACITY_THRESHOLD = 7
RARE_MINIMUM_NIGHTS_THRESHOLD = 100


def profile_booked_ratios(bookings: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``listings``, ``rated_listings`` (non-null ratio) and ``mean_ratio`` per group."""
    return group_by_non_null(bookings, *group_cols).agg(
        F.count("*").alias("listings"),
        F.count("booked_ratio").alias("rated_listings"),
        avg("booked_ratio").alias("mean_ratio"),
    )


def compute_mean_ratios(bookings: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``mean_ratio`` for each group with at least one non-null booked ratio."""
    return drop_missing(
        profile_booked_ratios(bookings, *group_cols).select(*group_cols, "mean_ratio"),
        ["mean_ratio"],
    )


def rankings(
    bookings: DataFrame, dimensions: Sequence[str] = RANKED_DIMENSIONS
) -> DataFrame:
    """Rank the levels of several string columns by descending mean booked ratio, in one pass."""
    unpivoted_df = bookings.unpivot(
        "booked_ratio", list(dimensions), "dimension", "level"
    )
    window = Window.partitionBy("dimension").orderBy(
        rounded_sort_order("mean_ratio", True), "level"
    )
    profile_df = profile_booked_ratios(unpivoted_df, "dimension", "level")
    return profile_df.withColumn("place", row_number().over(window))


def rank_property_types(bookings: DataFrame) -> DataFrame:
    """Rank property types from least to most booked, tagging each as ``main`` or ``other``."""
    tag = tag_by_membership(col("property_type"), MAIN_PROPERTY_TYPES, "main", "other")
    tagged_df = (
        profile_booked_ratios(bookings, "property_type")
        .drop("rated_listings")
        .withColumn("tag", tag)
    )
    return with_rank(tagged_df, rounded_sort_order("mean_ratio"), "property_type")


def rank_room_types(bookings: DataFrame) -> DataFrame:
    """Rank room types from least to most booked."""
    return with_rank(
        compute_mean_ratios(bookings, "room_type"),
        rounded_sort_order("mean_ratio"),
        "room_type",
    )


def neighbourhood_count(bookings: DataFrame) -> DataFrame:
    """Return one row with the number of distinct neighbourhoods, counting null as a value."""
    return distinct_values(bookings, NEIGHBOURHOOD).agg(
        F.count("*").alias("neighbourhoods")
    )


def top_neighbourhoods(bookings: DataFrame, count: int = 10) -> DataFrame:
    """Return the most booked neighbourhoods and their percentage of listings.

    The percentage is relative to all listings with a non-null neighbourhood.
    """
    neighbourhoods_df = profile_booked_ratios(bookings, NEIGHBOURHOOD).select(
        NEIGHBOURHOOD,
        (100 * col("mean_ratio")).alias("booked_pct"),
        percent_of_total("listings").alias("listing_pct"),
    )
    sort_order = rounded_sort_order(
        "booked_pct", descending=True, decimals=RANKING_DECIMALS - 2
    )
    return top_k(neighbourhoods_df, count, sort_order, NEIGHBOURHOOD)


def mean_ratio_by_response_rate(bookings: DataFrame) -> DataFrame:
    """Compute the mean booked ratio per host response rate, given as a raw string like ``96%``."""
    response_pct = parse_percent_points(col(RESPONSE_RATE))
    ratios_df = compute_mean_ratios(
        bookings.withColumn("response_pct", response_pct), "response_pct"
    )
    return ratios_df.select(
        "response_pct", (col("response_pct") / 100).alias("response_rate"), "mean_ratio"
    )


def mean_ratio_by_capacity(bookings: DataFrame) -> DataFrame:
    """Compute the mean booked ratio per guest capacity, excluding rare large capacities."""
    return compute_mean_ratios(
        filter_between(bookings, "accommodates", below=RARE_CAPACITY_THRESHOLD),
        "accommodates",
    )


def minimum_stay_points(bookings: DataFrame) -> DataFrame:
    """Return each listing's minimum stay and booked ratio, excluding rare long minimum stays."""
    filtered_df = filter_between(
        bookings, "minimum_nights", below=RARE_MINIMUM_NIGHTS_THRESHOLD
    )
    return filtered_df.select("id", "minimum_nights", "booked_ratio")


def minimum_stay_profile(bookings: DataFrame) -> DataFrame:
    """Compute the mean and distinct count of booked ratio and listed price per minimum stay.

    ``price`` must be the raw string column. Groups are ranked by ascending mean booked ratio.
    """
    parsed_df = bookings.withColumn("price", parse_money(col("price")))
    profile_df = aggregate(
        parsed_df, ["minimum_nights"], ["booked_ratio", "price"], ["mean", "nunique"]
    )
    return with_rank(
        profile_df, rounded_sort_order("mean_booked_ratio"), "minimum_nights"
    )


def compute_factor_r_squared(bookings: DataFrame) -> DataFrame:
    """Compute the booked ratio's R-squared with each factor alone, without it, and with all factors.

    Every model is fitted on the same ``n`` listings: those with a ratio and both numeric factors.
    """
    model = AdditiveModel(bookings, "booked_ratio", NUMERIC_FACTORS, RANKED_DIMENSIONS)
    factors = [*RANKED_DIMENSIONS, *NUMERIC_FACTORS]
    metric_cols = ["r_squared_alone", "r_squared_without", "r_squared_all"]
    rows = [
        (
            factor,
            model.n,
            *map(model.r_squared, ([factor], set(factors) - {factor}, factors)),
        )
        for factor in factors
    ]
    schema = ", ".join(
        ["factor string, n bigint", *(f"{name} double" for name in metric_cols)]
    )
    result_df = create_local_dataframe(bookings.sparkSession, rows, schema)
    return result_df.withColumns(
        {name: F.round(name, R_SQUARED_DECIMALS) for name in metric_cols}
    )
