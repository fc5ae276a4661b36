"""Nightly prices by time, property type, room type, capacity and cancellation policy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.operators.aggregate import Aggregate, aggregate
from hearthline.operators.indicators import (
    collect_levels,
    describe_levels,
    with_indicators,
)
from hearthline.operators.rows import recode_values
from hearthline.rentals import prices
from hearthline.rentals.cleaning import drop_unused_columns
from hearthline.rentals.fields import (
    DAY_CATEGORICAL_COLUMNS,
    FLAG_LABELS,
    LISTING_CATEGORICAL_COLUMNS,
    MONTH_COLUMNS,
    NEIGHBOURHOOD,
)
from hearthline.rentals.market import PRICED_DAY_REQUIRED_COLUMNS, Market
from hearthline.rentals.reporting import rename_price_statistics
from hearthline.scratch import materialize
from hearthline.sources.reports import ReportFolder
from hearthline.stats.distribution import Distribution, approximate_quartiles
from hearthline.stats.moments import WEIGHT_COL

PRICE_RANGE: Aggregate = ("range", lambda column: F.max(column) - F.min(column))


def priced_days(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str | int] = PRICED_DAY_REQUIRED_COLUMNS,
) -> DataFrame:
    """The listing-days on which all price statistics rest.

    ``required`` chooses the columns that must have a value, as in :meth:`Market.days`.
    """
    attributes = [
        "host_is_superhost",
        "property_type",
        "room_type",
        "cancellation_policy",
        "accommodates",
        "bedrooms",
    ]
    days_df = Market.load(spark, data_dir).days(*attributes, required=required)
    recoded_df = recode_values(days_df, FLAG_LABELS)
    return recoded_df.select(
        "listing_id", "date", *MONTH_COLUMNS, "available", "price", *attributes
    )


def priced_day_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """How listing-days multiply when each is paired with the priced rows of its own day."""
    return prices.compute_priced_day_self_join(Market.load(spark, data_dir))


def priced_day_indicators(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the one-hot encoded priced days and return a summary of the indicator columns."""
    reports = ReportFolder(spark, output)
    market = Market.load(spark, data_dir)
    aggregated_df = recode_values(
        market.folded_prices(*LISTING_CATEGORICAL_COLUMNS, per=["available"]),
        FLAG_LABELS,
    )
    levels_df = reports.write(
        "indicators",
        describe_levels(aggregated_df, DAY_CATEGORICAL_COLUMNS, WEIGHT_COL),
    )
    attributes = drop_unused_columns(market.listings).drop("id").columns
    days_df = recode_values(market.priced_days(*attributes), FLAG_LABELS)
    reports.write(
        "encoded_days",
        with_indicators(days_df, collect_levels(levels_df), DAY_CATEGORICAL_COLUMNS),
    )
    return levels_df


def custom_aggregate_table(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = (NEIGHBOURHOOD, "room_type"),
    values: Sequence[str] = ("price",),
    aggregates: Sequence[Aggregate] = (
        "len",
        "nunique",
        "mean",
        "min",
        "max",
        PRICE_RANGE,
    ),
) -> DataFrame:
    """Apply built-in or custom aggregates to the calendar rows that have a matching listing."""
    market = Market.load(spark, data_dir)
    day_columns = (*market.calendar.columns, *MONTH_COLUMNS, "id")
    attributes = dict.fromkeys(
        name for name in (*by, *values) if name not in day_columns
    )
    return aggregate(market.days(*attributes, required=["id"]), by, values, aggregates)


def _write_monthly_mean_prices(
    market: Market, category_col: str, reports: ReportFolder
) -> DataFrame:
    means_df = prices.compute_monthly_prices(
        market.folded_prices(category_col, per=MONTH_COLUMNS), category_col
    )
    return reports.write_long_and_wide(
        f"monthly_{category_col}", means_df, MONTH_COLUMNS, category_col
    )


def monthly_price_by_property_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute monthly mean price by property type and write it in long and wide formats."""
    market = Market.load(spark, data_dir)
    return _write_monthly_mean_prices(
        market, "property_type", ReportFolder(spark, output)
    )


def monthly_price_by_room_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute monthly mean price by room type and write it in long and wide formats."""
    return _write_monthly_mean_prices(
        Market.load(spark, data_dir), "room_type", ReportFolder(spark, output)
    )


def daily_property_type_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily mean price and priced listing count by property type in long and wide formats."""
    profile_df = prices.profile_daily_prices_by_property_type(
        Market.load(spark, data_dir).priced_days("property_type")
    )
    reports = ReportFolder(spark, output)
    return reports.write_long_and_wide(
        "daily_property_type", profile_df, ["date"], "property_type"
    )


def daily_price_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily mean prices into one column per standard room type, plus one for other types."""
    return prices.pivot_daily_prices_by_room_type(
        Market.load(spark, data_dir).priced_days("room_type")
    )


def property_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank property types by descending priced listing count, with their share of the total."""
    return prices.property_type_shares(
        Market.load(spark, data_dir).folded_prices("property_type")
    )


def listings_by_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count priced listings by review score."""
    score_col = "review_scores_rating"
    return prices.count_priced_listings(
        Market.load(spark, data_dir).folded_prices(score_col), [score_col]
    )


def capacity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing count and mean price by guest capacity."""
    return prices.capacity_profile(
        Market.load(spark, data_dir).folded_prices("accommodates")
    )


def cancellation_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly mean price and priced listing count by policy (long and wide), plus totals."""
    reports = ReportFolder(spark, output)
    policy_col = "cancellation_policy"
    aggregated_df = materialize(
        Market.load(spark, data_dir).folded_prices(policy_col, per=MONTH_COLUMNS)
    )
    profile_df = reports.write_long_and_wide(
        "monthly_policy",
        prices.policy_profile(aggregated_df),
        MONTH_COLUMNS,
        policy_col,
        ["mean_price", "listings"],
    )
    reports.write(
        "policy_listings", profile_df.select(policy_col, "policy_listings").distinct()
    )
    return profile_df


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max and approximate quartiles of price by neighbourhood and room type."""
    group_columns = [NEIGHBOURHOOD, "room_type"]
    days_df = Market.load(spark, data_dir).priced_days(*group_columns)
    return rename_price_statistics(
        approximate_quartiles(days_df, "price", group_columns)
    )


def approx_daily_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct priced listings by property type per day, per month and overall."""
    days_df = Market.load(spark, data_dir).priced_days("property_type")
    return prices.approximate_listings_per_period(days_df, "property_type")


def approx_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a binned price density estimate by property type and month, accurate to 1%."""
    days_df = Market.load(spark, data_dir).priced_days("property_type")
    return Distribution(days_df, "price", ["property_type", *MONTH_COLUMNS]).density(
        binned=True
    )
