"""Profiling, aggregation and pivot queries built on the generic operators."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthline.operators import profile
from hearthline.operators.aggregate import aggregate, pivot_table
from hearthline.operators.ranking import percent_of_total
from hearthline.operators.rows import deduplicate_with_counts, recode_values
from hearthline.rentals.fields import FLAG_LABELS, MONTH_COLUMNS, NEIGHBOURHOOD
from hearthline.rentals.hosts import HOST_FLAG, HOST_TYPES, with_host_type
from hearthline.rentals.market import Market, typed_listings
from hearthline.rentals.prices import count_priced_listings
from hearthline.rentals.reporting import rename_price_statistics
from hearthline.sources.datasets import load
from hearthline.stats.distribution import Distribution
from hearthline.stats.moments import group_moments, mean_of
from hearthline.stats.ttest import two_sample_t_test


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_listings(load(spark, data_dir, "listings"))


def _pivot_monthly_mean_prices(prices_df: DataFrame, pivot_col: str) -> DataFrame:
    return pivot_table(
        prices_df,
        MONTH_COLUMNS,
        [pivot_col],
        "price",
        ("mean", partial(mean_of, prices_df)),
    )


def message_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of missing values in each column of the messages table."""
    return profile.profile_missing_values(load(spark, data_dir, "messages"))


def distinct_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct listing neighbourhoods, including null if any listing has none."""
    return profile.distinct_values(load(spark, data_dir, "listings"), NEIGHBOURHOOD)


def redelivered_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate calendar updates and the listing days with multiple distinct updates."""
    updates_df = load(spark, data_dir, "calendar_updates")
    return profile.profile_duplicates(updates_df, ["listing_id", "date"])


def rating_by_host_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean listing review score per host type."""
    listings_df = with_host_type(_listings(spark, data_dir))
    return aggregate(listings_df, ["host_type"], ["review_scores_rating"], ["mean"])


def hosts_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct hosts per neighbourhood."""
    return aggregate(
        _listings(spark, data_dir), [NEIGHBOURHOOD], ["host_id"], ["nunique"]
    )


def days_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calendar rows per availability flag, including rows without a price."""
    return aggregate(
        load(spark, data_dir, "calendar"), ["available"], ["price"], ["len"]
    )


def price_range_by_host_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum nightly price per host type."""
    prices_df = with_host_type(Market.load(spark, data_dir).folded_prices(HOST_FLAG))
    moments_df = group_moments(prices_df, "price", ["host_type"])
    return rename_price_statistics(moments_df.select("host_type", "mean", "min", "max"))


def fees_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and distinct count of cleaning and extra-guest fees per room type."""
    fee_cols = ["cleaning_fee", "extra_people"]
    return aggregate(
        _listings(spark, data_dir), ["room_type"], fee_cols, ["mean", "nunique"]
    )


def room_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of listings per room type, excluding null room types."""
    counts_df = aggregate(_listings(spark, data_dir), ["room_type"], ["id"], ["len"])
    return counts_df.toDF("room_type", "listings").withColumn(
        "pct", percent_of_total("listings")
    )


def price_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly mean prices, pivoted by cancellation policy."""
    prices_df = Market.load(spark, data_dir).folded_prices(
        "cancellation_policy", per=MONTH_COLUMNS
    )
    return _pivot_monthly_mean_prices(prices_df, "cancellation_policy")


def listings_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct priced listings per month, pivoted by cancellation policy."""
    prices_df = Market.load(spark, data_dir).folded_prices(
        "cancellation_policy", per=MONTH_COLUMNS
    )
    return pivot_table(
        prices_df, MONTH_COLUMNS, ["cancellation_policy"], "listing_id", "nunique"
    )


def policy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct priced listings per cancellation policy, in long format."""
    prices_df = Market.load(spark, data_dir).folded_prices("cancellation_policy")
    return count_priced_listings(prices_df, ["cancellation_policy"])


def day_states_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booked and free calendar rows per listing ID, with null in place of zero."""
    pivot_values = {
        label: [flag] for flag, label in sorted(FLAG_LABELS["available"].items())
    }
    calendar_df = load(spark, data_dir, "calendar")
    return pivot_table(
        calendar_df, ["listing_id"], ["available"], "price", "len", pivot_values
    )


def day_states_by_host_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calendar rows per month, pivoted by host type and availability."""
    market = Market.load(spark, data_dir)
    counts_df = deduplicate_with_counts(
        market.calendar_rows("date").select("listing_id", *MONTH_COLUMNS, "available")
    )
    labelled_df = recode_values(market.attach(counts_df, HOST_FLAG), FLAG_LABELS)
    return pivot_table(
        labelled_df, MONTH_COLUMNS, [HOST_FLAG, "available"], "copies", "sum"
    )


def price_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean prices, pivoted by property type."""
    priced_days_df = Market.load(spark, data_dir).priced_days("property_type")
    return pivot_table(priced_days_df, ["date"], ["property_type"], "price")


def listings_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct priced listings per day, pivoted by property type."""
    priced_days_df = Market.load(spark, data_dir).priced_days("property_type")
    return pivot_table(
        priced_days_df, ["date"], ["property_type"], "listing_id", "nunique"
    )


def price_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean prices, pivoted by the room types present in the data."""
    priced_days_df = Market.load(spark, data_dir).priced_days("room_type")
    return pivot_table(priced_days_df, ["date"], ["room_type"], "price")


def price_by_host_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly mean prices, pivoted by host type."""
    prices_df = Market.load(spark, data_dir).folded_prices(HOST_FLAG, per=MONTH_COLUMNS)
    return _pivot_monthly_mean_prices(with_host_type(prices_df), "host_type")


def overall_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of nightly prices."""
    return Distribution(Market.load(spark, data_dir).priced_days(), "price").describe()


def overall_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of all nightly prices."""
    return Distribution(Market.load(spark, data_dir).priced_days(), "price").density()


def rating_gap_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sample t-test on the listing review scores of superhosts and regular hosts."""
    listings_df = _listings(spark, data_dir)
    return two_sample_t_test(listings_df, "review_scores_rating", HOST_FLAG, HOST_TYPES)
