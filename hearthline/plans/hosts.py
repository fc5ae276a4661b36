"""Queries comparing the prices and booking rates of superhosts and regular hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.jobs.rental_models import analyze_host_earnings
from hearthline.rentals import hosts
from hearthline.rentals.fields import MONTH_COLUMNS
from hearthline.rentals.hosts import HOST_FLAG
from hearthline.rentals.market import Market
from hearthline.sources.datasets import load_tables
from hearthline.sources.reports import ReportFolder


def host_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host type's share of priced listings."""
    return hosts.host_type_shares(Market.load(spark, data_dir).folded_prices(HOST_FLAG))


def monthly_price_by_host_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return monthly mean prices per host type, and write them in long and wide format."""
    prices_df = Market.load(spark, data_dir).folded_prices(HOST_FLAG, per=MONTH_COLUMNS)
    return ReportFolder(spark, output).write_long_and_wide(
        "monthly_host_type",
        hosts.monthly_host_prices(prices_df),
        MONTH_COLUMNS,
        "host_type",
    )


def price_by_property_and_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly mean prices for houses and apartments, pivoted by property and host type."""
    prices_df = Market.load(spark, data_dir).folded_prices(
        "property_type", HOST_FLAG, per=MONTH_COLUMNS
    )
    return hosts.pivot_prices_by_property_and_host(prices_df)


def booked_pct_by_host_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly percentage of booked days for each host type."""
    return hosts.compute_booked_percentages(Market.load(spark, data_dir))


def host_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price summary statistics per host type, including exact quartiles."""
    return hosts.summarize_prices_by_host_type(
        Market.load(spark, data_dir).priced_days(HOST_FLAG)
    )


def host_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density estimates of superhost and regular host prices."""
    return hosts.estimate_price_densities(
        Market.load(spark, data_dir).priced_days(HOST_FLAG)
    )


def host_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean prices of superhosts and regular hosts, with a t-test of the difference."""
    return hosts.run_price_t_test(Market.load(spark, data_dir).folded_prices(HOST_FLAG))


def host_price_ttest_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test of superhost versus regular host prices for each property type and month."""
    prices_df = Market.load(spark, data_dir).folded_prices(
        "property_type", HOST_FLAG, per=MONTH_COLUMNS
    )
    return hosts.run_segment_price_t_tests(prices_df)


def host_earnings_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare annual listing earnings by host type, estimated from price and booking rate."""
    return analyze_host_earnings(
        **load_tables(spark, data_dir, "calendar", "listings"), output=output
    )
