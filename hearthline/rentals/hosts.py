"""Compare superhosts with regular hosts.

The ``prices`` arguments are listing-days with a price and a ``host_is_superhost`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnotnull, least, nullifzero, when

from hearthline.functions.scalars import share_of_total, recode
from hearthline.operators.aggregate import pivot_wider
from hearthline.operators.joins import join_aggregates
from hearthline.operators.ranking import percent_of_total
from hearthline.operators.rows import filter_by_values
from hearthline.rentals.fields import (
    BOOKED,
    FLAG_LABELS,
    FREE,
    MONTH_COLUMNS,
    REGULAR,
    SUPERHOST,
)
from hearthline.rentals.market import Market, day_count_aggregates, with_booked_ratio
from hearthline.rentals.prices import (
    count_priced_listings,
    compute_mean_prices,
    compute_monthly_prices,
)
from hearthline.rentals.reporting import rename_price_statistics, round_p_values
from hearthline.stats.distribution import Distribution
from hearthline.stats.ttest import two_sample_t_test

HOST_FLAG = "host_is_superhost"
HOST_TYPES = {"superhost": SUPERHOST, "regular": REGULAR}
COMPARED_PROPERTY_TYPES = ("Apartment", "House")
NIGHTS_PER_YEAR = 365

# Densities below this are reported as 0.
NEGLIGIBLE_DENSITY = 1e-12


def with_host_type(df: DataFrame) -> DataFrame:
    """Add a ``host_type`` column: ``superhost``, ``regular``, or the raw flag if unrecognized."""
    return df.withColumn("host_type", recode(col(HOST_FLAG), FLAG_LABELS[HOST_FLAG]))


def filter_known_host_types(df: DataFrame) -> DataFrame:
    """Keep only the rows flagged as superhost or regular host."""
    return filter_by_values(df, HOST_FLAG, HOST_TYPES.values())


def host_type_shares(prices: DataFrame) -> DataFrame:
    """Count priced listings per host type, with the percentage of the total to two decimals."""
    counts = count_priced_listings(with_host_type(prices), ["host_type"])
    return counts.withColumn("host_pct", percent_of_total("listings", decimals=2))


def monthly_host_prices(prices: DataFrame) -> DataFrame:
    """Compute the mean price per month and host type."""
    return compute_monthly_prices(with_host_type(prices), "host_type")


def pivot_prices_by_property_and_host(prices: DataFrame) -> DataFrame:
    """Pivot monthly mean apartment and house prices into one column per property and host type."""
    pivot_columns = ["property_type", HOST_FLAG]
    filtered_df = filter_by_values(
        filter_known_host_types(prices), "property_type", COMPARED_PROPERTY_TYPES
    )
    pivot_values = {
        f"{property_type.lower()}_{host_type}": (property_type, HOST_TYPES[host_type])
        for property_type, host_type in product(
            COMPARED_PROPERTY_TYPES, sorted(HOST_TYPES)
        )
    }
    return pivot_wider(
        compute_mean_prices(filtered_df, [*MONTH_COLUMNS, *pivot_columns]),
        MONTH_COLUMNS,
        pivot_columns,
        "mean_price",
        pivot_values,
    )


def compute_booked_percentages(market: Market) -> DataFrame:
    """Compute booked days, free days and the booked percentage per month and host type.

    Days without a price are included. A combination with no days has a null count, and any
    percentage that depends on that count is also null.
    """
    days = filter_by_values(market.calendar_rows("date"), "available", (BOOKED, FREE))
    listing_counts = days.groupBy("listing_id", *MONTH_COLUMNS).agg(
        *day_count_aggregates(days)
    )
    count_exprs, percent_exprs = [], {}
    for host_type, flag in sorted(HOST_TYPES.items()):
        for status in ("booked", "free"):
            host_type_days = when(col(HOST_FLAG) == flag, nullifzero(f"{status}_days"))
            count_exprs.append(F.sum(host_type_days).alias(f"{host_type}_{status}"))
        booked = col(f"{host_type}_booked")
        free = col(f"{host_type}_free")
        percent_exprs[f"{host_type}_booked_pct"] = 100 * share_of_total(booked, free)
    known_hosts_df = filter_known_host_types(market.attach(listing_counts, HOST_FLAG))
    return (
        known_hosts_df.groupBy(*MONTH_COLUMNS)
        .agg(*count_exprs)
        .withColumns(percent_exprs)
    )


def summarize_prices_by_host_type(priced_days: DataFrame) -> DataFrame:
    """Compute price count, mean, standard deviation, min, max and exact quartiles per host type."""
    distribution = Distribution(with_host_type(priced_days), "price", ["host_type"])
    return rename_price_statistics(distribution.describe())


def estimate_price_densities(priced_days: DataFrame) -> DataFrame:
    """Estimate the smoothed price density for superhosts and for regular hosts."""
    distribution = Distribution(
        with_host_type(filter_known_host_types(priced_days)), "price", ["host_type"]
    )
    density = col("density")
    return distribution.density().withColumn(
        "density", when(density < NEGLIGIBLE_DENSITY, 0.0).otherwise(density)
    )


def run_price_t_test(prices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run a two-sample t-test of superhost and regular host prices, overall or per group."""
    results = two_sample_t_test(prices, "price", HOST_FLAG, HOST_TYPES, by)
    column_mapping = {f"{host_type}_n": f"{host_type}_days" for host_type in HOST_TYPES}
    return round_p_values(results.withColumnsRenamed(column_mapping))


def run_segment_price_t_tests(prices: DataFrame) -> DataFrame:
    """Run :func:`run_price_t_test` per property type and month.

    Segments with fewer than two prices for either host type are excluded.
    """
    results = run_price_t_test(prices, ["property_type", *MONTH_COLUMNS])
    valid_results = results.where(least("superhost_days", "regular_days") >= 2)
    return valid_results.drop("superhost_mean", "regular_mean")


def earnings(market: Market) -> DataFrame:
    """Estimate each listing's annual ``earnings`` as nights per year * booked ratio * mean price.

    Listings with no priced days fall back to their base price. Unknown values are null.
    """
    mean_calendar_price = avg(when(isnotnull("date"), col("price"))).alias("asked")
    listing_stats = join_aggregates(
        market.listings,
        market.calendar,
        {"id": "listing_id"},
        *day_count_aggregates(market.calendar),
        mean_calendar_price,
    )
    price = coalesce("asked", "price")
    return with_host_type(with_booked_ratio(listing_stats)).select(
        "id",
        HOST_FLAG,
        "host_type",
        "booked_ratio",
        price.alias("mean_price"),
        (NIGHTS_PER_YEAR * col("booked_ratio") * price).alias("earnings"),
    )


def run_earnings_t_test(listing_earnings: DataFrame) -> DataFrame:
    """Run a two-sample t-test of :func:`earnings` for superhost and regular host listings."""
    result = two_sample_t_test(listing_earnings, "earnings", HOST_FLAG, HOST_TYPES)
    column_mapping = {
        f"{host_type}_n": f"{host_type}_listings" for host_type in HOST_TYPES
    }
    return round_p_values(result.withColumnsRenamed(column_mapping))
