"""Price aggregations.

``prices`` always holds priced days, row-level or pre-aggregated, and must include the columns that
each function refers to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring,
    when,
)

from hearthline.operators.aggregate import group_by_non_null
from hearthline.operators.ranking import percent_of_total, with_rank
from hearthline.operators.rows import deduplicate_with_counts, drop_missing
from hearthline.operators.skew import lookup_join
from hearthline.rentals.fields import MONTH_COLUMNS
from hearthline.rentals.market import CALENDAR_COLUMNS, Market
from hearthline.scratch import materialize
from hearthline.stats.moments import mean_of

# Standard room types, keyed by their column name in the daily pivot.
ROOM_TYPES = {
    "entire_home": "Entire home/apt",
    "private_room": "Private room",
    "shared_room": "Shared room",
}
# 2^12 registers per HyperLogLog sketch gives a relative standard error of 1.6%.
LISTING_SKETCH_PRECISION = 12


def _listings() -> Column:
    return count_distinct("listing_id").alias("listings")


def compute_mean_prices(prices: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``mean_price`` per group."""
    return group_by_non_null(prices, *group_cols).agg(
        mean_of(prices, "price").alias("mean_price")
    )


def compute_monthly_prices(prices: DataFrame, category_col: str) -> DataFrame:
    """Compute ``mean_price`` per month and category level."""
    return compute_mean_prices(prices, [*MONTH_COLUMNS, category_col])


def count_priced_listings(prices: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the distinct priced ``listings`` per group."""
    return group_by_non_null(prices, *group_cols).agg(_listings())


def profile_prices(prices: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``mean_price`` and the number of distinct priced ``listings`` per group."""
    return group_by_non_null(prices, *group_cols).agg(
        mean_of(prices, "price").alias("mean_price"), _listings()
    )


def property_type_shares(prices: DataFrame) -> DataFrame:
    """Rank property types by priced listing count, with each type's percentage of the total."""
    shares_df = count_priced_listings(prices, ["property_type"]).withColumn(
        "listing_pct", percent_of_total("listings")
    )
    return with_rank(shares_df, desc("listings"), "property_type")


def capacity_profile(prices: DataFrame) -> DataFrame:
    """Compute the priced listing count and mean price per guest capacity."""
    return profile_prices(prices, ["accommodates"]).select(
        "accommodates", "listings", "mean_price"
    )


def policy_profile(prices: DataFrame) -> DataFrame:
    """Compute each cancellation policy's monthly price profile and overall listing count."""
    policy_col = "cancellation_policy"
    totals_df = count_priced_listings(prices, [policy_col]).withColumnRenamed(
        "listings", "policy_listings"
    )
    monthly_df = profile_prices(prices, [*MONTH_COLUMNS, policy_col])
    return monthly_df.join(totals_df, policy_col).select(
        *monthly_df.columns, "policy_listings"
    )


def profile_daily_prices_by_property_type(prices: DataFrame) -> DataFrame:
    """Compute the daily price profile of each property type."""
    return profile_prices(prices, ["date", "property_type"])


def pivot_daily_prices_by_room_type(prices: DataFrame) -> DataFrame:
    """Pivot daily mean prices into one column per standard room type and one for all others."""
    room_type = col("room_type")
    conditions = {name: room_type == level for name, level in ROOM_TYPES.items()}
    conditions["other_rooms"] = ~room_type.isin(*ROOM_TYPES.values())
    mean_exprs = [
        mean_of(prices, when(condition, col("price"))).alias(name)
        for name, condition in conditions.items()
    ]
    return drop_missing(prices, ["room_type"]).groupBy("date").agg(*mean_exprs)


def approximate_listings_per_period(
    priced_days: DataFrame, category_col: str
) -> DataFrame:
    """Count exact ``priced_days`` and approximate distinct ``listings`` per period and category.

    The periods are each date, each month and ``all``. HyperLogLog sketches are built once per date
    and merged for the longer periods.
    """
    daily_df = group_by_non_null(priced_days, "date", category_col).agg(
        count("*").alias("priced_days"),
        hll_sketch_agg("listing_id", LISTING_SKETCH_PRECISION).alias("sketch"),
    )
    date_str = col("date").cast("string")
    return (
        daily_df.withColumn(
            "period", explode(array(date_str, substring(date_str, 1, 7), lit("all")))
        )
        .groupBy("period", category_col)
        .agg(
            F.sum("priced_days").alias("priced_days"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("listings"),
        )
    )


def compute_priced_day_self_join(market: Market) -> DataFrame:
    """What joining listing-days to the priced rows of the same day gives, with equal rows folded.

    ``joined_rows`` is a row's ``input_rows`` times the priced rows of its day. The pairs themselves
    are never made, since a day that is resent n times would give n squared of them.
    """
    join_keys = ["listing_id", "date"]
    days_df = market.days(required=["date", "id"]).select(*CALENDAR_COLUMNS)
    deduplicated_df = materialize(deduplicate_with_counts(days_df, "input_rows"))
    priced_counts_df = (
        drop_missing(deduplicated_df, ["price"])
        .groupBy(join_keys)
        .agg(F.sum("input_rows").alias("twins"))
    )
    joined_df = lookup_join(deduplicated_df, priced_counts_df, join_keys)
    return joined_df.withColumn("joined_rows", col("input_rows") * col("twins")).drop(
        "twins"
    )
