"""Rental tables updated incrementally from a stream of raw calendar rows or calendar changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from hearthline.functions.columns import columns
from hearthline.operators.rows import recode_values
from hearthline.rentals.fields import FLAG_LABELS, MONTH_COLUMNS
from hearthline.rentals.hosts import HOST_FLAG, with_host_type
from hearthline.rentals.market import (
    Market,
    day_count_aggregates,
    typed_calendar,
    with_booked_ratio,
)
from hearthline.rentals.reporting import PRICE_STATISTICS
from hearthline.rentals.upkeep import (
    CALENDAR_FEED,
    filter_invalid_dates,
    filter_valid_dates,
)
from hearthline.stats.moments import moments_to_weighted_rows, group_moments
from hearthline.streaming.operators import deduplicate_by_key
from hearthline.streaming.sinks import RunningStream, StreamOutput


def track_booked_ratios(calendar: DataFrame, output: StreamOutput) -> RunningStream:
    """Maintain ``booked_ratios``: booked and available day counts for every listing id seen."""
    ratios_df = with_booked_ratio(
        calendar.groupBy("listing_id").agg(*day_count_aggregates(calendar))
    )
    return output.upsert("booked_ratios", ratios_df, ["listing_id"])


def track_host_prices(
    calendar: DataFrame, listings: DataFrame, output: StreamOutput
) -> RunningStream:
    """Maintain ``monthly_host_prices``: price statistics per month and host type.

    Each micro-batch is pre-aggregated by listing and month before it is joined to the listings, so
    a hot listing cannot skew the join. The result is then merged with the stored statistics.
    """
    keys = [*MONTH_COLUMNS, "host_type"]
    renames = {
        "n": "priced_days",
        **{name: f"{name}_price" for name in PRICE_STATISTICS},
    }

    def merge_batch(stored_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
        market = Market.from_raw(batch_df, listings)
        prices_df = with_host_type(market.folded_prices(HOST_FLAG, per=MONTH_COLUMNS))
        if stored_df is not None:
            moments_df = stored_df.select(*keys, *renames.values()).toDF(
                *keys, *renames
            )
            previous_df = moments_to_weighted_rows(moments_df, "price", keys)
            prices_df = previous_df.unionByName(
                prices_df.select(columns(previous_df.columns))
            )
        return (
            group_moments(prices_df, "price", keys)
            .select(*keys, *renames)
            .withColumnsRenamed(renames)
        )

    return output.accumulate("monthly_host_prices", calendar, merge_batch)


def track_latest_days(updates: DataFrame, output: StreamOutput) -> RunningStream:
    """Maintain ``latest_days``: the latest state and change count of each updated day.

    Updates with an invalid date go to ``quarantine``. Both outputs are deduplicated by
    ``update_id``, so redelivered updates count once.
    """
    valid_df = typed_calendar(
        deduplicate_by_key(filter_valid_dates(updates), "update_id")
    )
    changes_df = recode_values(valid_df, FLAG_LABELS).withColumn("changes", lit(1))
    state_cols = [*CALENDAR_FEED.version, "available", "price"]
    aggregates = [F.max(struct(*state_cols))[name].alias(name) for name in state_cols]
    aggregates.append(F.sum("changes").alias("changes"))
    stream = output.merge("latest_days", changes_df, CALENDAR_FEED.keys, aggregates)
    invalid_df = deduplicate_by_key(filter_invalid_dates(updates), "update_id")
    return stream.without("changed_at").alongside(
        output.append("quarantine", invalid_df)
    )
