"""Tests for scans, shuffles and Python UDFs in physical plans, assuming large input tables."""

import re

import pytest

from hearthline.plans import data_quality, hosts, labels, popularity, prices, uploads
from hearthline.plans import price_models as models
from hearthline.plans import text_features as features
from tests.support import get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange (?:hash|range|Single|Round)", plan))


@pytest.mark.parametrize(
    "query",
    [
        popularity.top_neighbourhoods,
        prices.priced_days,
        prices.approx_daily_listings,
        hosts.host_price_ttest_by_segment,
        models.strong_correlations,
        data_quality.schema_profile,
        features.normalized_message_tokens,
        labels.subset_accuracy_by_genre,
        uploads.csv_schema_inference,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, tiny_dir, no_broadcast, query
):
    assert not re.search(
        "Python|Arrow|Cartesian|Broadcast", get_physical_plan(query(spark, tiny_dir))
    )


def test_unused_columns_are_pruned_from_scan(spark, tiny_dir):
    plan = get_physical_plan(popularity.min_nights_points(spark, tiny_dir))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert sorted(read_schemas) == [
        "id:bigint,minimum_nights:bigint",
        "listing_id:bigint,available:string",
    ]


def test_filters_are_pushed_down_to_scan(spark, tiny_dir):
    assert "LessThan(accommodates,7)" in get_physical_plan(
        popularity.popularity_by_capacity(spark, tiny_dir)
    )


@pytest.mark.parametrize(
    "query",
    [popularity.booked_ratio, prices.capacity_profile, models.strong_correlations],
)
def test_calendar_is_scanned_once_and_aggregated_before_any_shuffle(
    spark, tiny_dir, no_broadcast, query
):
    plan_above_scan, _ = get_physical_plan(query(spark, tiny_dir)).split(
        "FileScan parquet [listing_id"
    )
    assert plan_above_scan.rindex(
        "HashAggregate(keys=[listing_id"
    ) > plan_above_scan.rindex("Exchange")


def test_dates_and_prices_are_parsed_once(spark, tiny_dir):
    assert get_physical_plan(prices.priced_days(spark, tiny_dir)).count("RLIKE") == 2


def test_listing_skewed_by_duplicate_calendar_rows_is_salted(
    spark, small_dir, no_broadcast
):
    assert "_salt" in get_physical_plan(prices.priced_days(spark, small_dir))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (uploads.csv_upload_audit, 0),
        (prices.priced_days, 0),
        (features.message_ngram_counts, 2),
        (features.normalized_message_tokens, 2),
    ],
)
def test_exploded_rows_are_not_shuffled(spark, tiny_dir, query, expected):
    assert count_shuffles(get_physical_plan(query(spark, tiny_dir))) == expected
