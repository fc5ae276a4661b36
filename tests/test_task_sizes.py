"""Test that large tables get more partitions without changing results. All data is synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from hearthline.jobs.rental_inputs import RentalInputs
from hearthline.jobs.rental_studies import REPORT_TABLES
from hearthline.operators import sizing
from hearthline.operators.joins import drop_sparse_columns_and_join
from hearthline.operators.skew import JOIN_TYPES, skew_join
from hearthline.plans import prices, text_features
from hearthline.rentals.market import Market
from hearthline.rentals.price_models import DAY_SORT_COLUMNS, get_weighted_days
from hearthline.rentals.upkeep import CALENDAR_FEED
from hearthline.sources.csv_files import write_csv
from hearthline.sources.datasets import load
from hearthline.stats.moments import WEIGHT_COL
from hearthline.stats.residuals import residual_diagnostics
from tests.support import assert_same_rows, configured, get_physical_plan, collect_rows


@pytest.fixture
def short_tasks(spark, monkeypatch):
    """Simulate large tables: target 500 rows per task and disable automatic broadcast joins."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
    }
    return configured(spark, spark_conf)


@pytest.fixture(scope="module")
def texts_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("texts")
    # Generate synthetic messages.
    message_expr = "concat('aa bb aa w', id % 7, ' v', id) AS message"
    spark.range(300).selectExpr("id % 290 AS id", message_expr).write.parquet(
        f"{data_dir}/messages.parquet"
    )
    return str(data_dir)


def get_fixed_partition_counts(df) -> list[int]:
    """Return the partition count of each shuffle that AQE cannot coalesce, last shuffle first."""
    return list(
        map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df)))
    )


def test_document_partitions_scale_with_term_count(spark, texts_dir, short_tasks):
    expected = collect_rows(text_features.message_ngram_counts(spark, texts_dir))
    with short_tasks:
        counts_df = text_features.message_ngram_counts(spark, texts_dir)
        assert get_fixed_partition_counts(counts_df) == [30]
        assert_same_rows(counts_df, expected)


@pytest.fixture(scope="module")
def rentals_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("rentals")
    spark.range(0, 4000, 1, 2).selectExpr(
        "id * 7 % 41 AS listing_id",
        "string(date_add(DATE '2024-01-01', int(id % 90))) AS date",
        "if(id % 3 = 0, 't', 'f') AS available",
        "concat('$', 50 + id % 9, '.00') AS price",
    ).write.parquet(f"{data_dir}/calendar.parquet")
    categorical_columns = (
        "host_is_superhost",
        "property_type",
        "room_type",
        "cancellation_policy",
        "neighbourhood_cleansed",
    )
    category_exprs = (f"string(id % 3) AS {name}" for name in categorical_columns)
    listings = spark.range(40).selectExpr(
        "id", "id % 5 accommodates", "1D bedrooms", *category_exprs
    )
    listings.write.parquet(f"{data_dir}/listings.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("how", "match_nulls"),
    [*((how, True) for how in JOIN_TYPES), ("full", False), ("anti", False)],
)
def test_large_joins_scale_partitions_and_shuffle_each_side_once(
    spark, short_tasks, how, match_nulls
):
    left = spark.range(4000).selectExpr(
        "if(id % 2 = 0, 7, nullif(id % 97, 1)) AS key", "id AS a"
    )
    right = spark.range(200).selectExpr("int(nullif(id % 110, 3)) AS key", "id AS b")
    expected = collect_rows(
        skew_join(left, right, ["key"], how, match_nulls, skewed="neither")
    )
    with short_tasks:
        joined_df = skew_join(left, right, ["key"], how, match_nulls, skewed="left")
        assert min(get_fixed_partition_counts(joined_df)) > 4
        assert get_physical_plan(joined_df).count("Exchange") == 2
        assert_same_rows(joined_df, expected)


def test_custom_aggregate_join_scales_partitions(spark, rentals_dir, short_tasks):
    expected = collect_rows(prices.custom_aggregate_table(spark, rentals_dir))
    with short_tasks:
        agg_df = prices.custom_aggregate_table(spark, rentals_dir)
        assert min(get_fixed_partition_counts(agg_df)) > 4
        assert_same_rows(agg_df, expected)


def test_priced_days_join_scales_partitions(spark, rentals_dir, short_tasks):
    expected = collect_rows(prices.priced_days(spark, rentals_dir))
    with short_tasks:
        days_df = prices.priced_days(spark, rentals_dir)
        assert min(get_fixed_partition_counts(days_df)) > 4
        assert_same_rows(days_df, expected)


def test_monthly_calendar_aggregation_scales_partitions(
    spark, rentals_dir, short_tasks, tmp_path
):
    for name in ("calendar", "listings"):
        write_csv(load(spark, rentals_dir, name), f"{tmp_path}/{name}")
    with short_tasks:
        monthly_df = RentalInputs.read(
            spark, f"{tmp_path}/calendar", f"{tmp_path}/listings"
        ).monthly
    assert len(monthly_df.inputFiles()) == 8
    weights = [row[0] for row in collect_rows(monthly_df.select(WEIGHT_COL))]
    assert (len(weights), sum(weights)) == (41 * 3 * 2, 4000)


def test_large_table_is_written_in_key_order(spark, rentals_dir, short_tasks, tmp_path):
    calendar_df = load(spark, rentals_dir, "calendar")
    table = CALENDAR_FEED.open(spark, str(tmp_path))
    changes_df = spark.range(0).selectExpr("now() AS changed_at", "id AS update_id")
    with short_tasks:
        CALENDAR_FEED.store(table, calendar_df, changes_df)
    part_files = sorted(tmp_path.glob("*/part-*"))
    stored_rows = [
        row[:4] for file in part_files for row in collect_rows(pq.read_table(file))
    ]
    assert len(part_files) == 8
    assert stored_rows == sorted(set(collect_rows(calendar_df)))


def test_day_counts_and_residual_sort_scale_partitions(spark, rentals_dir, short_tasks):
    def compute_diagnostics():
        days_df = get_weighted_days(Market.load(spark, rentals_dir), ["accommodates"])
        return residual_diagnostics(days_df, days_df["price"] - 54, DAY_SORT_COLUMNS)

    expected = collect_rows(compute_diagnostics())
    with short_tasks:
        actual = compute_diagnostics()
        assert (
            len(get_fixed_partition_counts(actual)) == 4
            and min(get_fixed_partition_counts(actual)) > 4
        )
        assert_same_rows(actual, expected)


def test_daily_listing_report_scales_partitions(spark, rentals_dir, short_tasks):
    class StubStudy:
        priced_days = Market.load(spark, rentals_dir).priced_days("property_type")

    expected = collect_rows(REPORT_TABLES["daily_property_types"](StubStudy))
    with short_tasks:
        daily_df = REPORT_TABLES["daily_property_types"](StubStudy)
        assert get_fixed_partition_counts(daily_df) == [8]
        assert_same_rows(daily_df, expected)


def test_tfidf_normalization_scales_partitions(spark, texts_dir, short_tasks):
    expected = collect_rows(text_features.message_tfidf(spark, texts_dir))
    with short_tasks:
        tfidf_df = text_features.message_tfidf(spark, texts_dir)
        assert (
            re.search(r"Exchange.*", get_physical_plan(tfidf_df))[0].count(
                ", 3), REPARTITION_BY_NUM"
            )
            == 1
        )
        assert_same_rows(tfidf_df, expected)


def test_approx_quartiles_join_scales_partitions(spark, rentals_dir, short_tasks):
    exact_columns = "room_type", "n", "min_price", "max_price"
    expected = collect_rows(
        prices.approx_price_quartiles(spark, rentals_dir).select(*exact_columns)
    )
    with short_tasks:
        quartiles_df = prices.approx_price_quartiles(spark, rentals_dir)
        assert min(get_fixed_partition_counts(quartiles_df)) > 4
        assert_same_rows(quartiles_df.select(*exact_columns), expected)


def test_pruned_join_sorts_on_single_bigint_key(spark, rentals_dir, short_tasks):
    input_dfs = [load(spark, rentals_dir, name) for name in ("calendar", "listings")]
    expected = collect_rows(
        drop_sparse_columns_and_join(*input_dfs, {"listing_id": "id"})
    )
    with short_tasks:
        joined_df = drop_sparse_columns_and_join(*input_dfs, {"listing_id": "id"})
        assert re.search(
            r"Sort \[_left_route#\d+L ASC NULLS FIRST\]", get_physical_plan(joined_df)
        )
        assert_same_rows(joined_df, expected)


def test_large_join_side_has_no_explode_or_hash_column_before_shuffle(
    spark, short_tasks
):
    days_df = spark.range(6000).selectExpr(
        "if(id % 2 = 0, 7, nullif(id, 1)) listing_id", "id day"
    )
    listings = spark.range(60).selectExpr("nullif(id, 3) AS id", "string(id) AS name")
    expected = collect_rows(
        days_df.join(listings, days_df.listing_id.eqNullSafe(listings.id), "left")
    )
    with short_tasks:
        joined_df = drop_sparse_columns_and_join(
            days_df, listings, {"listing_id": "id"}
        )
        _, left_plan, right_plan = get_physical_plan(joined_df).split("Exchange")
        left_shuffle_plan = left_plan.split("Range")[0]
        assert "_salt" in left_shuffle_plan and "Generate" in right_plan
        assert (
            "Generate" not in left_shuffle_plan
            and "AS _left_route" not in left_shuffle_plan
        )
        assert_same_rows(joined_df, expected)


def max_priced_days_per_task(spark, monkeypatch, listings: int) -> int:
    """Return the largest partition size for 200,000 rows over `listings` keys (target: 4,000)."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 4000)
    calendar_df = spark.range(0, 200_000, 1, 2).selectExpr(
        f"id % {listings} AS listing_id",
        "'2024-01-01' date",
        "'t' available",
        "string(id) price",
    )
    days_df = Market.from_raw(calendar_df, spark.range(listings)).priced_days()
    partition_sizes = [
        size
        for _, size in days_df.select(spark_partition_id()).groupBy(1).count().collect()
    ]
    assert sum(partition_sizes) == 200_000
    return max(partition_sizes)


def test_single_hot_key_is_spread_across_partitions(spark, short_tasks, monkeypatch):
    with short_tasks:
        assert max_priced_days_per_task(spark, monkeypatch, listings=1) < 16_000


def test_multiple_hot_keys_are_spread_across_partitions(
    spark, short_tasks, monkeypatch
):
    with short_tasks:
        assert max_priced_days_per_task(spark, monkeypatch, listings=8) < 16_000
