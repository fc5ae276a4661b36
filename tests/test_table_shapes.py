"""Tests for queries with data-dependent schemas, checked against pandas and DuckDB."""

import numpy as np
import pandas as pd
import pytest

from hearthline.messages.labels import infer_label_names
from hearthline.plans import aggregates, joins, prices, prices_sql, table_shapes, values
from hearthline.plans.shared_sql import (
    DAY_STATE,
    HOST_TYPE,
    TYPED_CALENDAR,
    TYPED_LISTINGS,
    WITH_PRICED,
)
from hearthline.rentals.fields import LISTING_CATEGORICAL_COLUMNS, UNUSED_COLUMNS
from tests.data_folders import pack_labels
from tests.support import assert_matches_sql, assert_same_rows, duck


@pytest.fixture(scope="module")
def listings(awkward_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{awkward_dir}/listings.parquet")


@pytest.fixture(scope="module")
def useful(listings) -> list[str]:
    non_sparse_columns = listings.columns[listings.isna().mean() <= 0.5]
    return [
        name
        for name in non_sparse_columns
        if "url" not in name and name not in UNUSED_COLUMNS
    ]


@pytest.fixture(scope="module")
def packed_rows(awkward_dir) -> list[tuple[int, list[str]]]:
    rows = duck(awkward_dir).sql("FROM categories ORDER BY ALL").fetchall()
    return [(key, [] if text is None else text.split(";")) for key, text in rows]


def test_pruned_listings_keep_all_rows(spark, awkward_dir, listings):
    non_sparse_df = table_shapes.listings_without_sparse(spark, awkward_dir)
    non_constant_df = table_shapes.listings_without_constant(spark, awkward_dir)
    assert non_sparse_df.columns == list(
        listings.columns[listings.isna().mean() <= 0.5]
    )
    assert non_constant_df.columns == list(
        listings.columns[listings.nunique(dropna=False) > 1]
    )
    assert non_sparse_df.count() == non_constant_df.count() == len(listings)


def test_listing_indicators(spark, awkward_dir, listings):
    expected = pd.get_dummies(listings[["id", *LISTING_CATEGORICAL_COLUMNS]], dtype=int)
    assert_same_rows(
        table_shapes.listing_indicators(spark, awkward_dir), expected.to_numpy()
    )


def test_raw_listing_days(spark, awkward_dir, useful):
    actual = joins.raw_listing_days(spark, awkward_dir)
    assert actual.columns == ["listing_id", "date", "available", "price", *useful]
    sql = "SELECT c.*, id, room_type FROM calendar c LEFT JOIN listings ON listing_id = id"
    assert_matches_sql(
        actual.select(*actual.columns[:5], "room_type"), sql, awkward_dir
    )


def test_clean_listing_days(spark, awkward_dir, useful):
    sql = f"""
        SELECT listing_id, date, {DAY_STATE} AS available, price,
            l.* REPLACE ({HOST_TYPE} AS host_is_superhost), year, month
        FROM ({TYPED_CALENDAR})
            LEFT JOIN (SELECT {", ".join(useful)} FROM ({TYPED_LISTINGS})) l ON listing_id = id"""
    assert_matches_sql(
        table_shapes.clean_listing_days(spark, awkward_dir), sql, awkward_dir
    )


def test_two_column_pivot_matches_pandas(spark, awkward_dir):
    days = duck(awkward_dir).sql(
        f"{WITH_PRICED} SELECT year, month, host_type, {DAY_STATE} AS state FROM days"
    )
    expected = days.df().value_counts().unstack(["host_type", "state"])
    expected = expected.sort_index().sort_index(axis=1)
    actual = aggregates.day_states_by_host_type(spark, awkward_dir).toPandas()
    assert list(actual.columns[2:]) == ["_".join(level) for level in expected.columns]
    np.testing.assert_array_equal(
        actual.iloc[:, 2:].to_numpy(float), expected.to_numpy(float)
    )


def test_packed_string_splits_into_null_padded_columns(spark, awkward_dir, packed_rows):
    max_items = max(len(items) for _, items in packed_rows)
    expected = [
        (key, *items, *[None] * (max_items - len(items))) for key, items in packed_rows
    ]
    assert_same_rows(values.packed_items(spark, awkward_dir), expected)


@pytest.mark.parametrize("first", ["", "a-1;b-0"])
def test_short_first_row_does_not_truncate_labels(spark, tmp_path, first):
    rows = [(1, first), (2, pack_labels({35: "1"}))]
    df = spark.createDataFrame(rows, "id bigint, categories string")
    df.write.parquet(f"{tmp_path}/categories.parquet")
    actual = table_shapes.expand_packed_labels(spark, str(tmp_path))
    assert actual.columns[-1] == "label_36"
    assert_same_rows(actual.where("id = 2"), [(2, *[0] * 35, 1)])


def test_label_column_count_matches_max_item_count(spark, awkward_dir):
    rows = duck(awkward_dir).sql("FROM categories ORDER BY ALL").fetchall()
    packed_strings = [text for _, text in rows if text is not None]
    label_names = [item[:-2] for item in packed_strings[0].split(";")]
    max_items = max(text.count(";") + 1 for text in packed_strings)
    label_names += [f"label_{i + 1}" for i in range(len(label_names), max_items)]

    def parse_label_values(text):
        last_chars = [item[-1:] for item in (text or "").split(";")] + [""] * len(
            label_names
        )
        return [
            int(char) if char in set("0123456789") else None
            for char in last_chars[: len(label_names)]
        ]

    actual = table_shapes.expand_packed_labels(spark, awkward_dir)
    assert actual.columns == ["id", *label_names]
    assert_same_rows(actual, [(key, *parse_label_values(text)) for key, text in rows])


def test_required_columns_can_be_selected_by_position(spark, awkward_dir):
    actual = prices.priced_days(spark, awkward_dir, required=[3, 1, 4, "bedrooms"])
    assert_matches_sql(
        actual, f"{prices_sql.PRICED_DAYS} WHERE bedrooms NOTNULL", awkward_dir
    )


def test_infer_label_names_skips_leading_malformed_rows(spark):
    categories_df = spark.range(200).selectExpr(
        "id", "if(id < 150, 'a-x', 'b' || id || '-1') categories"
    )
    assert infer_label_names(categories_df, labels=1) == ["b150"]
