"""Tests for the column, row, profiling, pivot and one-hot encoding operators."""

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hearthline.operators import columns, indicators, profile, pruning, ranking, rows
from hearthline.operators.aggregate import aggregate, pivot_table
from hearthline.sources.tables import create_local_dataframe
from tests.data_folders import NAN
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def gappy(spark):
    data = [
        (1, "a", "a", None, 0.0, None),
        (2, "a", "a", None, -0.0, NAN),
        (3, "a", None, None, NAN, 5.0),
        (4, "a", None, None, None, None),
    ]
    schema = (
        "id int, same string, half string, none string, `x.y` double, sparse double"
    )
    return create_local_dataframe(spark, data, schema)


def test_selects_and_drops_columns_by_name_or_position(gappy):
    assert columns.select_columns(gappy, [4, "id", -1]).columns == [
        "x.y",
        "id",
        "sparse",
    ]
    assert columns.select_numeric(gappy).columns == ["id", "x.y", "sparse"]
    assert columns.drop_columns_like(gappy, "a").columns == ["id", "none", "x.y"]
    assert columns.drop_columns(gappy, ["ID", "unknown"]).columns == gappy.columns


def test_strict_operators_report_missing_column_name(gappy):
    with pytest.raises(ValueError, match="unknown"):
        columns.rename_columns(gappy, {"unknown": "known"})
    with pytest.raises(ValueError, match="unknown"):
        columns.drop_columns(gappy, ["unknown"], must_exist=True)


def test_rename_columns_can_swap_names(gappy):
    assert columns.rename_columns(gappy, {"id": "same", "same": "id"}).columns[:2] == [
        "same",
        "id",
    ]


def test_split_to_columns_pads_with_nulls(spark):
    df = create_local_dataframe(
        spark, [(1, "a.b.c"), (2, ""), (3, None)], "id int, text string"
    )
    split_df = columns.split_to_columns(df, "text", ".")
    assert split_df.columns == ["id", "text_0", "text_1", "text_2"]
    assert collect_rows(split_df) == [
        (1, "a", "b", "c"),
        (2, "", None, None),
        (3, None, None, None),
    ]


def test_row_operators_treat_nan_as_missing(gappy):
    def collect_ids(df):
        return [row[0] for row in collect_rows(df)]

    assert collect_ids(rows.drop_missing(gappy, [4, "half"])) == [1, 2]
    assert collect_ids(rows.drop_missing(gappy)) == []
    assert collect_ids(rows.filter_between(gappy, "sparse", above=1)) == [3]
    assert collect_ids(rows.filter_by_values(gappy, "sparse", [5.0, NAN])) == [3]
    filled_df = rows.fill_missing(gappy, {"sparse": -1.0})
    assert collect_rows(filled_df.select("sparse")) == [(-1,), (-1,), (5,), (-1,)]


def test_latest_per_key_preserves_null_values_and_orders_nulls_first(spark):
    versions = [("x", 1, None), (None, 1, 2), ("y", 1, 1)]
    df = create_local_dataframe(spark, versions, "v string, k int, at int")
    assert collect_rows(rows.get_latest_per_key(df, ["k"], ["at"])) == [(None, 1, 2)]


def test_exactly_half_missing_is_not_sparse(gappy):
    assert pruning.drop_sparse_columns(gappy).columns == ["id", "same", "half", "x.y"]
    assert "none" in pruning.drop_sparse_columns(gappy, keep=["none"]).columns


def test_constant_column_check_counts_missing_as_a_value(gappy):
    assert pruning.drop_constant_columns(gappy).columns == [
        "id",
        "half",
        "x.y",
        "sparse",
    ]
    assert pruning.get_constant_columns(gappy.limit(0)) == []


def test_distinct_values_normalize_nan_and_negative_zero(gappy):
    counts_df = profile.schema_profile(gappy).select(
        "column_name", "filled_rows", "distinct_values"
    )
    assert ("x.y", 2, 2) in collect_rows(counts_df)
    assert_same_rows(profile.distinct_values(gappy, "x.y"), [(0.0,), (None,)])


def test_len_counts_missing_values_and_nunique_does_not(gappy):
    spread_agg = ("spread", lambda col: F.max(col) - F.min(col))
    agg_df = aggregate(
        gappy, ["same"], ["sparse"], ["len", "nunique", "mean", spread_agg]
    )
    assert agg_df.columns == [
        "same",
        "len_sparse",
        "nunique_sparse",
        "mean_sparse",
        "spread_sparse",
    ]
    assert collect_rows(agg_df) == [("a", 4, 1, 5.0, 0.0)]
    with pytest.raises(ValueError, match="unknown aggregate"):
        aggregate(gappy, ["same"], ["sparse"], ["mode"])


@pytest.mark.parametrize(("measure", "function"), [("mean", "mean"), ("len", len)])
@given(
    st.lists(
        st.tuples(
            *[st.sampled_from(["b", "a", "c", None])] * 2,
            st.sampled_from([1.0, 4.0, NAN])
        ),
        min_size=12,
        max_size=20,
    )
)
def test_pivot_tables_match_pandas(spark, measure, function, data):
    df = create_local_dataframe(spark, data, "key string, level string, value double")
    pandas_df = pd.DataFrame(data, columns=df.columns)
    expected = pandas_df.pivot_table("value", "key", "level", function).reset_index()
    actual = pivot_table(df, ["key"], ["level"], "value", measure)
    assert actual.columns == list(expected.columns)
    assert collect_rows(actual) == [
        tuple(row) for row in expected.replace({NAN: None}).to_numpy()
    ]


def test_pivot_handles_case_collisions_and_special_characters(spark):
    data = [(2, "house", "t", 1.0), (1, "House", "t", 2.0), (1, "a.`b`", "f", 3.0)]
    df = create_local_dataframe(
        spark, data, "month int, kind string, flag string, price double"
    )
    pivoted_df = pivot_table(df, ["month"], ["kind", "flag"], "price")
    assert pivoted_df.columns == ["month", "House_t", "a.`b`_f", "house_t_2"]
    assert collect_rows(pivoted_df) == [(1, 2.0, 3.0, None), (2, None, None, 1.0)]
    assert collect_rows(pivot_table(df, [], ["flag"], "price", "sum")) == [(3.0, 3.0)]


def test_one_hot_encode_adds_column_per_non_null_category(spark):
    df = create_local_dataframe(
        spark, [(1, "b"), (2, "B"), (3, None), (4, "a/b.c")], "id int, kind string"
    )
    encoded_df = indicators.one_hot_encode(df, ["kind"])
    assert encoded_df.columns == ["id", "kind_B", "kind_a/b.c", "kind_b_2"]
    assert collect_rows(encoded_df) == [
        (1, 0, 0, 1),
        (2, 1, 0, 0),
        (3, 0, 0, 0),
        (4, 0, 1, 0),
    ]


def test_high_cardinality_raises_instead_of_truncating(spark):
    df = spark.range(columns.MAX_NEW_COLUMNS + 1).withColumn("value", lit(1.0))
    with pytest.raises(ValueError, match="too many levels"):
        indicators.one_hot_encode(df, ["id"])
    with pytest.raises(ValueError, match="too many levels"):
        pivot_table(df, [], ["id"], "value")


@pytest.mark.parametrize("descending", [False, True])
def test_missing_values_sort_last_in_both_directions(gappy, descending):
    sorted_df = ranking.sort_rows(gappy, "sparse", descending, ties=["id"])
    assert collect_rows(sorted_df.select("id")) == [(3,), (1,), (2,), (4,)]


def test_floating_point_error_does_not_affect_rank(spark):
    df = create_local_dataframe(
        spark, [("b", 0.1 + 0.2), ("a", 0.3), ("c", None)], "name string, v double"
    )
    top_df = ranking.top_k(
        df, 3, ranking.rounded_sort_order("v", descending=True), "name"
    )
    assert collect_rows(top_df.select("name", "place")) == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]


def test_percent_of_total_rounds_half_to_even(spark):
    df = create_local_dataframe(spark, [(203,), (25,), (19772,)], "n bigint")
    assert collect_rows(df.select(ranking.percent_of_total("n", 2))) == [
        (1.02,),
        (0.12,),
        (98.86,),
    ]
