"""Tests that joins and running totals are correct and distribute hot keys across partitions."""

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from hearthline.operators.joins import merge, drop_sparse_columns_and_join
from hearthline.operators.ordered import with_running_total
from hearthline.operators.skew import JOIN_TYPES, detect_hot_keys, skew_join
from hearthline.sources.tables import create_local_dataframe
from tests.data_folders import NAN
from tests.support import assert_same_rows, configured, get_physical_plan, collect_rows

KEYED_ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d", None]), st.sampled_from("xyz")),
    min_size=4,
    max_size=8,
)


def create_skewed_df(spark, num_rows: int, hot_key: str, value_col: str):
    """Create a DataFrame where a third of the rows share ``hot_key`` and the rest have unique keys."""
    return spark.range(num_rows).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", f"id AS {value_col}"
    )


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        row[1] for row in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "full"])
@given(KEYED_ROWS, KEYED_ROWS)
def test_merge_matches_pandas(spark, how, left, right):
    pandas_dfs = [
        pd.DataFrame(rows, columns=["key", "value"]) for rows in (left, right)
    ]
    expected = pd.merge(*pandas_dfs, on="key", how=how.replace("full", "outer"))
    spark_dfs = [
        create_local_dataframe(spark, rows, "key string, value string")
        for rows in (left, right)
    ]
    actual = merge(*spark_dfs, ["key"], how)
    assert actual.columns == list(expected.columns)
    assert_same_rows(actual, expected.replace({NAN: None}).to_numpy())


def test_sparse_columns_are_dropped_before_join_suffixes_are_added(spark):
    left = create_local_dataframe(
        spark, [(1, "l", "l"), (2, "m", "m")], "ref int, price string, note string"
    )
    right = create_local_dataframe(
        spark, [(1, "r", None)], "id int, price string, note string"
    )
    joined_df = drop_sparse_columns_and_join(left, right, {"ref": "id"})
    assert joined_df.columns == ["ref", "price_x", "note", "id", "price_y"]
    assert_same_rows(joined_df, [(1, "l", "l", 1, "r"), (2, "m", "m", None, None)])


def test_detects_only_hot_keys(spark):
    assert detect_hot_keys(create_skewed_df(spark, 30_000, "7", "v"), col("key")) == {7}
    assert detect_hot_keys(spark.range(30_000), col("id")) == set()


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize(
    ("hot_left", "hot_right", "match_nulls"),
    [("1", "2", False), ("-1", "-2", False), ("NULL", "2", False), ("1", "NULL", True)],
)
def test_salted_join_matches_unsalted_join(
    spark, no_broadcast, how, hot_left, hot_right, match_nulls
):
    null_key_df = create_local_dataframe(spark, [(None, -1)], "key int, value int")
    left = create_skewed_df(spark, 6000, hot_left, "a").union(null_key_df)
    right = (
        create_skewed_df(spark, 4500, hot_right, "b")
        .union(null_key_df)
        .selectExpr("int(key) key", "b")
    )
    salted_df = skew_join(left, right, ["key"], how, match_nulls)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(
        salted_df,
        collect_rows(skew_join(left, right, ["key"], how, match_nulls, "neither")),
    )


@pytest.mark.parametrize("payload", ["id", "0"], ids=["distinct rows", "exact copies"])
def test_skew_join_distributes_hot_key_across_partitions(spark, no_broadcast, payload):
    left = spark.range(60_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 1, id) AS key", f"{payload} AS payload"
    )
    right = spark.range(60_000).toDF("key")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert largest_partition_fraction(left.join(right, "key")) > 0.4
        assert largest_partition_fraction(skew_join(left, right, ["key"])) < 0.25


@pytest.mark.parametrize("by", [["key"], []])
def test_sliced_running_total_matches_window_sum(spark, no_broadcast, by):
    df = create_skewed_df(spark, 3000, "NULL", "step").withColumn(
        "key", col("key") % 40
    )
    amount = col("step") % 7
    sliced_df = with_running_total(df, "total", amount, ["step"], by, rows_per_task=200)
    assert "_slice" in get_physical_plan(sliced_df)
    expected_df = df.withColumn(
        "total", F.sum(amount).over(Window.partitionBy(by).orderBy("step"))
    )
    assert_same_rows(sliced_df, collect_rows(expected_df))


def test_running_total_balances_hot_key_across_partitions(spark, no_broadcast):
    numbered_df = with_running_total(
        create_skewed_df(spark, 90_000, "1", "step"), "n", lit(1), ["step"], ["key"]
    )
    assert largest_partition_fraction(numbered_df.where("n > 0")) < 0.2


def test_running_total_skips_slicing_for_small_groups(spark, no_broadcast):
    df = spark.range(3000).withColumn("key", col("id") % 40)
    totals_df = with_running_total(
        df, "total", lit(1), ["id"], ["key"], rows_per_task=200
    )
    assert "_slice" not in get_physical_plan(totals_df)
