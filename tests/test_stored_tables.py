"""Test replacing, upserting and merging stored tables, including recovery from failed writes."""

from types import SimpleNamespace

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from hearthline import scratch
from hearthline.plans import data_quality, prices, upkeep, upkeep_sql
from hearthline.sources import filesystem
from hearthline.sources.feeds import ChangeFeed
from hearthline.sources.keyed_table import KeyedTable
from hearthline.sources.tables import read_table, replace_table, create_local_dataframe
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    priced_days,
    collect_rows,
)

KEY_VALUE_SCHEMA = "key int, value string"


@pytest.mark.parametrize("in_catalog", [False, True])
def test_replace_table_overwrites_all_partitions(spark, tmp_path, in_catalog):
    name = "default.replaced" if in_catalog else f"{tmp_path}/replaced"
    replace_table(
        create_local_dataframe(spark, [(1, "a"), (2, "b")], KEY_VALUE_SCHEMA),
        name,
        partition_by=["value"],
    )
    replace_table(
        create_local_dataframe(spark, [(3, "b")], KEY_VALUE_SCHEMA),
        name,
        partition_by=["value"],
    )
    assert collect_rows(read_table(spark, name)) == [(3, "b")]


@pytest.mark.parametrize("in_catalog", [False, True])
def test_replace_table_keeps_data_on_failure_and_allows_self_overwrite(
    spark, tmp_path, in_catalog
):
    name = "default.rerun" if in_catalog else f"{tmp_path}/rerun"
    replace_table(
        create_local_dataframe(spark, [(1, "a"), (2, "b")], KEY_VALUE_SCHEMA), name
    )
    failing_df = spark.range(8).selectExpr(
        "int(id) key", "if(id < 7, 'c', raise_error('stop')) value"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="stop"):
        replace_table(failing_df, name)
    assert_same_rows(read_table(spark, name), [(1, "a"), (2, "b")])
    assert collect_rows(
        replace_table(read_table(spark, name).where("key = 2"), name)
    ) == [(2, "b")]


def test_upsert_replaces_all_rows_for_key_and_compaction_preserves_data(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_change_sets=2)
    assert not table.exists()
    table.replace(
        create_local_dataframe(
            spark,
            [(1, "a"), (1, "b"), (2, "c"), (2, "d"), (None, "e")],
            KEY_VALUE_SCHEMA,
        )
    )
    table.upsert(create_local_dataframe(spark, [(1, "z"), (3, "f")], KEY_VALUE_SCHEMA))
    snapshot_df = table.read()
    table.upsert(
        create_local_dataframe(spark, [(1, None), (None, "g")], KEY_VALUE_SCHEMA)
    )
    expected = [(1, None), (2, "c"), (2, "d"), (3, "f"), (None, "g")]
    assert_same_rows(table.read(), expected)
    assert table.superseded() == []

    table.upsert(create_local_dataframe(spark, [], KEY_VALUE_SCHEMA))
    assert len(table.superseded()) == 4
    assert_same_rows(table.read(), expected)
    assert (1, "z") in collect_rows(snapshot_df)


def test_keyed_table_reader_sees_new_writes_without_listing_history(
    spark, tmp_path, monkeypatch
):
    writer, reader = (KeyedTable(spark, str(tmp_path), ["key"], 1) for _ in range(2))
    writer.replace(create_local_dataframe(spark, [(1, "a")], KEY_VALUE_SCHEMA))
    assert writer.exists() and reader.exists()
    monkeypatch.setattr(KeyedTable, "_all_folders", None)
    for value in "bcd":
        writer.upsert(create_local_dataframe(spark, [(1, value)], KEY_VALUE_SCHEMA))
    assert collect_rows(reader.read()) == [(1, "d")]


@pytest.mark.parametrize("write", [KeyedTable.replace, KeyedTable.upsert])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(create_local_dataframe(spark, [(1, "a")], KEY_VALUE_SCHEMA))
    failing_df = spark.range(8).selectExpr(
        "int(id) key", "if(id < 7, 'b', raise_error('stop')) value"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="stop"):
        write(table, failing_df)
    assert collect_rows(table.read()) == [(1, "a")]
    write(table, create_local_dataframe(spark, [(1, "c")], KEY_VALUE_SCHEMA))
    assert collect_rows(table.read()) == [(1, "c")]


def test_late_arriving_change_does_not_overwrite_newer_version(spark, tmp_path):
    feed = ChangeFeed(keys=["key"], version=["at"])
    initial_df = create_local_dataframe(
        spark, [(1, "new", 5), (3, "added", None)], f"{KEY_VALUE_SCHEMA}, at int"
    )
    late_df = create_local_dataframe(
        spark, [(1, "old", 4), (2, "changed", 1)], f"{KEY_VALUE_SCHEMA}, at int"
    )
    table = feed.open(spark, str(tmp_path))
    feed.store(
        table,
        create_local_dataframe(
            spark, [(1, "a"), (2, "b"), (4, "c"), (4, "c")], KEY_VALUE_SCHEMA
        ),
        initial_df,
    )
    for changes_df in (initial_df, late_df, late_df):
        feed.merge(table, changes_df)
    expected = [
        (1, "new", 5, "updated"),
        (2, "changed", 1, "updated"),
        (3, "added", None, "inserted"),
        (4, "c", None, "kept"),
    ]
    assert_same_rows(table.read(), expected)


@pytest.mark.parametrize(
    "name", ["calendar_table_replace", "message_upsert", "booked_ratio_refresh"]
)
def test_rerun_overwrites_previous_output(spark, tiny_dir, awkward_dir, tmp_path, name):
    query = getattr(upkeep, name)
    query(spark, awkward_dir, str(tmp_path))
    rerun_df = query(spark, tiny_dir, str(tmp_path))
    assert_matches_sql(rerun_df, getattr(upkeep_sql, name.upper()), tiny_dir)


def test_invalid_values_are_quarantined_and_fail_strict_audit(
    spark, awkward_dir, tmp_path
):
    audit = data_quality.rental_parse_audit(spark, awkward_dir, str(tmp_path))
    for table in ("calendar", "listings"):
        audit_counts = audit.where(
            (col("table_name") == table) & (col("bad_values") > 0)
        )
        quarantine_counts = (
            spark.read.parquet(f"{tmp_path}/{table}_quarantine")
            .groupBy("column_name")
            .count()
        )
        assert_same_rows(
            quarantine_counts,
            collect_rows(audit_counts.select("column_name", "bad_values")),
        )
    with pytest.raises(ValueError, match="bad value"):
        data_quality.rental_parse_audit(spark, awkward_dir, strict=True)
    with pytest.raises(ValueError, match="missing or not a digit"):
        data_quality.packed_label_validation(spark, awkward_dir, strict=True)


def test_pruned_tables_are_written_with_only_retained_columns(
    spark, tiny_dir, tmp_path
):
    decisions = data_quality.sparse_column_prune(spark, tiny_dir, str(tmp_path))
    retained = decisions.where("table_name = 'listings' AND kept").orderBy(
        "new_ordinal"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/listings")
    assert stored_df.columns == [row.column_name for row in retained.collect()]

    decisions = data_quality.constant_column_prune(spark, tiny_dir, str(tmp_path))
    retained = {
        row.column_name
        for row in decisions.where("scope = 'listings' AND kept").collect()
    }
    assert set(spark.read.parquet(f"{tmp_path}/listings").columns) == retained
    assert "country" not in retained


def test_stored_indicator_sums_match_summary_counts(spark, awkward_dir, tmp_path):
    summary_df = prices.priced_day_indicators(
        spark, awkward_dir, str(tmp_path)
    ).orderBy("ordinal")
    expected_sums = [row.ones for row in summary_df.collect()]
    encoded = spark.read.parquet(f"{tmp_path}/encoded_days").toPandas()
    assert list(encoded.iloc[:, -len(expected_sums) :].sum()) == expected_sums
    assert "room_type" not in encoded


def test_long_format_report_is_also_written_as_pivot_table(spark, tiny_dir, tmp_path):
    prices.cancellation_profile(spark, tiny_dir, str(tmp_path))
    pivoted = spark.read.parquet(f"{tmp_path}/monthly_policy_listings").toPandas()
    days = priced_days(tiny_dir)
    expected = days.pivot_table(
        "id", ["year", "month"], "cancellation_policy", "nunique"
    )
    assert list(pivoted.columns) == ["year", "month", *expected.columns]
    np.testing.assert_array_equal(
        pivoted.to_numpy(float), expected.reset_index().to_numpy(float)
    )


def test_materialize_writes_to_shared_dir(spark):
    file, *_ = scratch.materialize(spark.range(3)).inputFiles()
    assert scratch.get_shared_dir(spark).removeprefix("file:") in file


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_existing_directory_is_not_marked_for_deletion(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.make_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()
