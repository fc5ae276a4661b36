"""Data quality checks to run on the raw tables before downstream processing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthline.concurrency import map_concurrently
from hearthline.messages.corpus import join_coverage
from hearthline.messages.labels import faulty_rows, require_complete_labels
from hearthline.operators import profile
from hearthline.operators.columns import drop_columns
from hearthline.operators.pruning import (
    get_matching_columns,
    get_sparse_pruning_decisions,
)
from hearthline.operators.rows import deduplicate_with_counts, union_with_source
from hearthline.rentals import quality
from hearthline.sources.datasets import load, load_tables
from hearthline.sources.reports import ReportFolder

RENTAL_TABLES = ("calendar", "listings")
ROW_KEYS = {
    "calendar": ["listing_id", "date"],
    "messages": ["id"],
    "categories": ["id"],
}


def _run_check_per_table(
    tables: dict[str, DataFrame], check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_with_source(
        {name: check(df) for name, df in tables.items()}, "table_name"
    )


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each rental table's columns that have missing values, most missing first."""
    tables = load_tables(spark, data_dir, *RENTAL_TABLES)
    return _run_check_per_table(
        tables,
        lambda df: profile.rank_missing_columns(profile.profile_missing_values(df)),
    )


def joined_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values after joining the calendar to the non-sparse listing columns."""
    return quality.joined_missing_profile(
        **load_tables(spark, data_dir, *RENTAL_TABLES)
    )


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rental column's position, type, non-missing count and exact distinct count."""
    return _run_check_per_table(
        load_tables(spark, data_dir, *RENTAL_TABLES), profile.schema_profile
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column, to help choose pivot and indicator columns."""
    tables = load_tables(spark, data_dir, *RENTAL_TABLES, "messages")
    return _run_check_per_table(tables, profile.approximate_cardinality)


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates per raw table, and the keys that still conflict after deduplication."""
    duplicate_profiles = {
        name: profile.profile_duplicates(load(spark, data_dir, name), key_cols)
        for name, key_cols in ROW_KEYS.items()
    }
    return union_with_source(duplicate_profiles, "table_name")


def sparse_column_prune(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rental tables without their mostly missing columns; return the pruning decisions."""
    reports = ReportFolder(spark, output)
    tables = load_tables(spark, data_dir, *RENTAL_TABLES)
    decisions_df = _run_check_per_table(
        tables,
        lambda df: get_sparse_pruning_decisions(profile.profile_missing_values(df)),
    )
    saved_decisions_df = reports.write("decisions", decisions_df)

    def write_pruned_table(name: str) -> None:
        sparse_cols = get_matching_columns(
            saved_decisions_df, (col("table_name") == name) & ~col("kept")
        )
        reports.write(name, drop_columns(tables[name], sparse_cols))

    map_concurrently(spark, write_pruned_table, tables)
    return saved_decisions_df


def constant_column_prune(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the listings without their constant columns.

    Returns each column's pruning decision, both for the listings alone and joined to the calendar.
    """
    reports = ReportFolder(spark, output)
    calendar_df, listings_df = load_tables(spark, data_dir, *RENTAL_TABLES).values()
    dfs_by_scope = {
        "listings": listings_df,
        "joined": quality.get_distinct_joined_listings(calendar_df, listings_df),
    }
    profiles_df = union_with_source(
        {
            name: profile.profile_constant_columns(df)
            for name, df in dfs_by_scope.items()
        },
        "scope",
    )
    is_kept = (~col("is_constant")).alias("kept")
    decisions_df = profiles_df.select("scope", "column_name", is_kept, "all_missing")
    saved_decisions_df = reports.write("decisions", decisions_df)
    constant_cols = get_matching_columns(
        saved_decisions_df, (col("scope") == "listings") & ~col("kept")
    )
    # Always keep id: with a single listing every column is constant, and an empty schema can't be written.
    reports.write(
        "listings",
        drop_columns(listings_df, [name for name in constant_cols if name != "id"]),
    )
    return saved_decisions_df


def rental_parse_audit(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Count unparsable currency, percentage, date and flag values, and quarantine their rows.

    With ``strict``, an invalid number or date raises an error after the quarantine is written.
    """
    reports = ReportFolder(spark, output)

    def audit_table(name: str) -> DataFrame:
        raw_df = load(spark, data_dir, name)
        parsers = quality.PARSERS[name]
        invalid_df = reports.write(
            f"{name}_quarantine", quality.find_invalid_values(raw_df, parsers)
        )
        if strict:
            quality.assert_parsable(invalid_df, parsers)
        return quality.build_parse_audit(raw_df, invalid_df, parsers)

    audit_dfs = map_concurrently(spark, audit_table, RENTAL_TABLES)
    return union_with_source(dict(zip(RENTAL_TABLES, audit_dfs)), "table_name")


def packed_label_validation(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine rows with invalid packed label strings, and count them by ID and error type.

    With ``strict``, a missing or non-digit label raises an error after the quarantine is written.
    """
    invalid_df = faulty_rows(load(spark, data_dir, "categories"))
    quarantine_df = ReportFolder(spark, output).write("quarantine", invalid_df)
    if strict:
        require_complete_labels(quarantine_df)
    return deduplicate_with_counts(quarantine_df.select("id", "fault"), "faulty_rows")


def message_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched IDs, duplicates, conflicts and fan-out in the message-category join."""
    return join_coverage(**load_tables(spark, data_dir, "messages", "categories"))
