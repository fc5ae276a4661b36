"""Single-step queries that filter, fill, recode, deduplicate or sort the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from hearthline.operators import ranking, rows
from hearthline.operators.columns import nans_as_nulls
from hearthline.rentals.fields import BOOKED, FLAG_LABELS
from hearthline.rentals.popularity import RARE_MINIMUM_NIGHTS_THRESHOLD
from hearthline.sources.datasets import load


def booked_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar rows flagged as booked."""
    return rows.filter_by_values(
        load(spark, data_dir, "calendar"), "available", [BOOKED]
    )


def multi_night_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with a minimum stay above one night and below the outlier threshold."""
    min_nights_df = load(spark, data_dir, "listings").select("id", "minimum_nights")
    return rows.filter_between(
        min_nights_df, "minimum_nights", above=1, below=RARE_MINIMUM_NIGHTS_THRESHOLD
    )


def fully_sized_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with no missing values for capacity, bathrooms, bedrooms or beds."""
    listings_df = load(spark, data_dir, "listings")
    return rows.drop_missing(
        listings_df.select("id", "accommodates", "bathrooms", "bedrooms", "beds")
    )


def listings_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bedrooms, cleaning fee and response time, filling missing values with defaults."""
    defaults = {
        "bedrooms": 0.0,
        "cleaning_fee": "$0.00",
        "host_response_time": "unknown",
    }
    return rows.fill_missing(
        load(spark, data_dir, "listings").select("id", *defaults), defaults
    )


def calendar_in_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar with availability flags recoded as ``free`` and ``booked``."""
    return rows.recode_values(load(spark, data_dir, "calendar"), FLAG_LABELS)


def distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages on all columns, not just id, and count each row's occurrences."""
    return rows.deduplicate_with_counts(load(spark, data_dir, "messages"))


def listings_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort listings by descending review score, with nulls last."""
    scores_df = load(spark, data_dir, "listings").select("id", "review_scores_rating")
    return ranking.sort_rows(
        nans_as_nulls(scores_df), "review_scores_rating", True, ties=["id"]
    )


def most_reviewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten listings by review count."""
    review_counts_df = load(spark, data_dir, "listings").select(
        "id", "number_of_reviews"
    )
    return ranking.top_k(
        review_counts_df, 10, desc_nulls_last("number_of_reviews"), "id"
    )


def first_packed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null categories row with the lowest id, used to infer label column names."""
    categories_df = rows.drop_missing(load(spark, data_dir, "categories"))
    return ranking.get_first_row(categories_df, "id", "categories")
