"""Queries that show the output of each parsing and arithmetic step alongside the raw values."""

from __future__ import annotations

import unicodedata
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, try_divide
from pyspark.sql.types import StringType

from hearthline.functions import packed, parsing, scalars
from hearthline.operators.columns import split_to_columns
from hearthline.rentals.fields import MAIN_PROPERTY_TYPES, RESPONSE_RATE
from hearthline.rentals.market import day_count_aggregates, with_year_month
from hearthline.sources.datasets import load


def packed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the delimited label strings into columns, sized to the string with the most items."""
    return split_to_columns(
        load(spark, data_dir, "categories"), "categories", packed.SEPARATOR
    )


def item_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delimited label items by name and value (the item's last character)."""
    items = load(spark, data_dir, "categories").select(
        explode(packed.items(col("categories"))).alias("item")
    )
    name = scalars.drop_last_chars(col("item"), 2)
    value = scalars.last_character(col("item"))
    return items.groupBy(name.alias("name"), value.alias("value")).agg(
        count("*").alias("items")
    )


def numeric_zipcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each listing's zipcode to an integer, returning null if the cast fails."""
    zip_number = parsing.cast_text(col("zipcode"), "int", strict=False)
    return load(spark, data_dir, "listings").select(
        "id", "zipcode", zip_number.alias("zip_number")
    )


def calendar_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ``amount`` column parsed from each calendar row's price string."""
    amount = parsing.parse_money(col("price"))
    return load(spark, data_dir, "calendar").withColumn("amount", amount)


def host_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's host response and acceptance rates into fractions."""
    rate_columns = (RESPONSE_RATE, "host_acceptance_rate")
    rates = [parsing.parse_percent(col(name)).alias(name) for name in rate_columns]
    return load(spark, data_dir, "listings").select("id", *rates)


def calendar_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each calendar date and extract its year and month. Invalid dates produce nulls."""
    date = parsing.parse_date(col("date")).alias("date")
    return with_year_month(load(spark, data_dir, "calendar").select("listing_id", date))


def daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the occupancy rate for each raw date string in the calendar."""
    calendar = load(spark, data_dir, "calendar")
    counts = calendar.groupBy("date").agg(*day_count_aggregates(calendar))
    return counts.withColumn(
        "occupancy", scalars.share_of_total(counts.booked_days, counts.free_days)
    )


def price_per_guest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's base price per guest, rounded half-even to two decimal places."""
    unit_price = try_divide(parsing.parse_money(col("price")), "accommodates")
    rounded_price = scalars.round_half_even(unit_price, 2).alias("price_per_guest")
    return load(spark, data_dir, "listings").select("id", rounded_price)


def tagged_property_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each listing as ``main`` or ``other`` based on its property type."""
    tag = scalars.tag_by_membership(
        col("property_type"), MAIN_PROPERTY_TYPES, "main", "other"
    )
    return load(spark, data_dir, "listings").select(
        "id", "property_type", tag.alias("tag")
    )


def composed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each message to Unicode NFC using a Python UDF."""
    normalize_udf = scalars.make_scalar_udf(
        partial(unicodedata.normalize, "NFC"), StringType()
    )
    messages = load(spark, data_dir, "messages")
    return messages.select("id", normalize_udf(col("message")).alias("message"))
