"""Profile the columns of a table. Null and NaN count as missing; empty strings do not.

Each column profile has one row per column and takes a single pass, regardless of table width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    nvl2,
    posexplode,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from hearthline.functions.columns import quoted_col, columns, is_floating, nan_as_null
from hearthline.functions.scalars import ColumnFunction
from hearthline.operators.columns import nans_as_nulls, numeric_columns
from hearthline.operators.ranking import with_rank
from hearthline.operators.rows import deduplicate_with_counts

# 2^14 registers per HyperLogLog sketch give a relative standard error of 0.8%.
SKETCH_PRECISION = 14


def _lookup_by_ordinal(values: Sequence) -> Column:
    return lit(list(values))[col("ordinal")]


def _aggregate_per_column(
    df: DataFrame,
    fields: Sequence[StructField],
    row_count: Column,
    **agg_funcs: ColumnFunction,
) -> DataFrame:
    """Apply each aggregate to every field, then unpivot the result to one row per field."""
    values = [nan_as_null(field) for field in fields]
    wide_df = df.agg(
        row_count.alias("total_rows"),
        *(
            array(*map(agg_func, values)).alias(name)
            for name, agg_func in agg_funcs.items()
        ),
    )
    exploded_names = posexplode(lit([field.name for field in fields])).alias(
        "ordinal", "column_name"
    )
    return wide_df.select("*", exploded_names).select(
        "column_name",
        "ordinal",
        "total_rows",
        *(col(name)[col("ordinal")].alias(name) for name in agg_funcs),
    )


def profile_missing_values(df: DataFrame, copies: str | None = None) -> DataFrame:
    """Compute ``column_name, ordinal, total_rows, missing_rows, missing_pct`` for every column.

    ``copies`` names a weight column with the number of rows each row represents. That column is
    not profiled.
    """

    def count_non_null(value: Column) -> Column:
        if copies is None:
            return count(value)
        return coalesce(F.sum(when(value.isNotNull(), quoted_col(copies))), lit(0))

    fields = [field for field in df.schema if field.name != copies]
    counts = _aggregate_per_column(
        df, fields, count_non_null(lit(1)), filled_rows=count_non_null
    )
    missing_count = col("total_rows") - col("filled_rows")
    return counts.withColumns(
        {
            "missing_rows": missing_count,
            "missing_pct": try_divide(missing_count * 100, "total_rows"),
        }
    ).drop("filled_rows")


def rank_missing_columns(profile: DataFrame) -> DataFrame:
    """Rank the profiled columns that have missing values in ``place``, most missing first."""
    incomplete = profile.where(col("missing_rows") > 0).drop("ordinal")
    return with_rank(incomplete, desc("missing_rows"), "column_name")


def profile_constant_columns(df: DataFrame) -> DataFrame:
    """Compute ``column_name, is_constant, all_missing`` for every column.

    Missing counts as a value: an all-missing column is constant, but a column mixing one value
    with missing values is not. An empty table has no constant columns. Comparing min and max
    avoids a distinct count.
    """
    stats = _aggregate_per_column(
        df,
        df.schema,
        count("*"),
        filled_rows=count,
        single=lambda v: F.min(v) == F.max(v),
    )
    has_rows = col("total_rows") > 0
    all_missing = has_rows & (col("filled_rows") == 0)
    all_equal = has_rows & (col("filled_rows") == col("total_rows")) & col("single")
    return stats.select(
        "column_name",
        (all_missing | all_equal).alias("is_constant"),
        all_missing.alias("all_missing"),
    )


def _cast_to_string(field: StructField) -> Column:
    value = nan_as_null(field)
    # Adding zero normalizes -0.0 to 0.0; they are numerically equal but differ as strings.
    return (value + 0.0 if is_floating(field) else value).cast("string")


def schema_profile(df: DataFrame) -> DataFrame:
    """Compute each column's position, type, non-missing count and exact distinct count.

    Missing counts as one distinct value.
    """
    exploded = df.select(
        posexplode(array(*map(_cast_to_string, df.schema))).alias("ordinal", "value")
    )
    # Zero-count placeholder rows keep every column in the result when the table is empty.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        col("id").cast("int"), lit(None), lit(0)
    )
    counts = (
        deduplicate_with_counts(exploded)
        .union(placeholders)
        .groupBy("ordinal")
        .agg(
            F.sum("copies").alias("total_rows"),
            F.sum(nvl2("value", "copies", lit(0))).alias("filled_rows"),
            count_if(col("copies") > 0).alias("distinct_values"),
        )
    )
    column_name = _lookup_by_ordinal(df.columns)
    return counts.select(
        column_name.alias("column_name"),
        "ordinal",
        _lookup_by_ordinal([data_type for _, data_type in df.dtypes]).alias(
            "data_type"
        ),
        column_name.isin(numeric_columns(df)).alias("is_numeric"),
        "total_rows",
        "filled_rows",
        "distinct_values",
    )


def approximate_cardinality(df: DataFrame) -> DataFrame:
    """Compute exact ``filled_rows`` and approximate ``distinct_values`` for every column.

    Only partial aggregates are shuffled, not input rows.
    """

    def estimate_distinct(value: Column) -> Column:
        # The HLL sketch does not support doubles and skips empty strings, so hash the values first.
        hashed = when(value.isNotNull(), xxhash64(value))
        return hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_PRECISION))

    counts = _aggregate_per_column(
        df, df.schema, count("*"), filled_rows=count, distinct_values=estimate_distinct
    )
    return counts.select("column_name", "filled_rows", "distinct_values")


def distinct_values(df: DataFrame, name: str) -> DataFrame:
    """Return the distinct values of a column, including one null row if any value is missing."""
    return df.select(nan_as_null(df.schema[name]).alias(name)).distinct()


def profile_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-row summary counting exact duplicate rows and keys with conflicting rows."""
    counts_per_key = (
        deduplicate_with_counts(nans_as_nulls(df), "_copies")
        .groupBy(columns(key))
        .agg(
            F.sum("_copies").alias("_rows"),
            count("*").alias("_versions"),
            F.max("_copies").alias("_copies"),
        )
    )
    return counts_per_key.agg(
        F.sum("_rows").alias("total_rows"),
        F.sum("_versions").alias("distinct_rows"),
        F.sum(col("_rows") - col("_versions")).alias("duplicate_rows"),
        F.max("_copies").alias("max_copies"),
        count_if(col("_versions") > 1).alias("conflicting_keys"),
    ).fillna(0)
