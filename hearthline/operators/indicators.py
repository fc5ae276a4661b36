"""One-hot encode categorical columns as 0/1 indicator columns.

Every level gets an indicator, and a missing value is encoded as all zeros. Level discovery is
separate from encoding, so levels fitted on one table can be applied to another.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, lit, posexplode, row_number

from hearthline.functions.columns import (
    quoted_col,
    columns,
    nan_as_null,
    deduplicate_names,
)
from hearthline.functions.scalars import indicator
from hearthline.operators.columns import MAX_NEW_COLUMNS
from hearthline.scratch import materialize


class Level(NamedTuple):
    """A distinct value of a categorical column, stored as a string."""

    source: str
    value: str

    @property
    def name(self) -> str:
        """The name of the indicator column."""
        return f"{self.source}_{self.value}"

    def indicator(self) -> Column:
        """Return a column that is 1 for rows with this level and 0 otherwise."""
        return indicator(quoted_col(self.source).cast("string"), self.value)


def describe_levels(
    df: DataFrame, input_cols: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute ``source_column, level, indicator, ordinal, ones, zeros`` per level in one pass.

    ``ordinal`` follows the order of ``input_cols``, then the level's string value. ``weight_col``
    holds the number of rows each row represents. Cardinality is checked first, so the
    unpartitioned window never numbers more than ``MAX_NEW_COLUMNS`` levels.
    """
    values = array(
        *(nan_as_null(df.schema[name]).cast("string") for name in input_cols)
    )
    exploded = df.select(
        posexplode(values).alias("position", "level"),
        (quoted_col(weight_col) if weight_col else lit(1)).alias("rows"),
    )
    counts = materialize(
        exploded.groupBy("position", "level").agg(F.sum("rows").alias("ones"))
    )
    if counts.where(col("level").isNotNull()).count() > MAX_NEW_COLUMNS:
        raise ValueError(
            "too many levels for indicator columns; encode fewer or coarser columns"
        )
    zeros = F.sum("ones").over(Window.partitionBy("position")) - col("ones")
    source = lit(list(input_cols))[col("position")]
    return (
        counts.withColumn("zeros", zeros)
        .where(col("level").isNotNull())
        .select(
            source.alias("source_column"),
            "level",
            concat_ws("_", source, "level").alias("indicator"),
            (row_number().over(Window.orderBy("position", "level")) - 1).alias(
                "ordinal"
            ),
            "ones",
            "zeros",
        )
    )


def collect_levels(levels_df: DataFrame) -> list[Level]:
    """Collect the levels from :func:`describe_levels` to the driver, sorted by ``ordinal``."""
    return [
        Level(row.source_column, row.level)
        for row in levels_df.orderBy("ordinal").collect()
    ]


def with_indicators(
    df: DataFrame, levels: Sequence[Level], drop: Sequence[str] = ()
) -> DataFrame:
    """Append an indicator column per level, then remove the columns in ``drop``.

    Names that would be ambiguous in Spark get a numeric suffix.
    """
    retained_cols = [name for name in df.columns if name not in drop]
    names = deduplicate_names((level.name for level in levels), taken=retained_cols)
    indicators = [level.indicator().alias(name) for level, name in zip(levels, names)]
    return df.select(*columns(retained_cols), *indicators)


def one_hot_encode(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Replace ``input_cols`` with one indicator column per observed level."""
    return with_indicators(
        df, collect_levels(describe_levels(df, input_cols)), drop=input_cols
    )
