"""Convert documents to and from one row per token, the format used for joins and aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode_outer,
    sort_array,
    struct,
    when,
)


def explode_tokens(
    documents: DataFrame, keys: Sequence[str], tokens: Column
) -> DataFrame:
    """Explode tokens into ``position`` and ``term`` rows. An empty text gets one null-term row."""
    return documents.select(*keys, posexplode_outer(tokens).alias("position", "term"))


def collect_tokens(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each document's non-null terms into a ``tokens`` array, ordered by position.

    This is the inverse of :func:`explode_tokens`.
    """
    indexed_term = when(col("term").isNotNull(), struct("position", "term"))
    return df.groupBy(*keys).agg(
        sort_array(collect_list(indexed_term))["term"].alias("tokens")
    )
