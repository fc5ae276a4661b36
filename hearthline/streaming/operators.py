"""Stateful operators for streams, where hot keys cannot be known in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, first

from hearthline.functions.columns import quoted_col, columns


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by ``keys`` (default: all columns), however late duplicates arrive.

    Streaming ``dropDuplicates`` would shuffle every duplicate to the one task that holds its state,
    whereas an aggregation combines duplicates map-side. The state records when each key was first
    seen, and a row is emitted only in that batch. This relies on ``current_timestamp`` being the
    batch timestamp, which stays the same when the batch is replayed.
    """
    keys = keys or df.columns
    first_values = (
        first(quoted_col(name)).alias(name) for name in df.columns if name not in keys
    )
    return (
        df.withColumn("_seen", current_timestamp())
        .groupBy(columns(keys))
        .agg(F.min("_seen").alias("_seen"), *first_values)
        .where(col("_seen") == current_timestamp())
        .select(columns(df.columns))
    )
