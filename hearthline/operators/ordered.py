"""Skew-tolerant running totals that split large groups across tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from hearthline.functions.columns import columns
from hearthline.operators.sizing import (
    ROWS_PER_TASK,
    is_broadcastable,
    get_shuffle_partitions,
)
from hearthline.scratch import materialize

# Groups smaller than this fraction of ``rows_per_task`` are never worth splitting.
NEGLIGIBLE_FRACTION = 0.01


def with_running_total(
    df: DataFrame,
    name: str,
    amount: Column,
    order: Sequence[str],
    by: Sequence[str] = (),
    bound: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add the cumulative sum of a non-null ``amount`` per group, including the current row.

    A plain window is used if no group exceeds the average partition size. Otherwise the table is
    range-partitioned into slices that are summed independently, and a group that spans slices is
    offset by its total from the preceding ones.

    Args:
        order: Columns that define a strict ordering within each group.
        bound: A table that is cheaper to count than ``df`` and whose groups are at least as large.
    """

    def cumulative_sum(*partition_cols: Column | str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(columns(order))
        return F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    num_slices = _required_slice_count(
        df if bound is None else bound, by, rows_per_task
    )
    if num_slices == 1:
        return df.withColumn(name, cumulative_sum(*columns(by)))

    # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
    range_partitioned = df.repartitionByRange(num_slices, *columns([*by, *order]))
    sliced = materialize(range_partitioned.withColumn("_slice", spark_partition_id()))
    join_key = struct("_slice", *columns(by))
    slice_window = Window.partitionBy(columns(by)).orderBy("_slice")
    offsets = (
        sliced.groupBy("_slice", *columns(by))
        .agg(F.sum(amount).alias("_total"))
        .select(
            join_key.alias("_piece"),
            F.sum("_total")
            .over(slice_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carried"),
        )
        .where(col("_carried").isNotNull())
    )
    # Only a slice's first group can have an offset, so at most one row per slice is broadcast.
    return (
        sliced.repartitionById(num_slices, "_slice")
        .withColumn("_piece", join_key)
        .join(broadcast(offsets), "_piece", "left")
        .withColumn(
            name, cumulative_sum("_slice", *columns(by)) + coalesce("_carried", lit(0))
        )
        .drop("_slice", "_piece", "_carried")
    )


def _required_slice_count(df: DataFrame, by: Sequence[str], rows_per_task: int) -> int:
    """Return the number of even slices needed, or 1 if no group would overload or delay a task."""
    if is_broadcastable(df):
        return 1
    group_sizes = df.groupBy(columns(by)).agg(F.count("*").alias("_rows"))
    max_group_rows, total_rows = (
        count or 0 for count in group_sizes.agg(F.max("_rows"), F.sum("_rows")).first()
    )
    num_slices = max(math.ceil(total_rows / rows_per_task), get_shuffle_partitions(df))
    return (
        num_slices
        if max_group_rows
        > max(total_rows / num_slices, rows_per_task * NEGLIGIBLE_FRACTION)
        else 1
    )
