"""Size estimates that let operators choose between a simple plan and one for very large groups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.functions.columns import columns

MIN_SPREAD_BYTES = 8 * 1024
ROWS_PER_TASK = 1_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for ``df`` without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is a batch DataFrame within the session's broadcast threshold."""
    return not df.isStreaming and estimate_size_bytes(df) <= get_broadcast_threshold(df)


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the auto-broadcast join threshold in bytes. A negative value means it is disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table across the available cores before expensive per-row work.

    Spark sizes tasks by bytes and would otherwise use only one or two. Large tables are unchanged.
    """
    if not is_broadcastable(df):
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        min(num_cores, estimate_size_bytes(df) // MIN_SPREAD_BYTES + 1)
    )


def get_task_count(df: DataFrame, num_rows: int) -> int:
    """Return the task count for sorting or aggregating ``num_rows`` rows, or 0 if any will do."""
    num_tasks = math.ceil(num_rows / ROWS_PER_TASK)
    return max(num_tasks, get_shuffle_partitions(df)) if num_tasks > 1 else 0


def estimate_task_count(df: DataFrame, fan_out: int = 1) -> int:
    """Apply :func:`get_task_count` to ``df``, assuming each row yields about ``fan_out`` rows."""
    return (
        0
        if df.isStreaming or is_broadcastable(df)
        else get_task_count(df, df.count() * fan_out)
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], bound: DataFrame | None = None, fan_out: int = 1
) -> DataFrame:
    """Repartition a large table by ``keys`` so that partition size does not grow with row count.

    Spark sizes tasks by compressed bytes and caps their number, so a large table's sorts and hash
    tables grow until they spill. An aggregate or window on these keys, or a superset of them,
    needs no further shuffle. ``bound`` is counted in place of ``df`` if given; it should be
    cheaper to count and have at least as many rows.
    """
    num_tasks = estimate_task_count(df if bound is None else bound, fan_out)
    return df.repartition(num_tasks, *columns(keys)) if num_tasks else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
