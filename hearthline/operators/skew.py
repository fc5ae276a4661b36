"""A salted equi-join that keeps partitions balanced when the join keys are skewed.

Rows with a hot key are salted across many tasks, and the matching rows on the other side are
replicated for every salt. All other keys join as usual. Salting affects only partitioning, never
the result. The task count scales with table size to keep each task's sort bounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from hearthline.functions.columns import all_of, quoted_col, columns
from hearthline.operators import sizing
from hearthline.operators.columns import atomic_columns
from hearthline.operators.sizing import (
    is_broadcastable,
    get_shuffle_partitions,
    get_task_count,
)

SkewedSide = Literal["left", "either", "neither"]

FILTERING_JOIN_TYPES = ("semi", "anti")
JOIN_TYPES = ("inner", "left", "full", *FILTERING_JOIN_TYPES)

SKEW_SAMPLE_FRACTION = 0.01
MIN_SAMPLE_HITS = 5
# Use more salts than partitions, because several salts can hash to the same partition.
SALTS_PER_PARTITION = 4


class HotKeys(set[int]):
    """A table's hot keys, with estimated row counts for the table and its most frequent key."""

    table_rows = 0
    most_rows = 0


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    skewed: SkewedSide = "either",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join on shared key columns, returning the left columns and then the right non-key columns.

    Hot key detection is skipped for small tables, and when Spark will broadcast the right side
    and avoid a shuffle. Otherwise it costs one extra scan of the key columns.

    Args:
        how: ``inner``, ``left``, ``full``, ``semi`` or ``anti``.
        match_nulls: Whether to compare join keys with null-safe equality.
        skewed: The side that may have hot keys: ``left``, ``either`` or ``neither``.
        probe: A cheaper table with a similar key distribution, sampled in place of the left side
            to detect hot keys. For a full join, all of its keys must exist on the left side.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    on = list(on)
    if how in FILTERING_JOIN_TYPES:
        right = right.select(columns(on))
    probe = left if probe is None else probe
    is_broadcast = how != "full" and is_broadcastable(right)
    is_small = is_broadcastable(probe) and (skewed == "left" or is_broadcastable(right))
    if skewed == "neither" or is_broadcast or is_small:
        return _join(left, right, on, how, match_nulls)

    # Cast to common types so equal keys hash identically on both sides, e.g. int and bigint.
    key_schema = left.select(columns(on)).union(right.select(columns(on))).schema
    key_hash = xxhash64(
        *(quoted_col(field.name).cast(field.dataType) for field in key_schema)
    )
    left_hot_keys = detect_hot_keys(probe, key_hash)
    right_hot_keys = HotKeys()
    if skewed == "either" and how in FILTERING_JOIN_TYPES:
        right = right.distinct()
    elif skewed == "either":
        right_hot_keys = detect_hot_keys(right, key_hash)
        right_hot_keys -= left_hot_keys
    num_tasks = get_task_count(
        left, left_hot_keys.table_rows + right_hot_keys.table_rows
    )
    if not left_hot_keys and not right_hot_keys:
        return _join(left, right, on, how, match_nulls, num_tasks)

    # Scale the salt count with the most frequent key to keep the rows per salt bounded.
    hot_key_tasks = get_task_count(
        left, max(left_hot_keys.most_rows, right_hot_keys.most_rows)
    )
    num_salts = SALTS_PER_PARTITION * (hot_key_tasks or get_shuffle_partitions(left))
    can_match = all_of(
        key_col.isNotNull() for key_col in columns(() if match_nulls else on)
    )

    def add_salt(
        df: DataFrame, salted_keys: set[int], replicated_keys: set[int], flag_col: str
    ) -> DataFrame:
        is_replica = key_hash.isin(list(replicated_keys)) & can_match
        salt = when(
            key_hash.isin(list(salted_keys)), deterministic_salt(df, num_salts)
        ).otherwise(0)
        if not replicated_keys:
            return df.select("*", is_replica.alias(flag_col), salt.alias("_salt"))
        all_salts = sequence(lit(0), lit(num_salts - 1))
        row_salts = when(is_replica, all_salts).otherwise(array(salt))
        return df.select(
            "*", is_replica.alias(flag_col), explode(row_salts).alias("_salt")
        )

    joined_df = _join(
        add_salt(left, left_hot_keys, right_hot_keys, "_left_copy"),
        add_salt(right, right_hot_keys, left_hot_keys, "_right_copy"),
        [*on, "_salt"],
        how,
        match_nulls,
        num_tasks,
    )
    if how in ("left", "full"):
        # A replicated row always matches under some salt, so drop its unmatched replicas.
        is_left_replica = col("_left_copy")
        is_right_replica = col("_right_copy")
        is_matched = is_left_replica.isNotNull() & is_right_replica.isNotNull()
        joined_df = joined_df.where(
            is_matched | ~coalesce(is_left_replica, is_right_replica)
        )
    return joined_df.drop("_salt", "_left_copy", "_right_copy")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`skew_join` against a lookup table of any size that has one row per key."""
    return skew_join(df, lookup_df, on, how, skewed="left", probe=probe)


def detect_hot_keys(df: DataFrame, key: Column) -> HotKeys:
    """Sample ``df`` to find keys that would fill half a shuffle partition or a whole task.

    The number of hot keys is at most twice the partition count or the table's task count,
    whichever is larger.
    """
    max_keys = 2 * get_shuffle_partitions(df)
    sample_df = df.select(key.alias("key")).sample(SKEW_SAMPLE_FRACTION, seed=0)
    counts_df = sample_df.rollup("key").count()
    key_counts = dict(counts_df.orderBy(desc("count")).limit(max_keys + 1).collect())
    sample_size = key_counts.pop(None, 0)
    threshold = max(
        min(sample_size / max_keys, sizing.ROWS_PER_TASK * SKEW_SAMPLE_FRACTION),
        MIN_SAMPLE_HITS,
    )
    if len(key_counts) == max_keys and min(key_counts.values()) > threshold:
        key_counts = dict(
            counts_df.where(
                col("key").isNotNull() & (col("count") > threshold)
            ).collect()
        )
    hot_keys = HotKeys(
        value for value, count in key_counts.items() if count > threshold
    )
    hot_keys.table_rows = round(sample_size / SKEW_SAMPLE_FRACTION)
    hot_keys.most_rows = round(
        max(key_counts.values(), default=0) / SKEW_SAMPLE_FRACTION
    )
    return hot_keys


def deterministic_salt(df: DataFrame, num_salts: int) -> Column:
    """Return a salt in ``[0, num_salts)`` that, unlike a random one, is stable across task retries.

    The hash includes the partition ID so that even exact duplicates are spread across salts.
    """
    return pmod(F.hash(spark_partition_id(), *atomic_columns(df)), lit(num_salts))


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    match_nulls: bool,
    num_tasks: int = 0,
) -> DataFrame:
    right_aliases = {name: f"_right_key_{i}" for i, name in enumerate(on)}
    key_pairs = [
        (quoted_col(name), quoted_col(alias)) for name, alias in right_aliases.items()
    ]
    key_schema = (
        left.select(columns(on)).union(right.select(columns(on))).schema
        if num_tasks
        else None
    )
    # Strings that are equal under a collation may hash differently.
    if not num_tasks or " collate " in key_schema.simpleString():
        condition = all_of(
            a.eqNullSafe(b) if match_nulls else a == b for a, b in key_pairs
        )
    else:
        if how in FILTERING_JOIN_TYPES:
            right = right.select(
                [quoted_col(f.name).cast(f.dataType).alias(f.name) for f in key_schema]
            )
        left = _repartition_by_key_hash(
            left, "_left_route", key_schema, match_nulls, num_tasks
        )
        right = _repartition_by_key_hash(
            right, "_right_route", key_schema, match_nulls, num_tasks
        )
        # Use between(), because Spark would reshuffle on any key compared with an equality predicate.
        keys_equal = (
            a.between(b, b) | (a.isNull() & b.isNull() & lit(match_nulls))
            for a, b in key_pairs
        )
        condition = (col("_left_route") == col("_right_route")) & all_of(keys_equal)
        if how in FILTERING_JOIN_TYPES:
            # Use a left join and filter, because Spark would push a semi or anti join below the shuffle.
            right_keys_df = right.distinct().withColumnsRenamed(right_aliases)
            should_keep = (
                isnotnull("_right_route") if how == "semi" else isnull("_right_route")
            )
            filtered_df = left.join(right_keys_df, condition, "left").where(should_keep)
            return filtered_df.drop("_left_route", *right_keys_df.columns)
    joined_df = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        coalesced_keys = {
            name: coalesce(quoted_col(name), quoted_col(alias))
            for name, alias in right_aliases.items()
        }
        joined_df = joined_df.withColumns(coalesced_keys)
    return joined_df.drop(*right_aliases.values(), "_left_route", "_right_route")


def _repartition_by_key_hash(
    df: DataFrame,
    hash_col: str,
    key_schema: StructType,
    match_nulls: bool,
    num_tasks: int,
) -> DataFrame:
    """Repartition by a single hash of all keys, which Spark radix-sorts faster than the raw keys."""
    key_cols = [quoted_col(field.name).cast(field.dataType) for field in key_schema]
    # Unless nulls should match, hash them differently on each side so they are never compared.
    null_markers = (
        when(key_col.isNull(), "" if match_nulls else hash_col) for key_col in key_cols
    )
    key_hash = xxhash64(*chain.from_iterable(zip(key_cols, null_markers)))
    # Hashes don't compress, so recomputing them after the shuffle is cheaper than shuffling them.
    return df.repartition(num_tasks, key_hash).withColumn(hash_col, key_hash)
