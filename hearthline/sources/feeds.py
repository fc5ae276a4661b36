"""Merge a change data capture (CDC) feed into a table, keeping the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from hearthline.functions.columns import columns
from hearthline.operators.rows import get_latest_per_key
from hearthline.operators.sizing import estimate_task_count
from hearthline.operators.skew import lookup_join
from hearthline.scratch import materialize
from hearthline.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class ChangeFeed:
    """The merge keys and version ordering of a CDC feed.

    Args:
        keys: Columns used to match a change to the rows it replaces.
        version: Columns used to order a key's changes. The highest version is the latest, and
            nulls sort lowest.
    """

    keys: Sequence[str]
    version: Sequence[str]

    def winners(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key, regardless of arrival order or duplicate delivery."""
        return get_latest_per_key(changes, self.keys, self.version)

    def apply(self, df: DataFrame, latest_changes: DataFrame) -> DataFrame:
        """Return ``df`` with the rows of each changed key replaced by its latest change."""
        unchanged_df = lookup_join(df, latest_changes, self.keys, "anti")
        return unchanged_df.unionByName(latest_changes.select(df.columns))

    def open(self, spark: SparkSession, path: str) -> KeyedTable:
        """Return the feed's target table at ``path``."""
        return KeyedTable(spark, path, self.keys)

    def store(self, table: KeyedTable, df: DataFrame, changes: DataFrame) -> None:
        """Start the table afresh from the distinct rows, all with the outcome ``kept``.

        ``changes`` only lends its types to the version columns, which start out null. A long table
        is stored in key order, in which it and every later shuffle of it compress far better.
        """
        null_versions = {
            name: lit(None).cast(changes.schema[name].dataType) for name in self.version
        }
        if num_partitions := estimate_task_count(df):
            sort_cols = columns(dict.fromkeys([*self.keys, *df.columns]))
            deduped_df = (
                df.repartitionByRange(num_partitions, *sort_cols)
                .distinct()
                .sortWithinPartitions(sort_cols)
            )
        else:
            deduped_df = df.distinct()
        table.replace(deduped_df.withColumns({**null_versions, "outcome": lit("kept")}))

    def merge(self, table: KeyedTable, changes: DataFrame) -> None:
        """Upsert the latest change per key, setting ``outcome`` to ``updated`` or ``inserted``.

        No other rows are written. Versions are stored with the rows, so a stale change that arrives
        in a later feed does not overwrite a newer one.
        """
        target_df = table.read()
        keys = list(self.keys)
        latest_changes = materialize(
            self.winners(changes.select(target_df.drop("outcome").columns))
        )
        version = struct(*self.version)
        matched_df = lookup_join(
            target_df.select(*keys, *self.version), latest_changes, keys, "semi"
        )
        stored_versions = matched_df.groupBy(keys).agg(F.max(version).alias("_stored"))
        is_new = col("_stored").isNull()
        table.upsert(
            latest_changes.join(stored_versions, keys, "left")
            .where(is_new | (version >= col("_stored")))
            .withColumn("outcome", when(is_new, "inserted").otherwise("updated"))
            .select(target_df.columns)
        )
