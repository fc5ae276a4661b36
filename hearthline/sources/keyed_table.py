"""Merge-on-read upserts on plain Parquet, stored as a snapshot plus subsequent change sets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthline.operators.rows import get_latest_per_key
from hearthline.operators.skew import skew_join
from hearthline.sources import filesystem

SNAPSHOT = "snapshot"
CHANGELOG = "changes"


class KeyedTable:
    """A Parquet table that supports upserts by key.

    An upsert writes only the changed rows, so its cost doesn't grow with the table. Every write
    goes to a new numbered folder and is committed once Spark writes its ``_SUCCESS`` marker, so an
    interrupted write leaves the table unchanged. Assumes a single writer at a time.

    Nothing is ever deleted: :meth:`superseded` lists the folders a retention job may remove. Only
    that method and the first access list the whole table directory. Later reads and writes look no
    further back than the current snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_change_sets: int = 32,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.max_change_sets = max_change_sets
        self._recent: list[str] = []

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current_folders())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Duplicate keys are allowed."""
        self._write(df, SNAPSHOT)

    def upsert(self, changes: DataFrame) -> None:
        """Insert changes (one per key), replacing all existing rows with those keys. Idempotent."""
        folders = self._current_folders()
        self._write(changes, CHANGELOG if folders else SNAPSHOT)
        if len(folders) > self.max_change_sets:
            self.compact()

    def compact(self) -> None:
        """Merge the change sets into a new snapshot, which can be read without a join."""
        self.replace(self.read())

    def read(self) -> DataFrame:
        """Read the current state of the table. Later writes don't affect the returned DataFrame."""
        folders = self._current_folders()
        if not folders:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        snapshot = self.spark.read.parquet(folders[0])
        if len(folders) == 1:
            return snapshot
        reader = self.spark.read.schema(snapshot.schema)
        change_sets = [
            reader.parquet(folder).withColumn("_sequence", lit(seq_num))
            for seq_num, folder in enumerate(folders[1:])
        ]
        changes = reduce(DataFrame.union, change_sets)
        unchanged_df = skew_join(
            snapshot, changes, self.keys, "anti", match_nulls=True, skewed="left"
        )
        if len(change_sets) > 1:
            changes = get_latest_per_key(changes, self.keys, ["_sequence"])
        return unchanged_df.unionByName(changes.drop("_sequence"))

    def superseded(self) -> list[str]:
        """List folders older than the current snapshot. Only earlier readers may still use them."""
        current = self._current_folders()
        return [
            folder for folder in self._all_folders() if current and folder < current[0]
        ]

    def _all_folders(self) -> list[str]:
        return filesystem.glob(
            self.spark, f"{self.path}/[0-9]*-{{{SNAPSHOT},{CHANGELOG}}}"
        )

    def _current_folders(self) -> list[str]:
        """Return the latest committed snapshot, followed by the change sets committed after it."""
        committed = []
        for folder in reversed(self._recent_folders()):
            if filesystem.exists(self.spark, f"{folder}/_SUCCESS"):
                committed.insert(0, folder)
                if folder.endswith(SNAPSHOT):
                    del self._recent[: self._recent.index(folder)]
                    return committed
        return []

    def _recent_folders(self) -> list[str]:
        """List folders since the last known snapshot, committed or not. Numbers are consecutive."""
        if not (self._recent and filesystem.exists(self.spark, self._recent[-1])):
            self._recent = self._all_folders()
        while new_folders := [
            folder
            for kind in (SNAPSHOT, CHANGELOG)
            for folder in filesystem.glob(self.spark, self._next_folder(kind))
        ]:
            self._recent += new_folders
        return self._recent

    def _next_folder(self, kind: str) -> str:
        last_seq_num = (
            int(basename(self._recent[-1]).split("-")[0]) if self._recent else 0
        )
        return f"{self.path}/{last_seq_num + 1:010d}-{kind}"

    def _write(self, df: DataFrame, kind: str) -> None:
        self._recent_folders()
        folder = self._next_folder(kind)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(folder)
