"""Write a job's results to its output folder, one Parquet table per result."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthline.concurrency import map_concurrently
from hearthline.operators.aggregate import pivot_wider
from hearthline.scratch import create_scratch_dir
from hearthline.sources.tables import replace_table


class ReportFolder:
    """Writes named results, each overwriting only the previous result of the same name.

    If no path is given, results go to a scratch directory that is deleted on application exit.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = (path or create_scratch_dir(spark)).rstrip("/")

    def path(self, name: str) -> str:
        """Return the output path of a result."""
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result and read it back, so downstream steps don't recompute it."""
        return replace_table(df, self.path(name))

    def write_all(self, results: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent results concurrently, as each is too small to saturate a cluster."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, results[name]), results
        )
        return dict(zip(results, written_dfs))

    def write_long_and_wide(
        self,
        name: str,
        long_df: DataFrame,
        index: Sequence[str],
        pivot_col: str,
        measures: Sequence[str] | None = None,
    ) -> DataFrame:
        """Write a long-format result, plus a pivoted ``<name>_<measure>`` table for each measure.

        By default, every column other than ``index`` and ``pivot_col`` is a measure.
        """
        written_df = self.write(name, long_df)

        def write_wide(measure: str) -> None:
            self.write(
                f"{name}_{measure}",
                pivot_wider(written_df, index, [pivot_col], measure),
            )

        map_concurrently(
            self.spark,
            write_wide,
            measures or written_df.drop(*index, pivot_col).columns,
        )
        return written_df
