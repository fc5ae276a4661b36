"""Streaming sinks that write to a table and store their checkpoint next to it."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from hearthline.operators.skew import skew_join
from hearthline.scratch import materialize, scratch_scope
from hearthline.sources import filesystem
from hearthline.sources.keyed_table import KeyedTable
from hearthline.sources.tables import replace_table

# Without a watermark, state grows with the number of keys, so keep it in RocksDB, off the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class RunningStream:
    """A handle to the queries that write a table. ``read`` returns the table's current contents."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def alongside(self, other: RunningStream) -> RunningStream:
        """Return a handle that awaits and stops both streams but reads only this one's table."""
        return RunningStream([*self.queries, *other.queries], self.read)

    def without(self, *col_names: str) -> RunningStream:
        """Return a handle whose ``read`` drops the given internal bookkeeping columns."""
        return RunningStream(self.queries, lambda: self.read().drop(*col_names))

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate and return the table."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. Restarting with the same folder resumes from the checkpoint."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamOutput:
    """The output folder for a stream's tables and checkpoints, and its trigger interval.

    Without an ``interval`` such as ``"1 minute"``, the stream uses the ``availableNow`` trigger: it
    processes all available data and then terminates.
    """

    folder: str
    interval: str | None = None

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> RunningStream:
        """Upsert a streaming aggregate into a keyed table, writing only the groups that change.

        The write is idempotent: a batch replayed after a restart upserts the same rows again.
        """
        return self._keep(
            name, df, keys, df, lambda table, batch_df, _: table.upsert(batch_df)
        )

    def merge(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        aggregates: Sequence[Column],
    ) -> RunningStream:
        """Maintain a keyed table of ``aggregates`` by merging in each micro-batch.

        The aggregates must work on both input rows and their own partial results. Use this for
        streams that already contain the one streaming aggregation allowed. Each stored row records
        the id of its last batch, so a batch replayed after a restart is not counted twice.
        """

        def write_batch(table: KeyedTable, batch_df: DataFrame, batch_id: int) -> None:
            delta_df = materialize(batch_df.groupBy(*keys).agg(*aggregates))
            partials_df = delta_df.withColumn("last_batch", lit(-1).cast("long"))
            if table.exists():
                stored_df = skew_join(
                    table.read(), delta_df, keys, "semi", True, skewed="neither"
                )
                partials_df = partials_df.unionByName(stored_df)
            merged_df = partials_df.groupBy(*keys).agg(
                *aggregates, F.max("last_batch").alias("last_batch")
            )
            pending_df = merged_df.where(col("last_batch") < batch_id)
            table.upsert(
                pending_df.withColumn("last_batch", lit(batch_id).cast("long"))
            )

        return self._keep(
            name, df, keys, df.groupBy(*keys).agg(*aggregates), write_batch
        )

    def accumulate(
        self,
        name: str,
        df: DataFrame,
        merge_batch: Callable[[DataFrame | None, DataFrame], DataFrame],
    ) -> RunningStream:
        """Maintain a small table of running aggregates, overwriting it on each micro-batch.

        ``merge_batch`` takes the stored table (initially None) and a batch, and returns the new
        table. The aggregates and the batch id are stored in a single write, so a batch replayed
        after a restart is detected and skipped.
        """
        spark = df.sparkSession
        table = KeyedTable(spark, f"{self.folder}/{name}", keys=())

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            stored_df = table.read() if table.exists() else None
            if (
                stored_df is None
                or stored_df.where(col("last_batch") >= batch_id).isEmpty()
            ):
                table.replace(
                    merge_batch(stored_df, batch_df).withColumn(
                        "last_batch", lit(batch_id)
                    )
                )

        def read() -> DataFrame:
            if table.exists():
                return table.read().drop("last_batch")
            return merge_batch(None, spark.createDataFrame([], df.schema))

        return RunningStream([self._start(name, df, write_batch)], read)

    def append(
        self,
        name: str,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> RunningStream:
        """Append each micro-batch exactly once, after an optional batch-only ``transform``.

        Each batch is written to its own partition, which is overwritten if the batch is replayed.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._write_batch(name, batch_id, transform(batch_df))

        read = partial(self._read_batches, name, df, transform)
        return RunningStream([self._start(name, df, write_batch)], read)

    def append_with_history(
        self,
        name: str,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> RunningStream:
        """Like :meth:`append`, but write the result of ``combine(batch, all earlier input rows)``.

        The input rows are stored in a separate table, ``<name>_history``.
        """
        history_name = f"{name}_history"

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_df = self._write_batch(history_name, batch_id, batch_df)
            stored_df = new_df.sparkSession.read.schema(new_df.schema).parquet(
                f"{self.folder}/{history_name}"
            )
            history_df = stored_df.where(col("batch") < batch_id).drop("batch")
            self._write_batch(name, batch_id, combine(new_df, history_df))

        read = partial(
            self._read_batches, name, df, lambda empty_df: combine(empty_df, empty_df)
        )
        return RunningStream([self._start(name, df, write_batch)], read)

    def progress_folder(self, name: str) -> str:
        """Return the checkpoint location of a table's query. It exists once the query starts."""
        return f"{self.folder}/progress/{name}"

    def _keep(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        template_df: DataFrame,
        write_batch: Callable[[KeyedTable, DataFrame, int], None],
    ) -> RunningStream:
        table = KeyedTable(df.sparkSession, f"{self.folder}/{name}", keys)

        def read() -> DataFrame:
            return (
                table.read().select(template_df.columns)
                if table.exists()
                else _empty_like(template_df)
            )

        return RunningStream([self._start(name, df, partial(write_batch, table))], read)

    def _write_batch(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        return replace_table(df, f"{self.folder}/{name}/batch={batch_id}")

    def _read_batches(
        self, name: str, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        spark = df.sparkSession
        path = f"{self.folder}/{name}"
        if filesystem.glob(spark, f"{path}/batch=*/*.parquet"):
            return spark.read.parquet(path).drop("batch")
        return transform(_empty_like(df))

    def _start(
        self, name: str, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(df.sparkSession):
                write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.outputMode("update").foreachBatch(write_and_clean_up)
        with _QUERY_START_LOCK, _use_state_store_config(df.sparkSession):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.progress_folder(name)
            )


def _empty_like(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], df.schema).limit(0)


@contextmanager
def _use_state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any state store settings that the session has not set.

    A query copies the session config when it starts, so they can be unset afterwards.
    """
    unset_keys = [
        key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
