"""Load tables from a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Caps the micro-batch size, which also limits how much data a hot key can send to one task.
# A backlog is processed in multiple batches, each committing its progress.
BYTES_PER_BATCH = 8 * 1024**3


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def load_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Load several tables from a data directory, keyed by table name."""
    return {table: load(spark, data_dir, table) for table in tables}


def read_stream(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a directory as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # By default Spark skips files that are a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def load_stream(
    spark: SparkSession, data_dir: str, table: str, schema: str
) -> DataFrame:
    """Load a table from a data directory as a stream."""
    # The streaming file source rejects a single-file path but accepts a glob matching only that file.
    return read_stream(spark, table_path(data_dir, f"{{{table}}}"), schema)
