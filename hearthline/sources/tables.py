"""Read and write tables. A name with a slash is a Parquet path; any other is a catalog table."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthline.scratch import materialize, scratch_scope
from hearthline.sources.filesystem import exists, require_replaceable


def _is_path(name: str) -> bool:
    return "/" in name


def qualify_table_name(database: str, table: str) -> str:
    """Return the fully qualified name of a table in a directory or catalog database."""
    return (
        f"{database.rstrip('/')}/{table}"
        if _is_path(database)
        else f"{database}.{table}"
    )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table from a Parquet path or the catalog."""
    return spark.read.parquet(name) if _is_path(name) else spark.table(name)


def replace_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    location: str | None = None,
) -> DataFrame:
    """Create or overwrite a table with ``df``, and return a DataFrame that reads from it.

    Nothing is ever appended, so rerunning after an interruption leaves one complete table. An
    existing table is overwritten only after all new rows are materialized in the shared scratch
    directory, so it survives a failed computation and ``df`` may read from it. ``location`` stores
    a catalog table's files outside the warehouse directory.
    """
    spark = df.sparkSession
    table_path = name if _is_path(name) else location
    if table_path:
        require_replaceable(
            spark, table_path, "a stored table", "part-*.parquet", "*=*"
        )
    table_exists = (
        exists(spark, name) if _is_path(name) else spark.catalog.tableExists(name)
    )
    with scratch_scope(spark):
        writer = (materialize(df) if table_exists else df).write.format("parquet")
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if _is_path(name):
            writer.save(name)
            return spark.read.schema(df.schema).parquet(name)
        if location:
            writer = writer.option("path", location)
        writer.saveAsTable(name)
        return spark.table(name)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows that can be read without launching tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
