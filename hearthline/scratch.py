"""Materialize intermediate tables in shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from hearthline.sources import filesystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_dirs: ContextVar[list[str] | None] = ContextVar("scoped_folders", default=None)
_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the shared directory that is deleted when the application ends."""
    scratch_dir = f"{get_shared_dir(spark)}/hearthline-{uuid.uuid4().hex}"
    filesystem.make_temporary_folder(spark, scratch_dir)
    return scratch_dir


def create_scoped_dir(spark: SparkSession) -> str:
    """Like :func:`create_scratch_dir`, but cleaned up by any enclosing :func:`scratch_scope`."""
    scratch_dir = create_scratch_dir(spark)
    if (created_dirs := _scoped_dirs.get()) is not None:
        created_dirs.append(scratch_dir)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads the written copy.

    Use this when several jobs read the same expensive result. Unlike a cache, the copy survives
    executor loss, supports column pruning and gives the optimiser accurate size statistics. It is
    kept until the enclosing :func:`scratch_scope` exits, or otherwise until the application ends.
    """
    return _stored(df, create_scoped_dir(df.sparkSession))


def with_session_config(
    materialized_df: DataFrame, settings: Mapping[str, object]
) -> DataFrame:
    """Read a materialized table in a cloned session, so ``settings`` affect only its queries."""
    spark = materialized_df.sparkSession
    new_session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for key, value in {**inherited_conf, **settings}.items():
        new_session.conf.set(key, value)
    return new_session.read.schema(materialized_df.schema).parquet(
        f"{_materialized_dirs[materialized_df]}/rows"
    )


def drop_materialized(materialized_df: DataFrame) -> None:
    """Delete a table returned by :func:`materialize`, such as the previous iteration's result."""
    filesystem.remove_temporary_folder(
        materialized_df.sparkSession, _materialized_dirs.pop(materialized_df)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote inside the block."""
    created_dirs: list[str] = []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in created_dirs:
            filesystem.remove_temporary_folder(spark, scratch_dir)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``compute`` and delete its intermediate tables."""
    scratch_dir = create_scoped_dir(spark)
    with scratch_scope(spark):
        return _stored(compute(), scratch_dir)


def _stored(df: DataFrame, scratch_dir: str) -> DataFrame:
    path = f"{scratch_dir}/rows"
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_dirs[materialized_df] = scratch_dir
    return materialized_df
