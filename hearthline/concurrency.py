"""Submit independent Spark jobs at the same time, and share what several of them need."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an action for each item, in the caller's job group and scratch scope.

    Results keep the items' order. After a failure, the actions that haven't started are skipped.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each call gets its own copy of the caller's properties, because Spark writes to them.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def computed_once(compute: Callable) -> property:
    """A property that is computed on first use, while other threads that want it wait.

    ``functools.cached_property`` takes no lock, and a ``pyspark.ml`` stage would evaluate it every
    time that it lists its parameters.
    """
    slot = f"_known_{compute.__name__}"

    @wraps(compute)
    def get(owner):
        with vars(owner).setdefault(f"{slot}_lock", Lock()):
            if slot not in vars(owner):
                setattr(owner, slot, compute(owner))
        return getattr(owner, slot)

    return property(get)
