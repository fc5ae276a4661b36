"""Run vectorised text code in Spark tasks, a few megabytes of whole texts at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from hearthline.functions.columns import quoted_col

# Working memory is a multiple of this, whatever batch size the session sets.
CHUNK_BYTES = 4 * 1024**2


def sanitize_text(text: Column | str) -> Column:
    """A text as all operators here read it: null is empty, and broken UTF-8 becomes U+FFFD."""
    value = quoted_col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(value.cast("string")), lit(""))


def iter_chunks(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut texts into runs of about ``size`` bytes, or lists into runs of so many elements."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = measure(values).fill_null(0).to_numpy()
    chunk_of_row = (np.cumsum(lengths) - lengths) // size
    firsts = np.flatnonzero(np.diff(chunk_of_row, prepend=-1)).tolist()
    return (slice(first, stop) for first, stop in pairwise([*firsts, len(values)]))


def chunked_udf(
    compute: Callable[..., pa.Array], result: pa.DataType
) -> Callable[..., Column]:
    """An Arrow UDF that gives ``compute`` its arguments in :func:`chunks` of the first one."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch if isinstance(batch, tuple) else (batch,)
            for rows in iter_chunks(arguments[0]):
                yield compute(*(argument[rows] for argument in arguments))

    apply.__name__ = compute.__name__
    return arrow_udf(apply, from_arrow_type(result))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every integer in every range, the number of the range and that integer."""
    lengths = stops - starts
    owners = np.repeat(np.arange(len(starts)), lengths)
    return (
        owners,
        np.arange(len(owners)) + (starts - lengths_to_offsets(lengths)[:-1])[owners],
    )


def distinct_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The different (row, value) pairs in ascending order. Both are below 2**31."""
    packed = np.sort(rows.astype(np.int64) << 32 | values)
    packed = packed[np.diff(packed, prepend=-1) != 0]
    return packed >> 32, packed & 0xFFFFFFFF


def group_values_by_row(
    rows: np.ndarray, values: pa.Array, row_count: int
) -> pa.ListArray:
    """Gather values, which are ordered by their row, into one list for each row."""
    offsets = lengths_to_offsets(np.bincount(rows, minlength=row_count))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
