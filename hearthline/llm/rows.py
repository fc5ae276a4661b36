"""Helpers for joining results computed on ids and hashes back to the full rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    min_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from hearthline.functions.columns import quoted_col
from hearthline.operators.columns import atomic_columns
from hearthline.operators.sizing import get_broadcast_threshold
from hearthline.operators.skew import lookup_join

MAX_BROADCAST_BYTES = 32 * 1024**2


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key from the document id and a hash of its text.

    The hash distinguishes documents with null or duplicate ids. Keys sort by id, nulls last.
    """
    doc_id = quoted_col(id_col)
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        xxhash64(quoted_col(text_col)).alias("version"),
    )


def filter_documents_by_key(
    docs: DataFrame, keys: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one full row of ``docs`` for each :func:`document_key` in the single-column ``keys``.

    Partial aggregation deduplicates rows before the shuffle, and the join reuses that shuffle.
    """
    keyed = docs.select(
        document_key(id_col, text_col).alias("key"),
        struct("*").alias("row"),
        xxhash64(*atomic_columns(docs)).alias("tie_break"),
    )
    deduplicated = keyed.groupBy("key").agg(min_by("row", "tie_break").alias("row"))
    return deduplicated.join(keys.toDF("key"), "key", "semi").select("row.*")


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], probe: DataFrame | None = None
) -> DataFrame:
    """Left-join a DataFrame with large rows to a materialised lookup table with unique join keys.

    The lookup table is broadcast if its estimated size is at most ``MAX_BROADCAST_BYTES``, which
    avoids shuffling ``df``. If it is larger, or broadcast joins are disabled for the session, a
    shuffle join is used with hot keys salted.
    """
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= MAX_BROADCAST_BYTES and get_broadcast_threshold(lookup) >= 0:
        return df.join(broadcast(lookup), list(on), "left")
    return lookup_join(df, lookup, on, "left", probe)
