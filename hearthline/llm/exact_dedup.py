"""Exact deduplication using salted aggregation to handle skew.

Duplicates are aggregated in three stages: within each input partition, within each salted digest
group, and across salts. Every stage includes the full content in the grouping key, so the digest is
only used for partitioning and a hash collision never merges different texts. No matter how many
duplicates a text has, a task receives it at most once per input partition assigned to its salt,
and once per salt in the final stage.

Texts are duplicates if they are identical after removing ASCII whitespace. Null is treated as an
empty string. In each group, the text with the most code points is kept, with ties broken by the
smallest id (nulls last). Every row is counted, including fully identical rows, and exactly one row
per group is kept. Empty input gives an empty result. Only the id and text columns are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from hearthline.llm.batches import sanitize_text
from hearthline.llm.rows import document_key, filter_documents_by_key
from hearthline.operators.skew import lookup_join
from hearthline.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
NUM_SALTS = 64

DigestFunction = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a text column as 32 raw bytes."""
    return unhex(sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = NUM_SALTS,
    digest: DigestFunction = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row."""
    hashed_df = _hash_and_rank_texts(docs, id_col, text_col, digest)
    groups_df = _groups(hashed_df, salts)
    # The row id breaks ties between identical rows. Materializing keeps it stable.
    members_df = materialize(
        _resolve_hash_collisions(hashed_df, groups_df).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    group_keys = ["digest", "variant"]
    kept_rows_df = members_df.groupBy(*group_keys).agg(
        F.min(struct("rank", "row"))["row"].alias("kept_row")
    )
    group_summary_df = groups_df.drop("content").join(kept_rows_df, group_keys)
    return lookup_join(members_df, group_summary_df, group_keys).select(
        col("rank.key.id").alias("doc_id"),
        col("winner.key.id").alias("keep_id"),
        "group_size",
        (col("row") == col("kept_row")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = NUM_SALTS,
    digest: DigestFunction = sha256,
) -> DataFrame:
    """Keep one row per group of duplicate texts, with all its columns unchanged."""
    groups_df = _aggregate_duplicate_groups(
        _hash_and_rank_texts(docs, id_col, text_col, digest), salts
    )
    return filter_documents_by_key(
        docs, groups_df.select("winner.key"), id_col, text_col
    )


def _hash_and_rank_texts(
    docs: DataFrame, id_col: str, text_col: str, digest: DigestFunction
) -> DataFrame:
    """Return normalized ``content``, its ``digest`` and a ``rank``. The lowest rank is kept."""
    content = text = sanitize_text(text_col)
    for character in WHITE_SPACE:
        content = replace(content, lit(character))
    rank = struct(
        (-length(text)).alias("brevity"), document_key(id_col, text_col).alias("key")
    )
    ranked_df = docs.select(content.alias("content"), rank.alias("rank"))
    return ranked_df.withColumn("digest", digest(col("content")))


def _aggregate_duplicate_groups(hashed_df: DataFrame, salts: int) -> DataFrame:
    """Return ``digest, content, winner, group_size`` per distinct text, partitioned by digest."""
    # Each partition has one salt, so Spark's map-side partial aggregation deduplicates it locally.
    salted_df = hashed_df.withColumn("salt", spark_partition_id() % salts)
    per_salt_df = salted_df.groupBy("digest", "salt", "content").agg(
        F.min("rank").alias("rank"), count("*").alias("copies")
    )
    return (
        per_salt_df.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("rank").alias("winner"), F.sum("copies").alias("group_size"))
    )


def _groups(hashed_df: DataFrame, salts: int) -> DataFrame:
    """Materialize the duplicate groups, numbering those that share a digest with ``variant``.

    Variants start at 1. Only later variants keep their content, which is enough to resolve
    hash collisions.
    """
    variant = row_number().over(Window.partitionBy("digest").orderBy("content"))
    groups_df = _aggregate_duplicate_groups(hashed_df, salts).withColumn(
        "variant", variant
    )
    return materialize(
        groups_df.withColumn("content", when(col("variant") > 1, col("content")))
    )


def _resolve_hash_collisions(hashed_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return ``rank, digest, variant`` per row, joining on content only if digests collided."""
    collisions_df = groups_df.where(col("variant") > 1).select(
        "digest", "content", "variant"
    )
    if collisions_df.isEmpty():
        return hashed_df.select("rank", "digest", lit(1).alias("variant"))
    joined_df = lookup_join(hashed_df, collisions_df, ["digest", "content"], "left")
    return joined_df.select(
        "rank", "digest", coalesce("variant", lit(1)).alias("variant")
    )
