"""Near-duplicate detection using SimHash fingerprints of word shingles.

Documents with identical fingerprints are first collapsed into one node, so exact duplicates never
generate pairs. Edges come from :mod:`hearthline.llm.hamming`, and each connected component of the
resulting graph is a near-duplicate group.

Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than the
shingle size forms a single shingle. Null, empty and blank texts have fingerprint zero, which is
matched like any other fingerprint. Duplicate rows and ids each get a result. A group's id is null
only if all of its document ids are null. Empty input produces empty output, and other columns do
not affect the grouping.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from xxhash import xxh64_intdigest

from hearthline.llm.batches import chunked_udf, sanitize_text
from hearthline.llm.components import connected_components
from hearthline.llm.hamming import FINGERPRINT_BITS, find_hamming_pairs
from hearthline.llm.rows import document_key, filter_documents_by_key
from hearthline.operators.skew import lookup_join
from hearthline.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the text as a long.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return chunked_udf(compute_fingerprints, pa.int64())(sanitize_text(text))


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id)."""
    fingerprints = _fingerprint_documents(docs, id_col, text_col, shingle_words)
    return lookup_join(
        fingerprints, _find_representatives(fingerprints, max_distance), ["fingerprint"]
    ).select(
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with the lowest id and all columns intact."""
    representatives = _find_representatives(
        _fingerprint_documents(docs, id_col, text_col, shingle_words), max_distance
    )
    retained_keys = representatives.where(col("first") == col("leader")).select(
        "leader"
    )
    return filter_documents_by_key(docs, retained_keys, id_col, text_col)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _fingerprint_documents(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int
) -> DataFrame:
    key = document_key(id_col, text_col).alias("key")
    return materialize(
        docs.select(key, simhash(text_col, shingle_words).alias("fingerprint"))
    )


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each fingerprint's lowest document key (``first``) and its group's (``leader``)."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components = connected_components(find_hamming_pairs(nodes, max_distance))
    connected_nodes = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    representatives = connected_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    node_representatives = lookup_join(
        components, representatives, ["component"]
    ).select(col("node").alias("fingerprint"), "leader")
    joined = nodes.join(node_representatives, "fingerprint", "left")
    return joined.withColumn("leader", coalesce("leader", "first"))
