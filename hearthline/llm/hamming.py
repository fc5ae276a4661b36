"""Hamming similarity join on 64-bit fingerprints, by multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments, each of which keys a hash table. By the pigeonhole principle,
two fingerprints within the maximum distance are within a smaller radius in at least one segment.
Each fingerprint therefore probes a small Hamming ball around each of its segments, and candidates
are verified on all 64 bits.

A bucket is not scanned if it has more entries than there are ways to complete a match in the
remaining bits. A probe into such a hot bucket enumerates those completions instead and looks up the
full fingerprints. No pairs are missed, and the work per fingerprint is bounded regardless of skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    from_json,
    lit,
    posexplode,
)

from hearthline.operators.skew import lookup_join, skew_join
from hearthline.scratch import materialize

FINGERPRINT_BITS = 64
BUCKET_KEYS = ["segment", "value"]


class Segment(NamedTuple):
    """A range of fingerprint bits and the Hamming radius to search within it."""

    bits: range
    radius: int

    @property
    def other_bits(self) -> list[int]:
        return [bit for bit in range(FINGERPRINT_BITS) if bit not in self.bits]


def plan_segments(max_distance: int, num_segments: int) -> list[Segment]:
    """Return segments with the smallest radii that cover every pair within ``max_distance``."""
    if max_distance < 0 or not 1 <= num_segments <= FINGERPRINT_BITS:
        raise ValueError(
            f"need a distance of 0 or more and 1 to {FINGERPRINT_BITS} segments"
        )
    radius, remainder = divmod(max_distance, num_segments)
    segments = [
        Segment(
            range(
                i * FINGERPRINT_BITS // num_segments,
                (i + 1) * FINGERPRINT_BITS // num_segments,
            ),
            radius - (i > remainder),
        )
        for i in range(num_segments)
    ]
    return [segment for segment in segments if segment.radius >= 0]


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    num_segments: int = 2,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return the ``fingerprint, other`` pairs that differ in at most ``max_distance`` bits.

    Each segment that finds a pair emits it once, in one direction only.

    Args:
        fingerprints: A materialized DataFrame of distinct ``fingerprint`` values.
        num_segments: More segments give smaller Hamming balls but larger buckets. Two works well
            for billions of rows.
        max_bucket_size: The largest bucket to scan. This does not affect the result.
    """
    segments = plan_segments(max_distance, num_segments)
    completion_masks = [
        _hamming_ball_masks(segment.other_bits, max_distance) for segment in segments
    ]
    fingerprint = col("fingerprint")
    other = col("other")
    flip_mask = col("flip")

    segment_values = array(
        *(
            fingerprint.bitwiseAND(lit(_bit_mask(segment.bits)).cast("long"))
            for segment in segments
        )
    )
    entries = fingerprints.select(
        fingerprint, posexplode(segment_values).alias(*BUCKET_KEYS)
    )
    size_limit = (
        max(map(len, completion_masks)) if max_bucket_size is None else max_bucket_size
    )
    bucket_sizes = entries.groupBy(*BUCKET_KEYS).count()
    hot_buckets = materialize(
        bucket_sizes.where(col("count") > size_limit).drop("count")
    )

    probe_masks = _lookup_segment_masks(
        [_hamming_ball_masks(segment.bits, segment.radius) for segment in segments]
    )
    # Only probe from larger segment values to smaller or equal ones, which halves the probes.
    probes = (
        entries.withColumn("flip", explode(probe_masks))
        .where(col("value").bitwiseXOR(flip_mask) <= col("value"))
        .withColumn("value", col("value").bitwiseXOR(flip_mask))
    )
    is_match = (bit_count(fingerprint.bitwiseXOR(other)) <= max_distance) & (
        (flip_mask != 0) | (other < fingerprint)
    )

    scannable_entries = lookup_join(
        entries, hot_buckets, BUCKET_KEYS, "anti"
    ).withColumnRenamed("fingerprint", "other")
    scanned_pairs = (
        skew_join(probes, scannable_entries, BUCKET_KEYS, skewed="left")
        .where(is_match)
        .select(fingerprint, other)
    )
    if hot_buckets.isEmpty():
        return scanned_pairs
    enumerated_pairs = (
        lookup_join(probes, hot_buckets, BUCKET_KEYS, "semi")
        .withColumn("rest", explode(_lookup_segment_masks(completion_masks)))
        .withColumn("other", fingerprint.bitwiseXOR(flip_mask).bitwiseXOR(col("rest")))
        .where(is_match)
        .join(fingerprints.select(fingerprint.alias("other")), "other", "semi")
    )
    return scanned_pairs.union(enumerated_pairs.select(fingerprint, other))


def _bit_mask(bits: Sequence[int]) -> int:
    return int(np.uint64(sum(1 << bit for bit in bits)).astype(np.int64))


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Return all XOR masks that flip at most ``radius`` of the given bits."""
    return [
        _bit_mask(subset)
        for size in range(radius + 1)
        for subset in combinations(bits, size)
    ]


def _lookup_segment_masks(masks: list[list[int]]) -> Column:
    return from_json(lit(str(masks)), "array<array<bigint>>")[col("segment")]
