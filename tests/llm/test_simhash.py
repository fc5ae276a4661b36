from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import collect_list, lit, xxhash64

from hearthline.llm.components import connected_components
from hearthline.llm.hamming import find_hamming_pairs
from hearthline.llm.queries import near_duplicate_report
from hearthline.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from hearthline.sources.datasets import load
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    generate_text,
    create_texts_df,
    values,
    with_conflicting_columns,
)

UINT64_MASK = 2**64 - 1


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_counts = Counter(
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    )
    bit_counts = [
        sum(n for value, n in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return {
        frozenset((a, b))
        for a, b in pairs
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    }


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def expected_report(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    component_by_fp = components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    docs_with_id = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in component_by_fp[fp]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def test_fingerprints_match_reference_implementation(spark):
    texts = [*EDGE_CASE_TEXTS, "A b C", "a b c d", generate_text(1, 500)]
    actual = values(create_texts_df(spark, texts), simhash("text"))
    assert actual == [to_signed_int64(fingerprint(text)) for text in texts]
    assert actual[-3] == spark.range(1).select(xxhash64(lit("a b c"))).first()[0]


@pytest.mark.parametrize(
    ("distance", "segments", "crowded_above"),
    [
        (2, 2, None),
        (2, 2, 3),
        (2, 2, 0),
        (3, 2, 20),
        (2, 3, 5),
        (1, 4, None),
        (0, 2, None),
    ],
)
def test_hamming_pairs_match_brute_force_with_and_without_bucket_scans(
    spark, distance, segments, crowded_above
):
    rng = random.Random(distance)
    flippable_bits = [0, 1, 7, 20, 21, 31, 32, 33, 42, 50, 62, 63]
    fingerprints = {
        to_signed_int64(
            base_fp
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 4)))
        )
        for base_fp in (0, UINT64_MASK, rng.getrandbits(64))
        for _ in range(120)
    }
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    pairs = find_hamming_pairs(
        fingerprints_df, distance, segments, crowded_above
    ).collect()
    assert set(map(frozenset, pairs)) == find_near_duplicate_pairs(
        fingerprints, distance
    )


def test_connected_components_of_long_chain_star_and_pairs(spark):
    edges = [(n, n + 1) for n in range(150)] + [(1000, n) for n in range(1001, 1300)]
    edges += [(2000, 2001), (2001, 2000), (3000, 3001)]
    edges_df = spark.createDataFrame(
        [*edges, (5000, 5000), (None, 1)], "x long, y long"
    )
    actual = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(collect_list("node"))
        .collect()
    )
    expected = components({node for edge in edges for node in edge}, edges)
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, set(map(frozenset, expected.values())))
    )


def test_groups_match_brute_force_on_edge_case_rows(spark, no_broadcast):
    base_text = generate_text(2, 700)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50 + n, f"{base_text} {generate_text(n, 3)}") for n in range(40)],
    ]
    rows += [(95, "same row")] * 3 + [
        (None, base_text),
        (None, "alone"),
        (96, "one id"),
        (96, base_text),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    expected = expected_report(rows)
    assert len({fp for _, fp, group_id in expected if group_id == 50}) > 5

    assert row_multiset(find_near_duplicates(docs)) == Counter(
        (doc_id, to_signed_int64(fp), group_id) for doc_id, fp, group_id in expected
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert row_multiset(deduplicated_df.select("doc_id")) == Counter(
        {(group_id,) for _, _, group_id in expected}
    )


def test_report_matches_brute_force(spark, small_dir):
    rows = load(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = Counter(
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in expected_report(rows)
    )
    assert row_multiset(near_duplicate_report(spark, small_dir)) == expected


def test_empty_table(spark):
    assert find_near_duplicates(create_texts_df(spark, [])).count() == 0
    assert drop_near_duplicates(create_texts_df(spark, [])).count() == 0
