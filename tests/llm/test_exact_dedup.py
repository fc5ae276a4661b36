from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from hearthline.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    create_texts_df,
    with_conflicting_columns,
)

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[
        (20, "a b"),
        (21, "ab"),
        (22, " a\tb\n"),
        (23, "a \r\nb"),
        (24, "A b"),
        (25, "a b"),
    ],
    *[(30, "same row")] * 3,
    *[(31, "one id"), (31, "two texts"), (31, "one  id")],
    *[(None, "no id"), (None, "no id"), (None, "some id"), (32, "some id")],
    *[(100 + i, "hot text") for i in range(300)],
]


def brute_force_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((doc_id, text))
    for members in groups.values():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
    return list(groups.values())


def colliding_digest(content):
    return length(content) % 3


@pytest.mark.parametrize("digest", [sha256, colliding_digest])
def test_groups_match_brute_force_even_if_digests_collide(spark, digest, no_broadcast):
    docs = with_conflicting_columns(
        spark.createDataFrame(ROWS, "doc_id long, text string")
    )
    groups = brute_force_duplicate_groups(ROWS)

    assert row_multiset(
        find_exact_duplicates(docs, salts=3, digest=digest).drop("digest")
    ) == Counter(
        (doc_id, members[0][0], len(members), rank == 0)
        for members in groups
        for rank, (doc_id, _) in enumerate(members)
    )
    deduplicated_df = drop_exact_duplicates(docs, salts=3, digest=digest)
    assert deduplicated_df.dtypes == docs.dtypes
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        members[0] for members in groups
    )


def test_digest_ignores_whitespace(spark):
    (row,) = find_exact_duplicates(create_texts_df(spark, [" é\n x"])).collect()
    assert row.digest == hashlib.sha256("éx".encode()).digest()


def test_empty_table(spark):
    assert find_exact_duplicates(create_texts_df(spark, [])).count() == 0
    assert drop_exact_duplicates(create_texts_df(spark, [])).count() == 0
