from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from hearthline.llm import decontamination
from hearthline.llm.decontamination import add_benchmark_overlap, drop_contaminated
from hearthline.llm.wu_manber import WuManber
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_texts_df,
    values,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(text, items):
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = tokenize_words(item_text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + 13], set()).add(item_id)
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for size in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - size + 1):
            if words[start : start + size] in item_ids_by_ngram:
                hit_positions.update(range(start, start + size))
                matched_ids |= item_ids_by_ngram[words[start : start + size]]
    return len(words), hit_positions, sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("length", [1, 2, 3, 5, 13])
def test_search_finds_every_occurrence(length):
    rng = np.random.default_rng(length)
    text = rng.integers(0, 3, 5000)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    patterns = np.unique(windows[[0, -1, *rng.integers(0, len(windows), 20)]], axis=0)
    expected = set(zip(*np.nonzero((windows[:, None] == patterns).all(axis=2))))
    assert sorted(zip(*WuManber(patterns).search(text))) == sorted(expected)
    assert WuManber(patterns).search(text[: length - 1])[0].size == 0


@pytest.mark.parametrize("block_bytes", [10**6, 400])
def test_overlap_matches_brute_force_for_any_block_size(spark, block_bytes):
    rng = random.Random(0)
    items = [
        (n, generate_text(n, size))
        for n, size in enumerate([13, 14, 30, 40, 12, 5, 2], start=7)
    ]
    items += [(1, None), (2, "?!"), (3, "word " * 20), (4, "Straße"), (5, items[2][1])]
    items += [(7, "same id, other text"), (None, "an item without id")]
    texts = [
        *EDGE_CASE_TEXTS,
        "An ITEM without-id",
        "same id",
        "other text",
        "STRAßE STRASSE",
    ]
    for seed in range(150):
        samples = [rng.choice(items)[1] or "" for _ in range(3)]
        excerpts = [
            " ".join(sample.split()[rng.randint(0, 2) : rng.randint(10, 40)])
            for sample in samples
        ]
        texts.append(
            f"{excerpts[0].upper()}, {excerpts[1]}\n{generate_text(100 + seed, seed * 6)} {excerpts[2]}"
        )

    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    docs = with_conflicting_columns(create_texts_df(spark, texts))
    overlaps = values(
        add_benchmark_overlap(docs, benchmark, block_bytes=block_bytes), "overlap"
    )
    for text, overlap in zip(texts, overlaps, strict=True):
        n_words, hit_positions, item_ids = brute_force_contamination(text, items)
        assert [
            position for span in overlap.spans for position in range(*span)
        ] == sorted(hit_positions)
        assert (overlap.n_words, overlap.n_hit, overlap.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert overlap.contaminated == (0 < n_words <= 20 * len(hit_positions))


@pytest.mark.parametrize("relayed", [False, True])
def test_benchmark_index_is_built_on_executors(spark, monkeypatch, relayed):
    benchmark = spark.createDataFrame(
        [(1, "one leak"), (2, "another")], BENCHMARK_SCHEMA
    )
    driver_pid = os.getpid()
    original_init = WuManber.__init__

    def executor_only_init(matcher, patterns):
        if os.getpid() == driver_pid:
            raise AssertionError("indexed outside a task")
        original_init(matcher, patterns)

    monkeypatch.setattr(WuManber, "__init__", executor_only_init)
    if relayed:
        monkeypatch.setattr(decontamination, "_arrow_opens", lambda _: False)
    else:
        for name in ("toLocalIterator", "toArrow"):
            monkeypatch.setattr(
                type(benchmark), name, lambda *_: pytest.fail("rows were fetched")
            )
    docs = create_texts_df(spark, ["One leak, another", "clean"])
    overlaps = values(add_benchmark_overlap(docs, benchmark, block_bytes=4), "overlap")
    assert [overlap.item_ids for overlap in overlaps] == [["1", "2"], []]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    benchmark = spark.createDataFrame([(1, "leak")], BENCHMARK_SCHEMA)
    docs = with_conflicting_columns(
        create_texts_df(spark, ["leak" + " x" * 19, "leak" + " x" * 20, None])
    )
    decontaminated_df = drop_contaminated(docs.union(docs), benchmark)
    assert decontaminated_df.dtypes == docs.dtypes
    assert values(decontaminated_df, "doc_id") == [1, 1, 2, 2]


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "leak")], BENCHMARK_SCHEMA)
    assert drop_contaminated(create_texts_df(spark, []), benchmark).count() == 0
    assert (
        drop_contaminated(
            create_texts_df(spark, ["leak", None]), benchmark.limit(0)
        ).count()
        == 2
    )
