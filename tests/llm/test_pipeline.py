"""Tests for the pipeline and predefined queries, using synthetic corpora with injected cases."""

from __future__ import annotations

import pytest

import corpus_pipeline
from hearthline.llm import queries, queries_sql
from hearthline.scratch import materialize
from hearthline.sources.datasets import load, table_path
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    values,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql

BENCHMARK_TEXT = generate_text(500, 30)
LONG_TEXT = generate_text(501, 3000)
CLEAN_DOCUMENTS = [(n, generate_text(n, 200), "aa", "web", 0) for n in range(20)]
EDGE_CASE_DOCUMENTS = [
    (20, LONG_TEXT, None, None, None),
    (21, f"{generate_text(21, 1000)} {BENCHMARK_TEXT}", "aa", "web", 0),
    (30, None, "aa", "web", 0),
    (31, "12 + 30 = 42", "aa", "web", 0),
    CLEAN_DOCUMENTS[0],
    (40, CLEAN_DOCUMENTS[1][1].replace(" ", "", 3), "aa", "web", 0),
    (50, f"{LONG_TEXT} indeed", "aa", "web", 0),
    (60, f"{generate_text(60, 100)} {BENCHMARK_TEXT.upper()}", "aa", "web", 0),
]
DOCUMENT_REPORTS = [
    queries.personal_data_report,
    queries.exact_duplicate_report,
    queries.license_report,
    queries.contamination_report,
    queries.near_duplicate_report,
    queries.language_report,
    queries.token_report,
    queries.toxicity_report,
]


def write_data_folder(spark, data_dir, documents) -> str:
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "benchmark": (
            [(1, BENCHMARK_TEXT), (2, None), (10, "two words")],
            "item_id long, text string",
        ),
        "labels": (
            [(0, 1), (0, 0), (2, 0), (None, 1), (4, None)],
            "doc_id long, toxic int",
        ),
    }
    for name, (rows, schema) in tables.items():
        df = with_conflicting_columns(spark.createDataFrame(rows, schema))
        df.coalesce(2).write.parquet(table_path(data_dir, name))
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    return write_data_folder(
        spark, tmp_path_factory.mktemp("planted"), CLEAN_DOCUMENTS + EDGE_CASE_DOCUMENTS
    )


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    edge_case_rows = [
        ([None, 7][n % 2], text, None, None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return write_data_folder(
        spark,
        tmp_path_factory.mktemp("odd"),
        CLEAN_DOCUMENTS + EDGE_CASE_DOCUMENTS + edge_case_rows + edge_case_rows,
    )


def test_each_stage_drops_only_expected_documents(spark, planted_dir):
    docs = load(spark, planted_dir, "documents")
    expected_ids = values(docs, "doc_id")
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[30, 31], [0, 40], [50], [60]]
    ):
        filtered_df = materialize(stage(spark, docs, planted_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert (values(filtered_df, "doc_id"), filtered_df.dtypes) == (
            expected_ids,
            docs.dtypes,
        ), name
        assert filtered_df.drop("a.b").exceptAll(docs.drop("a.b")).isEmpty(), name
        docs = filtered_df


def test_run_tokenizes_edge_case_rows_that_pass_filters(spark, odd_dir):
    rows = corpus_pipeline.run(spark, odd_dir).collect()
    assert {row.doc_id for row in rows} == {None, *range(22)}
    assert len(rows) == 22 + 5
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in rows
    )


def test_run_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).count() == 0
    )


@pytest.mark.parametrize("report", DOCUMENT_REPORTS)
def test_reports_return_one_row_per_input_row_on_edge_cases(spark, odd_dir, report):
    report_ids = [row.doc_id for row in report(spark, odd_dir).collect()]
    input_ids = [
        row.doc_id
        for row in load(spark, odd_dir, "documents").select("doc_id").collect()
    ]
    assert sorted(report_ids, key=str) == sorted(input_ids, key=str)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    "report", [queries.exact_duplicate_report, queries.contamination_report]
)
def test_reports_match_reference_sql(spark, request, folder, report):
    data_dir = request.getfixturevalue(folder)
    statement = getattr(queries_sql, report.__name__.upper())
    assert_matches_sql(report(spark, data_dir), statement, data_dir)
