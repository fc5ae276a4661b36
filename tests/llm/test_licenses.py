from __future__ import annotations

from collections import Counter

import pytest

from hearthline.llm.licenses import (
    fit_license_model,
    classify_paragraphs,
    scan_licenses,
)
from hearthline.sources.datasets import load
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    generate_text,
    create_texts_df,
    values,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

# These texts are all worded differently from the model's training notices.
HELD_OUT_LICENSE_TEXTS = {
    "This project is distributed under the MIT licence; see the file LICENSE.": "MIT",
    "Copyright 2011 Made Up Ltd. All rights reserved. Use is under the MIT License.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License");\n'
    "you may not use this file except in compliance with the License.": "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    " * Redistribution and use in source and\n * binary forms, with or without\n"
    " * modification, are permitted provided that the conditions below hold:": "BSD",
    "The code is under the ISC license.": "ISC",
    "Our plugin is licensed under GPLv3.": "GPL",
    "This library is free software; you can redistribute it and/or\nmodify it under the terms of "
    "the GNU Lesser General Public\nLicense; either version 2.1, or any later version.": "LGPL",
    "The server comes under the GNU Affero General Public License v3.0.": "AGPL",
    "Files are covered by the Mozilla Public License 2.0.": "MPL",
    "Photo by Ann, licensed under CC BY 2.0.": "CC-BY",
    "Content is available under CC BY-SA 3.0 unless otherwise noted.": "CC-BY-SA",
    "LICENSED!! UNDER!! CC!! BY-NC!! 4.0.": "CC-BY-NC",
    "These tables are dedicated to the public domain.": "public-domain",
    "© 1999 Made Up Ltd, ALL RIGHTS RESERVED": "proprietary",
    "Released under the Frobnitz License.": "unknown",
    "This work is licensed under the Example Public License, version 3.": "unknown",
    "He left MIT without a fishing license.": "unknown",
    "All tables are reserved, and so are the rights of way.": "unknown",
    "The Apache server runs under a user of its own.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(spark)


def test_classifies_held_out_texts(spark, model):
    licenses = values(
        scan_licenses(create_texts_df(spark, list(HELD_OUT_LICENSE_TEXTS)), model),
        "license",
    )
    assert dict(zip(HELD_OUT_LICENSE_TEXTS, licenses)) == HELD_OUT_LICENSE_TEXTS


def test_classifies_short_notices_with_only_a_license_name(spark, model):
    # These attribution lines and sentences are synthetic.
    expected = {
        "Photo: Ann, CC BY-SA 4.0": "CC-BY-SA",
        "(c) 2021 Ann. CC BY-NC 4.0": "CC-BY-NC",
        "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC",
        "Map by Ann (CC BY 4.0)": "CC-BY",
        "Ann teaches at MIT.": "unknown",
        "Please put Ann in cc by Monday.": "unknown",
    }
    licenses = values(
        scan_licenses(create_texts_df(spark, list(expected)), model), "license"
    )
    assert dict(zip(expected, licenses)) == expected


def test_detects_custom_notices_by_their_keywords(spark):
    # Both notices are synthetic.
    notices = [
        ("tea", "Frei nach der [Teelizenz] verwendbar"),
        ("owl", "Shared as [Owlware] here"),
    ]
    docs = create_texts_df(
        spark, ["Frei nach der TEELIZENZ verwendbar.", "Shared as owlware.", "Owl"]
    )
    result_df = scan_licenses(docs, fit_license_model(spark, notices))
    assert values(result_df, "license") == ["tea", "owl", "unknown"]


def test_finding_requires_both_classifier_and_notice_match(spark, model):
    docs = create_texts_df(spark, ["Released under the MIT License."])
    mismatched_model = model._replace(
        notices=[("MIT", "Some quite different [MIT] wording")]
    )
    assert values(scan_licenses(docs, mismatched_model), "license") == ["unknown"]
    assert values(
        scan_licenses(docs, model._replace(unknown_offset=50)), "license"
    ) == ["unknown"]


def test_handles_edge_case_rows_and_multiple_licenses_per_document(spark, model):
    multi_license_text = f"All rights reserved.\n{generate_text(0, 30_000)}\nReleased under the MIT License."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, multi_license_text)] * 2,
        (50, "same id"),
        (None, multi_license_text),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    results = scan_licenses(docs, model).collect()

    assert Counter(
        (row.doc_id, *(finding[:2] for finding in row.findings)) for row in results
    ) == Counter(
        (doc_id, *[(0, "proprietary"), (2, "MIT")] * (text == multi_license_text))
        for doc_id, text in rows
    )
    assert all(
        0.5 < row.probability <= 1 if row.findings else not row.probability
        for row in results
    )
    assert scan_licenses(docs.limit(0), model).count() == 0


def test_detects_all_corpus_notices_without_false_positives(spark, model, small_dir):
    family_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "GNU General Public License": "GPL",
        "CC BY-NC": "CC-BY-NC",
        "All rights reserved": "proprietary",
    }
    docs = load(spark, small_dir, "documents")
    expected = {
        (row.doc_id, family)
        for row in docs.collect()
        for phrase, family in family_by_phrase.items()
        if phrase in row.text
    }
    findings_df = scan_licenses(docs, model).selectExpr(
        "doc_id", "explode(findings.family)"
    )
    assert expected and set(row_multiset(findings_df)) == expected


def test_scoring_runs_entirely_in_jvm(spark, model):
    paragraphs = spark.range(3).selectExpr("id", "cast(id AS string) AS paragraph")
    plan = get_physical_plan(classify_paragraphs(paragraphs, model))
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD", "UDF")
    )
