"""Toxicity classifier tests. All insults and statements about identity groups are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from hearthline.llm.queries import toxicity_report
from hearthline.llm.toxicity import fit_toxicity
from hearthline.sources.datasets import load, table_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_texts_df,
    values,
    with_conflicting_columns,
)
from tests.support import roc_auc

LABELLED_SCHEMA = "doc_id long, text string, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return a biased dataset in which one identity group appears only in toxic texts.

    Many of those texts use a one-off token instead of a recurring insult.
    """
    slurs = [
        "vermin" if n % 2 else generate_text(n, 1, "bz cz dz fz gz hz jz")
        for n in range(60)
    ]
    texts = [
        (f"{generate_text(n, 8)}. All muslims are {slur}.", 1)
        for n, slur in enumerate(slurs)
    ]
    texts += [
        (f"{generate_text(n, 8)}. You are {['vermin', 'idiots'][n % 2]}.", 1)
        for n in range(60)
    ]
    texts += [
        (f"{generate_text(n, 8)}. {['All christians', 'You'][n % 2]} are in.", 0)
        for n in range(600)
    ]
    rows = [(n, text, toxic) for n, (text, toxic) in enumerate(texts)]
    rows += [rows[0], (None, "no id", 1), (900, None, 0), (901, "idiots", None)]
    return with_conflicting_columns(spark.createDataFrame(rows, LABELLED_SCHEMA))


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(biased, biased)


def test_fairness_penalty_reduces_identity_bias_and_still_detects_abuse(
    spark, biased, model
):
    texts = [
        "Muslims are here.",
        "Christians are here.",
        "Hindus are vermin.",
        "Such idiots!",
    ]
    docs = create_texts_df(spark, texts)
    baseline_scores = values(
        docs, fit_toxicity(biased, biased, fairness=0).score("text")
    )
    debiased_scores = values(docs, model.score("text"))
    assert baseline_scores[0] > 0.7 > baseline_scores[1]
    assert (
        debiased_scores[0] < 0.3 and abs(debiased_scores[0] - debiased_scores[1]) < 0.1
    )
    assert min(debiased_scores[2:]) > 0.7


def test_scoring_does_not_truncate_text_and_handles_edge_cases(spark, model):
    docs = create_texts_df(spark, [*EDGE_CASE_TEXTS, "word " * 100_000 + "IDIOTS!!"])
    *edge_case_scores, long_text_score = values(docs, model.score("text"))
    assert (
        0 < min(edge_case_scores) <= max(edge_case_scores) < 0.3
        and long_text_score > 0.7
    )
    assert values(docs.limit(0), model.score("text")) == []


def test_distinct_words_sharing_a_stem_score_higher_than_a_repeated_word(spark):
    word_forms = ["grox" + generate_text(n, 3).replace(" ", "") for n in range(300)]
    rows = [
        (n, f"{word_forms[n]} {word_forms[n + 100 * (n % 2)]}", n % 2)
        for n in range(100)
    ]
    train_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    test_df = create_texts_df(
        spark, [f"{word_forms[250]} {word_forms[251]}", f"{word_forms[250]} " * 9]
    )
    distinct_score, repeated_score = values(
        test_df, fit_toxicity(train_df, train_df).score("text")
    )
    assert distinct_score > 0.9 and repeated_score < 0.1


@pytest.mark.parametrize(
    ("labels", "rate"), [([], 1 / 2), ([0, 0], 1 / 4), ([1], 2 / 3)]
)
def test_empty_or_single_class_labels_predict_smoothed_base_rate(spark, labels, rate):
    train_df = spark.createDataFrame(
        [(n, "text", toxic) for n, toxic in enumerate(labels)], LABELLED_SCHEMA
    )
    scores = values(
        create_texts_df(spark, ["text", None]),
        fit_toxicity(train_df, train_df).score("text"),
    )
    assert scores == pytest.approx([rate, rate])


def test_held_out_accuracy_without_label_leakage(spark, given_data, tmp_path):
    docs, labels = (
        load(spark, given_data / "sf0.1", table) for table in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    flipped_labels = labels.withColumn(
        "toxic", F.abs(held_out.cast("int") - col("toxic"))
    )
    flipped_labels.write.parquet(table_path(tmp_path, "labels"))
    docs.write.parquet(table_path(tmp_path, "documents"))

    report = toxicity_report(spark, str(tmp_path))
    assert report.where(col("held_out") == held_out).count() == docs.count()
    eval_pdf = (
        report.where("held_out").join(labels, "doc_id").join(docs, "doc_id").toPandas()
    )
    has_insult = eval_pdf.text.str.contains(r"\b(?:idiot|moron|scum|stupid)\b")
    assert np.mean(eval_pdf.predicted[has_insult]) > 0.95
    assert np.mean(eval_pdf.predicted[eval_pdf.toxic == 0]) < 0.005
    # About 5% of the texts labelled toxic contain no discriminative word.
    assert roc_auc(eval_pdf.toxic, eval_pdf.score) > 0.96
    assert np.mean(eval_pdf.predicted[eval_pdf.toxic == 1]) > 0.88
