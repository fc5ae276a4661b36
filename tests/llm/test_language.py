from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from hearthline.llm.language import (
    LanguageModel,
    drop_unidentified,
    fit_language_model,
    identify_language,
)
from hearthline.llm.lattice import PieceTrie
from hearthline.llm.queries import language_report
from hearthline.sources.datasets import load, table_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_texts_df,
    values,
    with_conflicting_columns,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ne su",
    "bb": "sch ung ein keit ü",
    "cc": "при вет ми ра до",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(10)
    ]
    rows += [
        (None, "aa"),
        ("123", "digits"),
        (generate_text(0, 500, SYLLABLES["bb"]), None),
    ]
    docs = spark.createDataFrame(rows, "text string, lang string")
    return fit_language_model(with_conflicting_columns(docs))


def enumerate_segmentations(word, piece_ids):
    """Yield every segmentation as piece IDs, using ``len(piece_ids)`` for unknown characters."""
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if size == 1 or word[:size] in piece_ids:
            first_id = piece_ids.get(word[:size], len(piece_ids))
            yield from (
                [first_id, *rest]
                for rest in enumerate_segmentations(word[size:], piece_ids)
            )


def test_likelihood_sums_over_all_segmentations():
    piece_ids = {
        piece: n for n, piece in enumerate("a b ab ba aba bab abab c zc".split())
    }
    log_probs = np.log(
        np.random.default_rng(0).dirichlet(np.ones(len(piece_ids) + 1), size=20).T
    )
    model = LanguageModel(
        PieceTrie(piece_ids, len(piece_ids)), ["x"] * 20, np.zeros(20), log_probs
    )

    def expected_log_likelihood(word):
        return np.logaddexp.reduce(
            [
                log_probs[ids].sum(axis=0)
                for ids in enumerate_segmentations(word, piece_ids)
            ]
        )

    actual = model.log_likelihoods(pa.array(["abababab", "", "ABAzc, 12 cabéba abazc"]))
    expected_multiword = 2 * expected_log_likelihood("abazc") + expected_log_likelihood(
        "cabéba"
    )
    np.testing.assert_allclose(
        actual, [expected_log_likelihood("abababab"), np.zeros(20), expected_multiword]
    )


def test_training_likelihood_increases_with_each_iteration(spark):
    text = generate_text(3, 400, "the ing tion er an")
    docs = spark.createDataFrame([(text, "aa")], "text string, lang string")
    models = [
        fit_language_model(docs, iterations=iterations) for iterations in range(3)
    ]
    likelihoods = [model.log_likelihoods(pa.array([text])).item() for model in models]
    assert likelihoods[0] < likelihoods[1] < likelihoods[2]
    assert np.exp(models[2].log_probabilities).sum() == pytest.approx(1)


def test_identifies_language_of_unseen_texts_using_all_words(spark, model):
    texts = [generate_text(99, 8, syllables) for syllables in SYLLABLES.values()]
    texts.append(
        f"{generate_text(1, 3000, SYLLABLES['aa'])} {generate_text(2, 20_000, SYLLABLES['bb'])}"
    )
    predictions = values(
        create_texts_df(spark, texts), identify_language("text", model)
    )
    assert model.languages == list(SYLLABLES)
    assert [row.lang for row in predictions] == [*SYLLABLES, "bb"]
    assert all(0.99 < row.score <= 1 for row in predictions)


def test_only_texts_without_letters_are_undetermined_and_dropped(spark, model):
    texts = [*EDGE_CASE_TEXTS, "́", "½ ٣"]
    docs = with_conflicting_columns(create_texts_df(spark, texts))
    ids_with_letters = [
        n for n, text in enumerate(texts) if any(map(str.isalpha, text or ""))
    ]
    for n, row in enumerate(values(docs, identify_language("text", model))):
        assert (
            row.lang in SYLLABLES and 0 < row.score <= 1
            if n in ids_with_letters
            else row == ("und", 0)
        )

    untrained_model = fit_language_model(docs.withColumn("lang", lit(None)))
    assert set(values(docs, identify_language("text", untrained_model))) == {("und", 0)}
    for language_model in (model, untrained_model):
        assert (
            values(drop_unidentified(docs, language_model), "doc_id")
            == ids_with_letters
        )
        assert drop_unidentified(docs.limit(0), language_model).dtypes == docs.dtypes


def test_held_out_accuracy_without_label_leakage(spark, small_dir, tmp_path):
    docs = load(spark, small_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    masked_df = docs.withColumn(
        "lang", when(is_held_out, "hidden").otherwise(col("lang"))
    )
    masked_df.write.parquet(table_path(str(tmp_path), "documents"))

    report = language_report(spark, str(tmp_path)).join(docs, "doc_id")
    rows = report.select(
        "lang", "lang_pred", "held_out", is_held_out.alias("expected")
    ).collect()
    assert len(rows) == docs.count()
    assert all(
        row.held_out == row.expected and row.lang_pred != "hidden" for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98
