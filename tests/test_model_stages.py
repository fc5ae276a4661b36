"""Tests for the vectorizer, random forest and hyperparameter search, using synthetic messages."""

import numpy as np
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType

from hearthline.functions.scalars import make_scalar_udf
from hearthline.ml.splits import assign_fold, is_held_out
from hearthline.scratch import materialize
from hearthline.sources.tables import create_local_dataframe
from hearthline.text.keywords import Lexicon
from hearthline.text.tokens import collect_tokens
from tests.support import assert_same_rows, collect_rows

LABELS = ["water", "shelter", "never"]
MESSAGES_SCHEMA = "id bigint, message string"


def count_uppercase(text):
    return make_scalar_udf(lambda value: sum(map(str.isupper, value)), IntegerType())(
        text
    )


@pytest.fixture(scope="module")
def examples(spark):
    rng, rows = np.random.default_rng(5), []
    for message_id in range(600):
        water, shelter = (rng.random(2) < 0.35).tolist()
        words = [f"w{number}" for number in rng.integers(60, size=6)]
        words += ["thirst"] * (water and rng.random() < 0.9) + ["tents"] * shelter
        rows.append((message_id, " ".join(words), [int(water), 2 * shelter, 0]))
    edge_case_rows = [(0, "", [0, 0, 0]), (0, "?!", [1, 0, 0]), (0, "?!", [0, 0, 0])]
    return create_local_dataframe(
        spark, rows + edge_case_rows, f"{MESSAGES_SCHEMA}, targets array<int>"
    )


def collect_scores(model, df) -> list:
    return sorted(
        collect_rows(model.transform(df).select("id", "message", "targets", "scores"))
    )


@pytest.fixture(scope="module")
def lexicon(spark):
    lemma_rows = [
        ("dogs", "dog"),
        ("cats", "cat"),
        ("tents", "tent"),
        ("tarps", "tent"),
    ]
    stop_words = create_local_dataframe(spark, [("the",)], "word string")
    return Lexicon(
        stop_words,
        create_local_dataframe(spark, lemma_rows, "form string, lemma string"),
    )


@pytest.mark.parametrize(
    ("lower_first", "expected"),
    [(False, ["the", "dog", "cats"]), (True, ["dog", "cat"])],
)
def test_keyword_lookups_are_case_sensitive_unless_lowercased_first(
    spark, lexicon, lower_first, expected
):
    messages_df = create_local_dataframe(
        spark, [(1, "The dogs, the Cats!"), (2, "the")], MESSAGES_SCHEMA
    )
    keywords_df = lexicon.keyword_rows(messages_df, ["id"], col("message"), lower_first)
    assert_same_rows(collect_tokens(keywords_df, ["id"]), [(1, expected), (2, [])])


def test_folds_are_balanced_in_train_and_held_out_sets(spark):
    grouped = spark.range(40_000).groupBy(
        is_held_out(col("id")), assign_fold(col("id"), 2)
    )
    fold_sizes = [row[2] for row in sorted(collect_rows(grouped.count()))]
    assert fold_sizes == pytest.approx([15_000, 15_000, 5000, 5000], rel=0.04)
