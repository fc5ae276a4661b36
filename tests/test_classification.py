"""Tests for the classifier queries, evaluated on held-out messages."""

import numpy as np
import pytest
from hearthline.messages.labels import LABELS
from hearthline.plans import labels, streams, text_steps
from hearthline.plans.shared_sql import WITH_EXAMPLES, words
from tests.support import assert_matches_sql, assert_same_rows, duck, collect_rows


def join_ground_truth(scored_df, data_dir):
    ground_truth = (
        duck(data_dir)
        .sql(f"{WITH_EXAMPLES} SELECT id, message, targets FROM examples")
        .df()
    )
    scored_pdf = scored_df.toPandas()
    assert len(scored_pdf) == len(ground_truth.drop_duplicates(["id", "message"]))
    return scored_pdf.merge(ground_truth, on=["id", "message"], validate="one_to_many")


def accuracy_gain_over_baseline(metrics) -> float:
    positives = metrics.tp + metrics.fn
    negatives = metrics.fp + metrics.tn
    return metrics.accuracy - max(positives, negatives) / (positives + negatives)


def test_train_test_split_is_complete_disjoint_and_stable(
    spark, tiny_dir, awkward_dir, tmp_path
):
    split_df = labels.train_test_split(spark, awkward_dir)
    statement = f"{WITH_EXAMPLES} SELECT id, message, targets FROM examples"
    assert_matches_sql(split_df.drop("held_out"), statement, awkward_dir)
    assignments = set(collect_rows(split_df.select("id", "held_out")))
    assert len(assignments) == len(dict(assignments))
    assert np.mean(list(dict(assignments).values())) == pytest.approx(
        0.25, abs=2 / len(assignments) ** 0.5
    )

    subset_split_df = labels.train_test_split(spark, tiny_dir, str(tmp_path))
    assert set(collect_rows(subset_split_df.select("id", "held_out"))) < assignments
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/label_names"), enumerate(LABELS, start=1)
    )


def load_positive_label_mask(data_dir: str) -> np.ndarray:
    examples = duck(data_dir).sql(f"{WITH_EXAMPLES} SELECT targets FROM examples").df()
    return np.stack(examples["targets"]) > 0


def test_held_out_words_do_not_leak_into_vocabulary(spark, tiny_dir):
    features = text_steps.held_out_description_features(spark, tiny_dir).toPandas()
    train_features = features[~features["held_out"]]
    train_vocabulary = duck(tiny_dir).execute(
        f"SELECT DISTINCT unnest({words('description')}) FROM listings WHERE id IN ?",
        [train_features["id"].unique().tolist()],
    )
    assert features["held_out"].any()
    assert set(features["feature_index"]) == set(
        range(len(train_vocabulary.fetchall()) + 1)
    )
