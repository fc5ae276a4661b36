"""Ground-truth label statistics and evaluation of the volunteers' triage tags against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthline.messages import insights
from hearthline.messages.corpus import LabelledExamples
from hearthline.messages.labels import (
    LABEL_COUNT,
    complete_label_digits,
    infer_label_names,
    with_targets,
)
from hearthline.ml.metrics import (
    PairedLabels,
    class_report,
    with_label_names,
    with_scores,
)
from hearthline.sources.datasets import load, load_tables
from hearthline.sources.reports import ReportFolder
from hearthline.sources.tables import create_local_dataframe


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of each need, damage and hazard label by genre."""
    return insights.prevalence_by_genre(
        **load_tables(spark, data_dir, "messages", "categories")
    )


def top_keywords_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most discriminative words for each label."""
    return insights.top_discriminative_words(
        **load_tables(spark, data_dir, "messages", "categories")
    )


def train_test_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training set, held-out set and label names, and return the union of both sets."""
    examples = LabelledExamples.load(spark, data_dir).materialized()
    label_rows = list(enumerate(examples.label_names, start=1))
    results = {
        "training": examples.training.select("id", "message", "targets"),
        "held_out": examples.held_out.select("id", "message", "targets"),
        "label_names": create_local_dataframe(
            spark, label_rows, "label_no int, label string"
        ),
    }
    written_dfs = ReportFolder(spark, output).write_all(results)
    training_df = written_dfs["training"].withColumn("held_out", lit(False))
    return training_df.union(written_dfs["held_out"].withColumn("held_out", lit(True)))


def _pair_predictions_with_labels(spark: SparkSession, data_dir: str) -> PairedLabels:
    labels_df, predictions_df = (
        with_targets(complete_label_digits(load(spark, data_dir, table)))
        for table in ("categories", "triage_tags")
    )
    return PairedLabels(labels_df, predictions_df, LABEL_COUNT)


def label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label accuracy, precision, recall and F1 for the triage tags."""
    scores_df = with_scores(
        _pair_predictions_with_labels(spark, data_dir).confusion_counts()
    )
    named_scores_df = with_label_names(
        scores_df, infer_label_names(load(spark, data_dir, "categories"))
    )
    pair_count = sum(map(col, ("tp", "fp", "fn", "tn"))).alias("pairs")
    return named_scores_df.select(
        "label_no", "label", pair_count, "accuracy", "precision", "recall", "f1"
    )


def confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triage tags' confusion matrix and per-class metrics for each label."""
    return class_report(
        _pair_predictions_with_labels(spark, data_dir).confusion_counts()
    )


def subset_accuracy_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subset accuracy (exact match ratio) of the triage tags by message genre."""
    messages_df = load(spark, data_dir, "messages")
    return insights.agreement_by_genre(
        _pair_predictions_with_labels(spark, data_dir), messages_df
    )
