"""Label prevalence, discriminative words and prediction agreement for labelled messages.

Joining an id's texts to all of its label versions gives their Cartesian product as examples. To
avoid that row explosion, labels are pre-aggregated per id and each text is joined to the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, broadcast, col, explode

from hearthline.functions.text import words
from hearthline.messages.labels import (
    LABEL_COUNT,
    complete_label_digits,
    infer_label_names,
    with_targets,
)
from hearthline.ml.metrics import (
    PairedLabels,
    count_labels,
    per_label,
    sum_each,
    with_label_names,
)
from hearthline.operators.ranking import rounded_sort_order, top_k
from hearthline.operators.rows import drop_missing
from hearthline.operators.skew import lookup_join
from hearthline.scratch import materialize


def _texts_with_label_counts(
    messages: DataFrame, categories: DataFrame, labels: int
) -> DataFrame:
    """Join each distinct labelled message to its id's ``examples`` and per-label ``positives``."""
    counts_per_id = count_labels(
        with_targets(complete_label_digits(categories, labels)), labels, "id"
    )
    texts = drop_missing(messages, ["message"]).distinct()
    return lookup_join(texts, counts_per_id, ["id"], probe=messages)


def _sum_label_counts(label_counts: DataFrame, labels: int, *by: str) -> DataFrame:
    totals = label_counts.groupBy(*by).agg(
        F.sum("examples").alias("examples"),
        sum_each("positives", labels).alias("positives"),
    )
    return per_label(totals, "positives").select(
        *by, "label_no", "examples", "positives"
    )


def prevalence_by_genre(
    messages: DataFrame, categories: DataFrame, labels: int = LABEL_COUNT
) -> DataFrame:
    """Compute the positive rate of each label per genre."""
    label_counts = _texts_with_label_counts(
        drop_missing(messages, ["genre"]), categories, labels
    )
    genre_counts = with_label_names(
        _sum_label_counts(label_counts, labels, "genre"),
        infer_label_names(categories, labels),
    )
    return genre_counts.withColumn("positive_share", col("positives") / col("examples"))


def top_discriminative_words(
    messages: DataFrame,
    categories: DataFrame,
    count: int = 10,
    labels: int = LABEL_COUNT,
) -> DataFrame:
    """Return each label's top words by occurrence rate in positive minus negative examples."""
    label_counts = _texts_with_label_counts(messages, categories, labels)
    texts = materialize(label_counts.select("message", "examples", "positives"))
    exploded_words = texts.withColumn(
        "word", explode(array_distinct(words(col("message"))))
    )
    positives = col("positives")
    negatives = col("examples") - col("positives")
    word_counts = (
        _sum_label_counts(exploded_words, labels, "word")
        .where(positives > 0)
        .select(
            "label_no",
            "word",
            positives.alias("positive_hits"),
            negatives.alias("negative_hits"),
        )
    )
    label_totals = broadcast(_sum_label_counts(texts, labels).where(negatives > 0))
    rate_diff = col("positive_hits") / positives - col("negative_hits") / negatives
    word_scores = word_counts.join(label_totals, "label_no").withColumn(
        "share_gap", rate_diff
    )
    ranked = top_k(
        word_scores,
        count,
        rounded_sort_order("share_gap", descending=True),
        "word",
        per=["label_no"],
    )
    return ranked.select(
        "label_no", "place", "word", "positive_hits", "negative_hits", "share_gap"
    )


def agreement_by_genre(paired_labels: PairedLabels, messages: DataFrame) -> DataFrame:
    """Compute subset accuracy per genre. An id with several genres counts towards each one."""
    genres = drop_missing(messages.select("id", "genre"), ["genre"]).distinct()
    return (
        lookup_join(genres, paired_labels.agreement(), ["id"], probe=messages)
        .groupBy("genre")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sum("exact_pairs").alias("exact_pairs"),
            (F.sum("exact_pairs") / F.sum("pairs")).alias("subset_accuracy"),
            (F.sum("wrong_labels") / F.sum("pairs")).alias("mean_wrong_labels"),
        )
    )
