"""A toxicity classifier with counterfactual fairness regularisation across identity groups.

The model is a logistic regression on binary features: whether a text contains a selected word or
stem, and whether a stem occurs in several distinct words. One abusive word therefore has the same
weight regardless of text length. Each labelled sentence that contains an identity term is paired
with copies that substitute other terms, and training penalises any score difference within a pair
(counterfactual logit pairing; Garg et al., 2019). This prevents the model from treating mentions of
frequently targeted groups as evidence of toxicity.

Null and empty texts have no features and get the baseline score. Labels with a null id or value are
ignored, and an id with conflicting labels counts as toxic. Training rows are deduplicated. If the
labels contain only one class, or there are none, every text gets the smoothed base rate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_min,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    from_json,
    lit,
    log,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from hearthline.functions.columns import quoted_col
from hearthline.llm.batches import (
    chunked_udf,
    iter_chunks,
    distinct_pairs,
    group_values_by_row,
    lengths_to_offsets,
    sanitize_text,
)
from hearthline.llm.words import TokenizedTexts, split_letter_words
from hearthline.scratch import materialize, scratch_scope
from hearthline.sources.tables import create_local_dataframe

# Identity terms, grouped so that the terms in each tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("gay", "lesbian", "bisexual", "straight", "queer", "transgender", "homosexual"),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "mexican",
        "chinese",
        "indian",
    ),
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "nonbinary"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)
STEM_LENGTHS = (3, 5, 7)
# Suffixes for stem feature names: at least one word starts with the stem, or several distinct words do.
ANY_WORD, SEVERAL_WORDS = "*", "+"
SENTENCE_END_PATTERN = r"[.!?\n]+"

MAX_TRAINING_LABELS = 50_000
MAX_FEATURES = 8192
# Critical value of the G-test at p = 0.001.
MIN_G_STATISTIC = 10.83
MAX_ITERATIONS = 100
# Bytes of text per chunk when counting features. Each word produces up to seven features.
COUNT_CHUNK_BYTES = 1024**2
TRAINING_SCHEMA = "plus array<int>, minus array<int>, label double, weight double"


class ToxicityModel(NamedTuple):
    """Fitted weights for word and stem features. Stem feature names end in ``*`` or ``+``."""

    features: list[str]
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, based only on its full content."""
        return chunked_udf(self._probabilities, pa.float64())(sanitize_text(text))

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        rows, feature_ids = _match_features(
            split_letter_words(texts), pa.array(self.features, pa.string())
        )
        logits = self.bias + np.bincount(rows, self.weights[feature_ids], len(texts))
        return pa.array(np.exp(-np.logaddexp(0, -logits)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    fairness: float = 4.0,
    l2_penalty: float = 0.01,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_training_labels: int = MAX_TRAINING_LABELS,
) -> ToxicityModel:
    """Train a classifier on the documents whose id is labelled 1 (toxic) or 0.

    Args:
        fairness: Total weight of the counterfactuals for one identity mention, relative to one
            labelled text. 0 disables the penalty.
        l2_penalty: L2 regularisation strength, in units of one text's log loss.
        identity_terms: Groups of interchangeable lowercase terms.
        max_training_labels: Maximum number of labels to use, sampled by lowest id hash. Also bounds
            the size of the broadcast join that looks up their texts without shuffling the corpus.
    """
    with scratch_scope(docs.sparkSession):
        sampled_labels = (
            labels.select(quoted_col(id_col), quoted_col(label_col).cast("double"))
            .toDF("id", "label")
            .dropna()
            .groupBy("id")
            .agg((F.max("label") > 0).cast("double").alias("label"))
            .orderBy(xxhash64("id"), "id")
            .limit(max_training_labels)
        )
        texts = docs.select(
            quoted_col(id_col).alias("id"), sanitize_text(text_col).alias("text")
        )
        examples = materialize(
            texts.join(broadcast(sampled_labels), "id").distinct().drop("id")
        )
        n_total, n_toxic = examples.agg(count("*"), count_if(col("label") > 0)).first()
        base_logit = math.log((n_toxic + 1) / (n_total - n_toxic + 1))
        if n_toxic in (0, n_total):
            return ToxicityModel([], np.zeros(0), base_logit)

        identity_features = list(
            dict.fromkeys(term for group in identity_terms for term in group)
        )
        features = list(
            dict.fromkeys(
                [*identity_features, *_select_features(examples, n_total, n_toxic)]
            )
        )
        examples = materialize(
            examples.withColumn("has", _feature_indices("text", features))
        )
        mentions = examples.where(array_min("has") < len(identity_features))
        pairs = _counterfactual_rows(mentions, features, identity_terms, fairness)
        rows = examples.select(
            array_append("has", len(features)).alias("plus"),
            array().alias("minus"),
            "label",
            lit(1.0).alias("weight"),
        )
        # Model the bias as the last feature so that it cancels out in counterfactual pairs. MLlib
        # ignores constant features, so add one all-zero row, whose loss is independent of the weights.
        zero_row = create_local_dataframe(
            docs.sparkSession, [([], [], 0.0, float(n_total))], TRAINING_SCHEMA
        )
        *weights, bias = _fit_logistic_regression(
            zero_row.union(rows).union(pairs), len(features) + 1, l2_penalty
        )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        [features[index] for index in nonzero], np.take(weights, nonzero), float(bias)
    )


def _iter_feature_occurrences(
    vocabulary: pa.Array, rows: np.ndarray, codes: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield each feature type's names and distinct (row, name index) pairs from (row, word code) pairs."""
    vocabulary, (rows, codes) = vocabulary.cast(pa.string()), distinct_pairs(
        rows, codes
    )
    yield vocabulary, rows, codes
    lengths = pc.utf8_length(vocabulary).to_numpy()[codes]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        pairs = rows << 32 | stems.indices.to_numpy()[codes]
        pairs, word_counts = np.unique(pairs[lengths >= length], return_counts=True)
        for suffix, matches in (
            (ANY_WORD, pairs),
            (SEVERAL_WORDS, pairs[word_counts > 1]),
        ):
            names = pc.binary_join_element_wise(stems.dictionary, suffix, "")
            yield names, matches >> 32, matches & 0xFFFFFFFF


def _match_features(
    words: TokenizedTexts, features: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, feature index) pairs for the features present in each text."""
    # Prefilter the vocabulary, since few words can match any feature.
    terms = pc.utf8_rtrim(features, ANY_WORD + SEVERAL_WORDS)
    stems = (
        pc.utf8_slice_codeunits(words.spellings, 0, length) for length in STEM_LENGTHS
    )
    is_candidate = np.any(
        [np.array(pc.is_in(forms, terms)) for forms in (words.spellings, *stems)], 0
    )
    token_mask = is_candidate[words.codes]
    candidates = (
        words.rows()[token_mask],
        lengths_to_offsets(is_candidate)[words.codes[token_mask]],
    )
    matches = [
        (rows, pc.index_in(names, features).fill_null(-1).to_numpy()[codes])
        for names, rows, codes in _iter_feature_occurrences(
            words.spellings.filter(is_candidate), *candidates
        )
    ]
    rows, feature_ids = map(np.concatenate, zip(*matches))
    return distinct_pairs(rows[feature_ids >= 0], feature_ids[feature_ids >= 0])


def _feature_indices(text: Column | str, features: list[str]) -> Column:
    def extract_indices(texts: pa.Array) -> pa.Array:
        rows, feature_ids = _match_features(
            split_letter_words(texts), pa.array(features, pa.string())
        )
        return group_values_by_row(rows, pa.array(feature_ids, pa.int32()), len(texts))

    return chunked_udf(extract_indices, pa.list_(pa.int32()))(text)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in iter_chunks(batch["text"], COUNT_CHUNK_BYTES)
    ):
        words = split_letter_words(chunk["text"])
        is_toxic = chunk["label"].to_numpy() > 0
        for names, rows, feature_ids in _iter_feature_occurrences(
            words.spellings, words.rows(), words.codes
        ):
            text_counts = np.bincount(feature_ids, minlength=len(names))
            toxic_counts = np.bincount(
                feature_ids[is_toxic[rows]], minlength=len(names)
            )
            counts = pa.record_batch(
                [names, text_counts, toxic_counts], ["feature", "texts", "toxic"]
            )
            yield counts.filter(text_counts > 0)


def _select_features(examples: DataFrame, n_total: int, n_toxic: int) -> list[str]:
    """Select the features most significantly overrepresented in toxic texts, using the G-test."""
    counts = examples.mapInArrow(
        _count_features, "feature string, texts long, toxic long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("texts").alias("n"), F.sum("toxic").alias("k")
    )
    n = col("n")
    k = col("k")
    rate = n_toxic / n_total
    cells = [
        (k, n * rate),
        (n - k, n * (1 - rate)),
        (n_toxic - k, (n_total - n) * rate),
        (n_total - n - n_toxic + k, (n_total - n) * (1 - rate)),
    ]
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    significant = counts.where((k > n * rate) & (g_statistic >= MIN_G_STATISTIC))
    top_features = significant.orderBy(g_statistic.desc(), "feature").limit(
        MAX_FEATURES
    )
    return [row.feature for row in top_features.collect()]


def _counterfactual_rows(
    texts: DataFrame,
    features: list[str],
    term_groups: Sequence[Sequence[str]],
    fairness: float,
) -> DataFrame:
    """Build training rows whose loss is the counterfactual logit pairing penalty.

    Each row holds the feature difference between a sentence and its counterfactual, so its logit is
    the difference ``d`` between their logits. It is emitted once per label, and the two log losses
    sum to ``2 log(2 cosh(d / 2))``, a smooth approximation of ``|d|``.
    """
    swaps = [
        (features.index(term), term, replacement, fairness / (len(group) - 1) / 2)
        for group in term_groups
        for term, replacement in permutations(group, 2)
    ]
    schema = "number int, term string, other string, weight double"
    sentences = texts.select(
        explode(split(lower("text"), SENTENCE_END_PATTERN)).alias("sentence")
    )
    # Materialise between the two UDFs so that a task never needs more than one Python worker.
    mentions = (
        materialize(
            sentences.withColumn("before", _feature_indices("sentence", features))
        )
        .withColumn("number", explode("before"))
        .join(
            broadcast(create_local_dataframe(texts.sparkSession, swaps, schema)),
            "number",
        )
    )
    term_pattern = format_string(r"(?<![\pL\pM])%s(?![\pL\pM])", "term")
    counterfactual = regexp_replace("sentence", term_pattern, col("other"))
    return mentions.withColumn(
        "after", _feature_indices(counterfactual, features)
    ).select(
        array_except("before", "after").alias("plus"),
        array_except("after", "before").alias("minus"),
        explode(lit([0.0, 1.0])).alias("label"),
        "weight",
    )


def _signed_vector(size: int) -> Column:
    """Build a sparse MLlib vector from ``plus`` and ``minus``, via JSON to avoid a Python worker."""
    indices = sort_array(concat("plus", "minus"))
    values = transform(
        indices, lambda index: 1 - 2 * array_contains("minus", index).cast("double")
    )
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    sparse = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(
        to_json(struct(sparse)), StructType().add("vector", VectorUDT())
    ).vector


def _fit_logistic_regression(
    rows: DataFrame, num_features: int, l2_penalty: float
) -> np.ndarray:
    """Fit coefficients to rows whose features have value 1 (``plus``) or -1 (``minus``)."""
    aggregated = rows.groupBy("plus", "minus", "label").agg(
        F.sum("weight").alias("weight")
    )
    features = _signed_vector(num_features).alias("features")
    vectors = materialize(aggregated.select(features, "label", "weight"))
    regression = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        regParam=l2_penalty / vectors.agg(F.sum("weight")).first()[0],
        maxIter=MAX_ITERATIONS,
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return regression.fit(vectors.coalesce(parallelism)).coefficients.toArray()
