"""Licence detection with a trained paragraph classifier. No Python runs on the executors.

A multinomial logistic regression on word unigrams and bigrams predicts a paragraph's licence family
or labels it unknown. It is trained on augmented copies of the notices, and its probabilities are
calibrated on held-out copies. A prediction is kept only if it is confirmed: the paragraph must
contain the keywords and enough of the bigrams of one of that family's notices. Paragraphs that
match no notice's keywords can't be confirmed, so they are filtered out before scoring.

Null and empty texts have no licence. Duplicate rows and rows with null ids each get a result, other
columns are ignored, and empty input gives empty output. Ties between equally likely findings are
broken in favour of the earliest paragraph.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    exists,
    exp,
    explode,
    from_json,
    get,
    inline,
    lit,
    log,
    log1p,
    lower,
    max_by,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from hearthline.llm.batches import sanitize_text
from hearthline.llm.license_notices import (
    HARD_NEGATIVES,
    NOTICES,
    ALL_RIGHTS_RESERVED,
    UNKNOWN_LICENSE,
)
from hearthline.llm.rows import document_key
from hearthline.operators.rows import evaluate_once
from hearthline.operators.skew import lookup_join
from hearthline.scratch import materialize

# A line break ends a paragraph unless it looks like a hard wrap in the middle of a sentence.
PARAGRAPH_BREAK_PATTERN = r"\n(?:\s*\n|(?<=[.!?]\r?\n)|(?<=[^\n]{120}\n))"
MIN_SIMILARITY = 0.6
KEYWORDS_PATTERN = r"\[(.*)\]"

AUGMENTATIONS_PER_NOTICE = 24
WORD_DROPOUT_PERCENT = 15
# Placeholder for an out-of-vocabulary word, such as the name of an unsupported licence.
OOV_TOKEN = "xxx"
TEMPERATURES = [0.5, 0.7, 1.0, 1.4, 2.0]
UNKNOWN_CLASS_OFFSETS = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0]
# As in Platt scaling, smooth the held-out labels so that easy examples don't cause overconfidence.
LABEL_SMOOTHING = 0.01


class LicenseModel(NamedTuple):
    """Classifier weights per n-gram and class, plus the notices used to confirm predictions.

    Its size depends only on the notices, so it can be broadcast regardless of corpus size.
    """

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    notices: Sequence[tuple[str, str]]
    temperature: float = 1.0
    unknown_offset: float = 0.0


def fit_license_model(
    spark: SparkSession,
    notices: Sequence[tuple[str, str]] = NOTICES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
) -> LicenseModel:
    """Train and calibrate the classifier on ``(family, notice)`` pairs and hard negatives."""
    classes = [UNKNOWN_LICENSE, *sorted({family for family, _ in notices})]
    examples = materialize(
        _augment_notices(spark, notices, hard_negatives).withColumn(
            "label", array_position(lit(classes), col("family")) - 1
        )
    )
    train_df = examples.where(~col("held_out"))
    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", binary=True
    ).fit(train_df)
    lr_model = LogisticRegression(
        family="multinomial",
        weightCol="share",
        regParam=1e-4,
        standardization=False,
        maxIter=40,
    ).fit(vectorizer.transform(train_df))
    coefficients = lr_model.coefficientMatrix.toArray().T.round(4)
    weights = dict(zip(vectorizer.vocabulary, coefficients.tolist()))
    model = LicenseModel(
        classes, lr_model.interceptVector.toArray().tolist(), weights, notices
    )
    return _calibrate(model, examples.where("held_out"))


def classify_paragraphs(
    paragraphs: DataFrame, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return ``family, probability, resemblance`` for each confirmed ``paragraph``.

    The other columns of ``paragraphs`` form the paragraph key and are included in the output.
    """
    key_cols = [name for name in paragraphs.columns if name != "paragraph"]
    notices_df = _create_literal_df(
        paragraphs.sparkSession, model.notices, "family string, notice string"
    ).withColumn("key_words", _tokenize(regexp_extract("notice", KEYWORDS_PATTERN, 1)))
    keyword_sets = {frozenset(row.key_words) for row in notices_df.collect()}
    candidates = paragraphs.where(_has_keywords(col("paragraph"), keyword_sets))
    tokenized = candidates.dropDuplicates(key_cols).withColumn(
        "words", _tokenize(col("paragraph"))
    )
    best_class_idx = array_position("odds", array_max("odds")).cast("int")
    predictions = (
        _with_logits(
            tokenized.withColumn("grams", _unigrams_and_bigrams("words")),
            key_cols,
            model,
        )
        .withColumn(
            "odds",
            _unnormalised_softmax(lit(model.temperature), lit(model.unknown_offset)),
        )
        .withColumn("probability", _to_probability(array_max("odds")))
        .withColumn("family", element_at(lit(model.classes), best_class_idx))
        .transform(evaluate_once, "family")
    )

    templates = notices_df.select(
        "family",
        array_distinct(_bigrams(_tokenize(col("notice")))).alias("pairs"),
        _unigrams_and_bigrams("key_words").alias("required"),
    )
    similarity = size(array_intersect("pairs", "grams")) / size("pairs")
    return (
        predictions.join(broadcast(templates), "family")
        .where(size(array_except("required", "grams")) == 0)
        .groupBy(*key_cols, "family", "probability")
        .agg(F.max(similarity).alias("resemblance"))
        .where(col("resemblance") >= min_similarity)
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``probability`` and ``findings`` for every input row.

    ``license`` is the family of the most likely finding, or ``unknown`` with a null probability.
    ``findings`` holds ``paragraph_number, family, probability, resemblance`` in document order.
    """
    key = document_key(id_col, text_col).alias("key")
    exploded = posexplode(split(sanitize_text(text_col), PARAGRAPH_BREAK_PATTERN))
    paragraphs = docs.select(key, exploded.alias("paragraph_number", "paragraph"))
    finding = struct("paragraph_number", "family", "probability", "resemblance")
    by_document = classify_paragraphs(paragraphs, model).groupBy("key")
    findings_df = by_document.agg(
        max_by("family", struct("probability", -col("paragraph_number"))).alias(
            "license"
        ),
        F.max("probability").alias("probability"),
        sort_array(collect_list(finding)).alias("findings"),
    )
    return lookup_join(
        materialize(docs.select(key)), materialize(findings_df), ["key"], "left"
    ).select(
        col("key.id").alias("doc_id"),
        coalesce("license", lit(UNKNOWN_LICENSE)).alias("license"),
        "probability",
        coalesce("findings", array()).alias("findings"),
    )


def _has_keywords(text: Column, keyword_sets: set[frozenset[str]]) -> Column:
    """Prefilter without tokenizing: true whenever :func:`_tokenize` yields a full keyword set."""
    minimal_sets = sorted(
        sorted(keywords)
        for keywords in keyword_sets
        if not any(other < keywords for other in keyword_sets)
    )

    def has_word(normalised: Column, word: str) -> Column:
        if word.isdigit():
            return normalised.contains(word)
        return normalised.contains(word) & normalised.rlike(
            rf"{word}(?<!\pL{word})(?:v\d|(?!\pL))"
        )

    def has_all_words(normalised: Column, words: list[str]) -> Column:
        longest_first = sorted(words, key=len, reverse=True)
        return reduce(
            and_, (has_word(normalised, word) for word in longest_first), lit(True)
        )

    return exists(
        array(_normalise_spelling(text)),
        lambda normalised: reduce(
            or_,
            (has_all_words(normalised, words) for words in minimal_sets),
            lit(False),
        ),
    )


def _normalise_spelling(text: Column) -> Column:
    return replace(lower(text), lit("licenc"), lit("licens"))


def _tokenize(text: Column) -> Column:
    """Split text into normalised, lowercase runs of letters or digits: GPLv3 becomes "gpl", "3"."""
    normalised = regexp_replace(_normalise_spelling(text), r"v(?=\d)", " ")
    return regexp_extract_all(normalised, lit(r"\pL+|\d+"), 0)


def _bigrams(words: Column | str) -> Column:
    next_words = F.slice(words, 2, size(words))
    return array_compact(
        zip_with(words, next_words, lambda a, b: concat(a, lit(" "), b))
    )


def _unigrams_and_bigrams(words: Column | str) -> Column:
    return array_union(words, _bigrams(words))


def _create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Embed ``rows`` in the query plan as a literal, so reading them needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    parsed = from_json(lit(records_json), ArrayType(struct_type))
    return spark.range(1, numPartitions=1).select(inline(parsed))


def _augment_notices(
    spark: SparkSession,
    notices: Sequence[tuple[str, str]],
    hard_negatives: Sequence[str],
) -> DataFrame:
    """Generate training examples from notices by dropping words and adding unrelated sentences.

    Every third copy has its keywords replaced with ``OOV_TOKEN`` and is labelled unknown.
    """
    # Weight by inverse frequency so that each keyword phrase has the same total weight.
    keyword_counts = Counter(
        re.search(KEYWORDS_PATTERN, notice)[1] for _, notice in notices
    )
    seed_rows = [
        (*pair, 1 / keyword_counts[re.search(KEYWORDS_PATTERN, pair[1])[1]])
        for pair in notices
    ]
    seed_rows += [
        (UNKNOWN_LICENSE, f"{sentence}[]", 1.0) for sentence in hard_negatives
    ]
    seed_df = _create_literal_df(
        spark, seed_rows, "family string, notice string, share double"
    )
    copies = seed_df.withColumn(
        "copy", explode(lit(list(range(AUGMENTATIONS_PER_NOTICE))))
    )
    copy_idx = col("copy")
    parts = split("notice", r"[\[\]]")

    def hash_bucket(num_buckets: int, *salt: Column) -> Column:
        return pmod(F.hash("notice", copy_idx, *salt), lit(num_buckets))

    def apply_word_dropout(text: Column) -> Column:
        return F.filter(
            _tokenize(text),
            lambda word, i: hash_bucket(100, word, i) >= WORD_DROPOUT_PERCENT,
        )

    def maybe_sample_sentence(sentences: Sequence[str], salt: str) -> Column:
        sampled = get(lit(list(sentences)), hash_bucket(4 * len(sentences), lit(salt)))
        return _tokenize(coalesce(sampled, lit("")))

    is_known = (copy_idx % 3 != 2) & (col("family") != UNKNOWN_LICENSE)
    words = concat(
        maybe_sample_sentence(hard_negatives, "before"),
        # "All rights reserved" often precedes an open licence and doesn't override it.
        when(
            is_known, maybe_sample_sentence([ALL_RIGHTS_RESERVED], "reservation")
        ).otherwise(array()),
        apply_word_dropout(parts[0]),
        when(is_known, _tokenize(parts[1])).otherwise(lit([OOV_TOKEN])),
        apply_word_dropout(parts[2]),
        maybe_sample_sentence(hard_negatives, "after"),
    )
    return copies.withColumn("words", words).select(
        xxhash64("notice", copy_idx).alias("example"),
        when(is_known, col("family")).otherwise(UNKNOWN_LICENSE).alias("family"),
        F.filter(
            _unigrams_and_bigrams("words"), lambda ngram: ~ngram.contains(OOV_TOKEN)
        ).alias("grams"),
        (copy_idx % 4 == 3).alias("held_out"),
        "share",
    )


def _with_logits(
    df: DataFrame, key_cols: Sequence[str], model: LicenseModel
) -> DataFrame:
    """Compute ``logits`` as the sparse product of ``grams`` and weights, dropping OOV n-grams."""
    weight_rows = list(model.weights.items())
    weights_df = _create_literal_df(
        df.sparkSession, weight_rows, "gram string, weight array<double>"
    )
    logits = [F.sum(col("weight")[i]) + bias for i, bias in enumerate(model.intercepts)]
    return (
        df.select(*key_cols, explode("grams").alias("gram"))
        .join(broadcast(weights_df), "gram")
        .groupBy(*key_cols)
        .agg(array(*logits).alias("logits"), collect_list("gram").alias("grams"))
    )


def _unnormalised_softmax(temperature: Column, unknown_offset: Column) -> Column:
    """Return the calibrated, unnormalised softmax of ``logits``. Index 0 is the unknown class."""
    return transform(
        "logits",
        lambda logit, i: exp(
            (logit - array_max("logits")) / temperature
            + (i == 0).cast("int") * unknown_offset
        ),
    )


def _to_probability(score: Column) -> Column:
    return score / aggregate("odds", lit(0.0), lambda acc, x: acc + x)


def _calibrate(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Grid-search the temperature and unknown-class offset that minimise held-out log loss."""
    odds = _unnormalised_softmax(col("temperature"), col("offset"))
    label_prob = _to_probability(get("odds", col("label").cast("int")))
    loss = -(1 - LABEL_SMOOTHING) * log(label_prob) - LABEL_SMOOTHING * log1p(
        -label_prob
    )
    losses = (
        _with_logits(held_out, ["example", "label"], model)
        .withColumn("temperature", explode(lit(TEMPERATURES)))
        .withColumn("offset", explode(lit(UNKNOWN_CLASS_OFFSETS)))
        .withColumn("odds", odds)
        .groupBy("temperature", "offset")
        .agg(F.round(avg(loss), 9).alias("loss"))
    )
    best_params = losses.orderBy("loss", "temperature", "offset").first()
    return model._replace(
        temperature=best_params.temperature, unknown_offset=best_params.offset
    )
