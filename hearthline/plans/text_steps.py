"""Queries that run each text preprocessing step in isolation so its output can be inspected.

Steps that need a unique key per text use the listing descriptions. The others use message rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, transform

from hearthline.functions import text
from hearthline.ml.classifier import Setting
from hearthline.ml.splits import is_held_out
from hearthline.ml.text_stages import TextMetric
from hearthline.ml.vectorizer import feature_rows
from hearthline.operators.rows import drop_missing
from hearthline.operators.skew import lookup_join
from hearthline.scratch import materialize
from hearthline.sources.datasets import load
from hearthline.text import weights
from hearthline.text.keywords import Lexicon
from hearthline.text.tokens import collect_tokens, explode_tokens
from hearthline.text.vocabulary import TermStatistics

KEY = ("id",)


def _load_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = load(spark, data_dir, "listings")
    return drop_missing(listings.select("id", col("description").alias("message")))


def _tokenize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_tokens(
        _load_descriptions(spark, data_dir), KEY, text.tokens(col("message"))
    )


def _build_feature_pipeline() -> Pipeline:
    hyperparams = Setting()
    return Pipeline(stages=[*hyperparams.text_stages(), hyperparams.vectorizer()])


def messages_without_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every message character other than an ASCII letter or digit with a space."""
    cleaned_message = text.replace_non_alphanumeric(col("message")).alias("message")
    return load(spark, data_dir, "messages").select("id", cleaned_message)


def lower_case_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each message and lowercase the tokens."""
    lowercased = transform(text.tokens(col("message")), text.lower_trim)
    return load(spark, data_dir, "messages").select("id", lowercased.alias("tokens"))


def translation_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each message and in its untranslated original."""
    token_counts = [
        text.token_count(col(c)).alias(f"{c}_tokens") for c in ("message", "original")
    ]
    return load(spark, data_dir, "messages").select("id", *token_counts)


def message_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's unigrams followed by its bigrams."""
    terms = text.ngrams(text.words(col("message")), 2)
    return load(spark, data_dir, "messages").select("id", terms.alias("terms"))


def message_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters in each message using a ``TextMetric`` stage with a custom metric."""
    stage = TextMetric(outputCol="characters", measure=length)
    return stage.transform(load(spark, data_dir, "messages")).select("id", "characters")


def description_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each description into one row per word or punctuation token."""
    return drop_missing(_tokenize_descriptions(spark, data_dir))


def descriptions_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each description and remove tokens that exactly match a stop word."""
    lexicon = Lexicon.load(spark, data_dir)
    return collect_tokens(
        lexicon.blank_stop_words(_tokenize_descriptions(spark, data_dir)), KEY
    )


def lemmatized_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each description and lemmatize the noun forms found in the lexicon."""
    lexicon = Lexicon.load(spark, data_dir)
    return collect_tokens(
        lexicon.lemmatize(_tokenize_descriptions(spark, data_dir)), KEY
    )


def description_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per description, limited to the 5,000 most frequent across all descriptions."""
    corpus = _load_descriptions(spark, data_dir)
    words = text.words(col("message"))
    vocabulary = TermStatistics.of(corpus, words).vocabulary(Setting().max_features)
    term_indices = materialize(vocabulary.select("term", "term_index"))
    return lookup_join(weights.term_counts(corpus, KEY, words), term_indices, ["term"])


def description_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each description's words."""
    tokens_df = explode_tokens(
        _load_descriptions(spark, data_dir), KEY, text.words(col("message"))
    )
    counts_df = weights.term_counts_with_idf(tokens_df, KEY)
    return counts_df.select("id", "term", weights.tfidf(KEY).alias("weight"))


def description_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each description's TF-IDF features over a capped vocabulary, plus its token count."""
    corpus = _load_descriptions(spark, data_dir)
    vectors = _build_feature_pipeline().fit(corpus).transform(corpus)
    return feature_rows(vectors.select("id", "features"), "features")


def held_out_description_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for all descriptions with a pipeline fitted only on the training split."""
    corpus = _load_descriptions(spark, data_dir).withColumn(
        "held_out", is_held_out(col("id"))
    )
    vectors = (
        _build_feature_pipeline().fit(corpus.where(~col("held_out"))).transform(corpus)
    )
    return feature_rows(vectors.select("id", "held_out", "features"), "features")
