"""Tokenization, keyword extraction, vocabulary and TF-IDF queries over message texts.

A document is a distinct (message ID, text) pair. ``variant`` numbers the texts that share an ID.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthline.functions.text import ngram_size, ngrams, tokens, words
from hearthline.messages.corpus import (
    DOCUMENT_KEY,
    deliveries,
    distinct_texts,
    documents,
)
from hearthline.ml.classifier import Setting, load_model, save_model
from hearthline.ml.text_stages import TextMetric, WordTermExtractor
from hearthline.ml.vectorizer import TfidfVectorizer, feature_rows
from hearthline.operators.skew import lookup_join
from hearthline.scratch import materialize
from hearthline.sources.datasets import load
from hearthline.sources.reports import ReportFolder
from hearthline.text import weights
from hearthline.text.keywords import Lexicon
from hearthline.text.tokens import collect_tokens, explode_tokens
from hearthline.text.vocabulary import TermStatistics


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents(load(spark, data_dir, "messages"))


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and punctuation tokens and the classifier's token count."""
    counted_df = TextMetric().transform(_load_documents(spark, data_dir))
    return counted_df.select(
        *DOCUMENT_KEY, tokens(col("message")).alias("tokens"), "token_count"
    )


def normalized_message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lowercase keywords per document, removing symbols and stop words and lemmatizing nouns."""
    lexicon = Lexicon.load(spark, data_dir)
    keywords_df = lexicon.keyword_rows(
        _load_documents(spark, data_dir), DOCUMENT_KEY, col("message")
    )
    return collect_tokens(keywords_df, DOCUMENT_KEY)


def message_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each unigram and bigram per document."""
    terms = ngrams(words(col("message")), 2)
    counts = weights.term_counts(_load_documents(spark, data_dir), DOCUMENT_KEY, terms)
    size = ngram_size(col("term")).alias("ngram")
    return counts.select(*DOCUMENT_KEY, "term", size, "occurrences")


def capped_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier grid search's four capped vocabularies from one set of term counts."""
    texts = distinct_texts(load(spark, data_dir, "messages"))
    term_stats = TermStatistics.of(texts, ngrams(words(col("message")), 2))
    vocabularies = [
        term_stats.where(ngram_size(col("term")) <= ngram_max)
        .vocabulary(max_features)
        .select(
            lit(ngram_max).alias("ngram_max"),
            lit(max_features).alias("max_features"),
            "term",
            col("term_index").cast("int"),
            "occurrences",
            "documents",
        )
        for ngram_max, max_features in product((1, 2), (5000, 10000))
    ]
    return reduce(DataFrame.union, vocabularies)


def message_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF and TF-IDF weights for each document's words over the full vocabulary."""
    tokens_df = explode_tokens(
        _load_documents(spark, data_dir), DOCUMENT_KEY, words(col("message"))
    )
    return weights.term_counts_with_idf(tokens_df, DOCUMENT_KEY).select(
        *DOCUMENT_KEY,
        "term",
        "idf",
        weights.tfidf(DOCUMENT_KEY).alias("tfidf_weight"),
        weights.l2_normalise(col("occurrences"), DOCUMENT_KEY).alias("tf_weight"),
    )


def keyword_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each document's keywords."""
    corpus = _load_documents(spark, data_dir)
    keywords_df = Lexicon.load(spark, data_dir).keyword_rows(
        corpus, DOCUMENT_KEY, col("message")
    )
    return weights.term_counts_with_idf(keywords_df, DOCUMENT_KEY).select(
        *DOCUMENT_KEY,
        "term",
        "occurrences",
        weights.tfidf(DOCUMENT_KEY).alias("weight"),
    )


def message_feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build classifier features: TF-IDF of the top 5,000 unigrams and bigrams, then token count.

    Writes one MLlib vector per document and returns one row per non-zero feature.
    """
    corpus = materialize(_load_documents(spark, data_dir))
    hyperparams = Setting(ngram_max=2)
    preprocessed_df = PipelineModel(hyperparams.text_stages()).transform(corpus)
    vectorizer = hyperparams.vectorizer().fit(preprocessed_df)
    vectors = vectorizer.mllib_vectors(preprocessed_df, "features").select(
        *DOCUMENT_KEY, "features"
    )
    stored_df = ReportFolder(spark, output).write("feature_vectors", vectors)
    return feature_rows(stored_df, "features").withColumn(
        "feature_index", col("feature_index").cast("int")
    )


def incoming_message_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a TF-IDF model on stored messages, save and reload it, and apply it to incoming ones."""
    path = ReportFolder(spark, output).path("features_model")
    stages = [WordTermExtractor(), TfidfVectorizer(maxFeatures=10000)]
    save_model(
        Pipeline(stages=stages).fit(distinct_texts(load(spark, data_dir, "messages"))),
        path,
    )

    model = load_model(path)
    incoming_df = model.transform(
        deliveries(load(spark, data_dir, "incoming_messages"))
    )
    features_df = feature_rows(
        incoming_df.select("delivery_id", "features"), "features"
    )
    terms = model.stages[-1].vocabulary.select(
        col("term_index").alias("feature_index"), "term"
    )
    joined_df = lookup_join(features_df, terms, ["feature_index"])
    return joined_df.select("delivery_id", "term", col("value").alias("weight"))
