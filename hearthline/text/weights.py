"""The document-term matrix in long format, with one row per distinct term in each document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sqrt, zeroifnull

from hearthline.operators.sizing import repartition_by_row_count
from hearthline.operators.skew import lookup_join
from hearthline.scratch import materialize
from hearthline.text.vocabulary import idf


def term_counts(documents: DataFrame, keys: Sequence[str], terms: Column) -> DataFrame:
    """Count the ``occurrences`` of each ``term`` per document, given an array column of terms."""
    terms_df = documents.select(*keys, explode(terms).alias("term"))
    return terms_df.groupBy(*keys, "term").agg(count("*").alias("occurrences"))


def term_counts_with_idf(tokens_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``occurrences`` and ``idf`` per document and term from a whole corpus's token rows.

    The input is scanned once. Common words are hot keys, so the join of IDF weights back to the
    counts is salted where needed. A large result is repartitioned for :func:`l2_normalise`.
    """
    # Every document, even an empty one, has exactly one first row, so these count the documents.
    is_first_row = zeroifnull(F.min("position")) == 0
    materialized_df = materialize(
        tokens_df.groupBy(*keys, "term").agg(
            count("*").alias("occurrences"), is_first_row.alias("opens_document")
        )
    )
    num_docs = materialized_df.where("opens_document").count()
    counts_df = materialized_df.where(col("term").isNotNull()).drop("opens_document")
    idf_df = counts_df.groupBy("term").agg(idf(count("*"), num_docs).alias("idf"))
    return repartition_by_row_count(
        lookup_join(counts_df, materialize(idf_df), ["term"]),
        keys,
        bound=materialized_df,
    )


def l2_normalise(weight: Column, keys: Sequence[str]) -> Column:
    """Scale the weights of each document to unit L2 norm."""
    return weight / sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))


def tfidf(keys: Sequence[str]) -> Column:
    """Compute TF-IDF as ``occurrences`` times ``idf``, L2-normalised per document."""
    return l2_normalise(col("occurrences") * col("idf"), keys)
