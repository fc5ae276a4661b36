"""Extract keywords from text by stop word removal and lemmatization.

Stop words and lemmas are lookup tables applied with joins, so they can be of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower, when

from hearthline.functions.text import lower_trim, alphanumeric_tokens
from hearthline.operators.skew import lookup_join
from hearthline.sources.datasets import load
from hearthline.text.tokens import explode_tokens


@dataclass(frozen=True)
class Lexicon:
    """Lookup tables for keyword extraction.

    ``stop_words`` is unique on ``word``. ``lemmas`` maps each unique ``form`` to its ``lemma``.
    """

    stop_words: DataFrame
    lemmas: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Lexicon:
        """Load the ``stop_words`` and ``lemmas`` tables from a data folder."""
        return cls(load(spark, data_dir, "stop_words"), load(spark, data_dir, "lemmas"))

    def blank_stop_words(self, df: DataFrame) -> DataFrame:
        """Replace stop words with null, keeping their rows so that no document is dropped."""
        lookup_df = self.stop_words.select(
            col("word").alias("term"), lit(True).alias("_stop")
        )
        masked_term = when(col("_stop").isNull(), col("term"))
        return (
            lookup_join(df, lookup_df, ["term"], "left")
            .withColumn("term", masked_term)
            .drop("_stop")
        )

    def lemmatize(self, df: DataFrame) -> DataFrame:
        """Replace each term with its lemma, if it has one. The lookup is not recursive."""
        lookup_df = self.lemmas.select(col("form").alias("term"), "lemma")
        lemma = coalesce("lemma", "term")
        return (
            lookup_join(df, lookup_df, ["term"], "left")
            .withColumn("term", lemma)
            .drop("lemma")
        )

    def keyword_rows(
        self,
        documents: DataFrame,
        keys: Sequence[str],
        text: Column,
        lower_first: bool = False,
    ) -> DataFrame:
        """Return one row per keyword occurrence in each document.

        Splits the text into alphanumeric tokens, nulls out stop words, lemmatizes and lowercases.
        Both lookups are case-sensitive, so ``The`` and ``Cats`` only match with ``lower_first``.
        """
        tokens_df = explode_tokens(
            documents, keys, alphanumeric_tokens(lower(text) if lower_first else text)
        )
        lemmatized_df = self.lemmatize(self.blank_stop_words(tokens_df))
        return lemmatized_df.withColumn("term", lower_trim(col("term")))
