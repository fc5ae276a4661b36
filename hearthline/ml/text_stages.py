"""Transformers that extract terms and numeric features from a text column without fitting."""

from __future__ import annotations

from pkgutil import resolve_name

from pyspark.ml import Transformer
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from hearthline.functions.scalars import ColumnFunction
from hearthline.functions.text import ngrams, token_count, words
from hearthline.ml.persistence import SavedWithTables, declare_param
from hearthline.operators.memoize import per_distinct_value
from hearthline.text.keywords import Lexicon
from hearthline.text.tokens import collect_tokens


class TextMetric(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds a numeric feature per text: the token count by default, or a custom metric.

    ``measure`` maps a column to a column; wrap plain Python functions with
    :func:`hearthline.functions.scalars.make_scalar_udf`. It is persisted by name, so it must be
    defined at module level.
    """

    measureName = declare_param(
        "measureName", "the function as module:name", TypeConverters.toString
    )

    def __init__(
        self,
        *,
        inputCol: str = "message",
        outputCol: str = "token_count",
        measure: ColumnFunction = token_count,
    ):
        super().__init__()
        if "<" in measure.__qualname__:
            raise ValueError(
                "a lambda or nested function cannot be saved; define it in a module"
            )
        qualified_name = f"{measure.__module__}:{measure.__qualname__}"
        self._set(inputCol=inputCol, outputCol=outputCol, measureName=qualified_name)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        measure = resolve_name(self.getOrDefault(self.measureName))
        return dataset.withColumn(self.getOutputCol(), measure(col(self.getInputCol())))


class _Terms(Transformer, HasInputCol, HasOutputCol):
    ngramMax = declare_param(
        "ngramMax", "the most words in a term", TypeConverters.toInt
    )

    def __init__(
        self, *, inputCol: str = "message", outputCol: str = "terms", ngramMax: int = 1
    ):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, ngramMax=ngramMax)

    def _text(self) -> Column:
        return coalesce(self.getInputCol(), lit(""))

    def _with_ngrams(self, dataset: DataFrame, tokens: Column) -> DataFrame:
        terms = ngrams(tokens, self.getOrDefault(self.ngramMax))
        return dataset.withColumn(self.getOutputCol(), terms)


class WordTermExtractor(_Terms, DefaultParamsReadable, DefaultParamsWritable):
    """Extracts lowercased words and their n-grams. Null text produces no terms."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._with_ngrams(dataset, words(self._text()))


class KeywordTermExtractor(_Terms, SavedWithTables):
    """Like :class:`WordTermExtractor`, but for keywords. The lexicon is saved with the stage."""

    tables = ("stop_words", "lemmas")

    def __init__(self, lexicon: Lexicon | None = None, **params):
        super().__init__(**params)
        if lexicon:
            self.stop_words = lexicon.stop_words
            self.lemmas = lexicon.lemmas

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lexicon = Lexicon(self.stop_words, self.lemmas)

        def extract_keywords(texts: DataFrame) -> DataFrame:
            return collect_tokens(
                lexicon.keyword_rows(texts, ["key"], col("value")), ["key"]
            )

        output_col = self.getOutputCol()
        keywords_df = per_distinct_value(
            dataset, output_col, self._text(), extract_keywords
        )
        return self._with_ngrams(keywords_df, col(output_col))
