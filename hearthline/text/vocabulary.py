"""Build the vocabulary of a corpus. It grows with the corpus, so it is kept as a DataFrame."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    lit,
    log,
    posexplode,
    row_number,
)

from hearthline.operators.ordered import ROWS_PER_TASK, with_running_total
from hearthline.scratch import materialize


def idf(doc_freq: Column, num_docs: int) -> Column:
    """Compute the smoothed inverse document frequency.

    A term that appears in every document gets 1, whereas Spark's IDF gives it 0.
    """
    return log((1 + num_docs) / (1 + doc_freq)) + 1


@dataclass(frozen=True)
class TermStatistics:
    """A table of ``term, occurrences, documents`` for a corpus, and its total document count."""

    table: DataFrame
    documents: int

    @classmethod
    def of(cls, corpus: DataFrame, terms: Column) -> TermStatistics:
        """Compute and materialize the term counts of a corpus with one row per document."""
        # Prepend each document's distinct terms to its full term list, so that one aggregation
        # counts both document frequency and occurrences without shuffling by document. A null
        # sentinel term is added to every document to count the documents themselves.
        exploded_terms = posexplode(concat("distinct", "terms")).alias("at", "term")
        is_distinct_entry = col("at") < col("distinct_terms")
        counts_df = (
            corpus.select(coalesce(terms, array()).alias("terms"))
            .withColumn("distinct", array_append(array_distinct("terms"), lit(None)))
            .withColumn("distinct_terms", array_size("distinct"))
            .select("distinct_terms", exploded_terms)
            .groupBy("term")
            .agg(count_if(~is_distinct_entry), count_if(is_distinct_entry))
            .toDF("term", "occurrences", "documents")
        )
        materialized_df = materialize(counts_df)
        is_term = col("term").isNotNull()
        sentinel_rows = materialized_df.where(~is_term).collect()
        return cls(
            materialized_df.where(is_term),
            sentinel_rows[0].documents if sentinel_rows else 0,
        )

    def where(self, condition: Column) -> TermStatistics:
        """Filter the terms by ``condition``, leaving the total document count unchanged."""
        return TermStatistics(self.table.where(condition), self.documents)

    def vocabulary(self, limit: int = 0) -> DataFrame:
        """Return the ``limit`` most frequent terms (all if 0) with ``term_index`` and ``idf``.

        Ties are broken and zero-based indices are assigned in code-point order of the term.
        """
        if not 0 <= limit <= ROWS_PER_TASK:
            raise ValueError(
                f"a vocabulary keeps all terms (0) or at most {ROWS_PER_TASK}"
            )
        if limit:
            top_terms_df = self.table.orderBy(desc("occurrences"), "term").limit(limit)
            numbered_df = top_terms_df.withColumn(
                "number", row_number().over(Window.orderBy("term"))
            )
        else:
            numbered_df = with_running_total(
                self.table, "number", lit(1), order=["term"]
            )
        return numbered_df.select(
            "term",
            (col("number") - 1).cast("bigint").alias("term_index"),
            "occurrences",
            "documents",
            idf(col("documents"), self.documents).alias("idf"),
        )
