"""Corpus pipeline: language identification, deduplication, decontamination and tokenization.

Each stage takes a session, the previous stage's output and the data directory. All but the last
return a subset of their input rows, unchanged and including any extra columns. Null and empty texts
have no language and are dropped in the first stage; duplicate rows are removed in the second. Nulls
in other columns pass through. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.llm.decontamination import drop_contaminated
from hearthline.llm.exact_dedup import drop_exact_duplicates
from hearthline.llm.language import drop_unidentified, fit_language_model
from hearthline.llm.queries import is_language_holdout
from hearthline.llm.simhash import drop_near_duplicates
from hearthline.llm.tokenizer import PieceTokenizer
from hearthline.scratch import materialize_result
from hearthline.sources.datasets import load


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the documents' own labels and drop texts it cannot identify."""
    model = fit_language_model(docs.where(~is_language_holdout()))
    return drop_unidentified(docs, model)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and then the smallest id."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Encode and decode each text, returning ``doc_id, token_ids, n_tokens, round_trip``."""
    return PieceTokenizer().tokenize(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, lambda: stage(spark, docs, sf_dir))
    return docs
