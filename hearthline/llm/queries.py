"""Report queries that run each corpus operator on its full input table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from hearthline.llm.decontamination import add_benchmark_overlap
from hearthline.llm.exact_dedup import find_exact_duplicates
from hearthline.llm.language import fit_language_model, identify_language
from hearthline.llm.licenses import fit_license_model, scan_licenses
from hearthline.llm.pii import FORMAT_DETECTORS, detect_pii
from hearthline.llm.simhash import find_near_duplicates
from hearthline.llm.site_templates import extract_main_text
from hearthline.llm.tokenizer import PieceTokenizer
from hearthline.llm.toxicity import fit_toxicity
from hearthline.llm.warc import read_warc, write_warc
from hearthline.scratch import create_scratch_dir
from hearthline.sources.datasets import load

TOXICITY_THRESHOLD = 0.7


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, and all its PII spans.

    ``spans`` lists every span as ``kind:start:end``. ``base_sha256`` is the hash of that list
    restricted to the four counted kinds.
    """
    base_kinds = [detector.kind for detector in FORMAT_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(items, ",")

    docs = load(spark, data_dir, "documents")
    return docs.select("doc_id", detect_pii("text").alias("found")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text hash, duplicate group size and the id of the retained copy."""
    groups = find_exact_duplicates(load(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family (or ``unknown``) and the matching paragraphs."""
    return scan_licenses(load(spark, data_dir, "documents"), fit_license_model(spark))


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main content as plain text, one block per line."""
    texts = extract_main_text(load(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "template_blocks")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap as counts of matched words and benchmark items."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return add_benchmark_overlap(docs, load(spark, data_dir, "benchmark")).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        size("overlap.item_ids").cast("long").alias("n_items"),
        sha2(array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        "overlap.contaminated",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = load(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~is_language_holdout()))
    predictions = docs.select(
        "doc_id", identify_language("text", model).alias("prediction")
    )
    return predictions.select(
        "doc_id",
        is_language_holdout().alias("held_out"),
        col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the same text."""
    return PieceTokenizer().tokenize(load(spark, data_dir, "documents"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    docs = load(spark, data_dir, "documents")
    is_holdout = _in_fold(1, folds=3)
    model = fit_toxicity(docs, load(spark, data_dir, "labels").where(~is_holdout))
    scored = docs.select(
        "doc_id", is_holdout.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read back each page's record metadata."""
    archive_dir = f"{create_scratch_dir(spark)}/archives"
    write_warc(load(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def is_language_holdout() -> Column:
    """Check whether a document is in the 25% holdout set for evaluating language predictions."""
    return _in_fold(2, folds=4)


def _in_fold(fold: int, folds: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
