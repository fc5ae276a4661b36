"""Ingest message files into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthline.concurrency import map_concurrently
from hearthline.messages.corpus import labelled_messages
from hearthline.messages.labels import (
    LABEL_COUNT,
    label_names,
    label_summary,
    require_complete_labels,
)
from hearthline.scratch import materialize
from hearthline.sources import schemas
from hearthline.sources.csv_files import read_csv
from hearthline.sources.reports import ReportFolder
from hearthline.sources.tables import replace_table, qualify_table_name
from hearthline.sources.uploads import parse_records

MESSAGE_TABLE = "messages"


def build_message_table(
    spark: SparkSession,
    messages_csv: str,
    categories_csv: str,
    target: str,
    *,
    labels: int = LABEL_COUNT,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Load the message and category files into a table with one column per label.

    Args:
        target: The folder or catalog database in which the ``messages`` table is overwritten.
        labels: The number of labels to parse from each packed label string.
        strict: Whether a missing or non-digit label fails the job before anything is overwritten.
        quarantine: A folder or database for records with the wrong field count, which otherwise
            fail the job.
    """
    messages, categories = _read_inputs(spark, messages_csv, categories_csv, quarantine)
    return store_message_table(messages, categories, target, labels, strict)


def discover_labels(
    spark: SparkSession,
    messages_csv: str,
    categories_csv: str,
    target: str,
    *,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Infer the labels from the input files, write the message table and summarize each label.

    See :func:`build_message_table` for the arguments.
    """
    messages, categories = _read_inputs(spark, messages_csv, categories_csv, quarantine)
    names = label_names(categories, labels=None)
    table = store_message_table(messages, categories, target, len(names), strict)
    return label_summary(table, names)


def store_message_table(
    messages: DataFrame,
    categories: DataFrame,
    target: str,
    labels: int = LABEL_COUNT,
    strict: bool = False,
) -> DataFrame:
    """Write the message table like :func:`build_message_table`, but from DataFrame inputs."""
    if strict:
        require_complete_labels(categories, labels)
    table = labelled_messages(messages, categories, labels)
    return replace_table(table, qualify_table_name(target, MESSAGE_TABLE))


def _read_inputs(
    spark: SparkSession, messages_csv: str, categories_csv: str, quarantine: str | None
) -> list[DataFrame]:
    def read_source(source: tuple[str, str, str]) -> DataFrame:
        path, schema, text_col = source
        quarantine_table = quarantine and qualify_table_name(
            quarantine, f"ragged_{text_col}_records"
        )
        return materialize(
            read_csv(spark, path, schema, ["id", text_col], quarantine=quarantine_table)
        )

    sources = [
        (messages_csv, schemas.MESSAGES, "message"),
        (categories_csv, schemas.CATEGORIES, "categories"),
    ]
    return map_concurrently(spark, read_source, sources)


def ingest_uploads(uploads: DataFrame, output: str | None = None) -> DataFrame:
    """Write the valid records of uploaded message files and quarantine the rest with a reason."""
    records = materialize(parse_records(uploads, "messages", schemas.MESSAGES))
    quarantine_cols = ["record_no", "reason", "record"]
    is_invalid = col("reason").isNotNull()
    results = {
        "uploaded_messages": records.where(~is_invalid).drop(*quarantine_cols),
        "quarantine": records.where(is_invalid).select("upload_id", *quarantine_cols),
    }
    return ReportFolder(uploads.sparkSession, output).write_all(results)[
        "uploaded_messages"
    ]
