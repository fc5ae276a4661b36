"""Validate and ingest CSV files uploaded by external offices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.jobs.calendar_intake import load_calendar_uploads
from hearthline.jobs.message_intake import ingest_uploads
from hearthline.scratch import create_scratch_dir
from hearthline.sources import uploads
from hearthline.sources.datasets import load


def csv_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file against its header, counting records, ragged records and missing fields."""
    return uploads.audit_uploads(load(spark, data_dir, "csv_uploads"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each dataset's schema from all of its files."""
    return uploads.infer_schemas(load(spark, data_dir, "csv_uploads"))


def csv_message_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the valid records from the message files, and quarantine invalid ones."""
    return ingest_uploads(load(spark, data_dir, "csv_uploads"), output)


def calendar_upload_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write typed rows from the error-free calendar files and return each file's load status."""
    output_dir = output or create_scratch_dir(spark)
    return load_calendar_uploads(load(spark, data_dir, "csv_uploads"), f"{output_dir}/")
