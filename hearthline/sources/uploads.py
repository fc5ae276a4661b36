"""Audit and parse CSV files that arrive as rows of ``upload_id, dataset, body``.

Each body is parsed independently within its partition, so a malformed file cannot affect another
and only counts are ever shuffled.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count_if,
    explode_outer,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from hearthline.functions import csv_text
from hearthline.operators.rows import evaluate_once

ID_PATTERN = r"\A[0-9]{1,18}\z"


def split_header_and_records(uploads: DataFrame) -> DataFrame:
    """Split each upload into parsed ``header`` fields and the raw text of its data ``records``."""
    records = col("records")
    split_df = uploads.select(
        "upload_id", "dataset", csv_text.records(col("body")).alias("records")
    )
    header = coalesce(csv_text.fields(get(records, 0)), array())
    data_records = coalesce(F.slice(records, 2, array_size(records)), array())
    files_df = evaluate_once(split_df, "records").withColumns(
        {"header": header, "records": data_records}
    )
    return evaluate_once(files_df, "header")


def audit_uploads(uploads: DataFrame) -> DataFrame:
    """Count each file's total, short and long records, and flag whether it passed validation.

    Missing fields are counted only in records whose field count matches the header.
    """
    header_size = size("header")

    def filter_by_field_count(compare: Callable[[Column, Column], Column]) -> Column:
        return F.filter("records", lambda fields: compare(size(fields), header_size))

    def count_items(items: Column) -> Column:
        return size(items).cast("bigint")

    missing_fields = F.filter(
        flatten(filter_by_field_count(operator.eq)), csv_text.is_marker
    )
    files_df = split_header_and_records(uploads).withColumn(
        "records", transform("records", csv_text.fields)
    )
    counts_df = files_df.select(
        "upload_id",
        "dataset",
        header_size.alias("header_fields"),
        count_items(col("records")).alias("records"),
        count_items(filter_by_field_count(operator.lt)).alias("short_records"),
        count_items(filter_by_field_count(operator.gt)).alias("long_records"),
        count_items(missing_fields).alias("missing_fields"),
    )
    field_counts_match = col("short_records") + col("long_records") == 0
    return counts_df.withColumn(
        "passed", (col("header_fields") > 0) & field_counts_match
    )


def infer_schemas(uploads: DataFrame) -> DataFrame:
    """Infer each dataset's column types from all records whose field count matches the header."""
    fields = csv_text.fields(col("record"))
    records_df = (
        split_header_and_records(uploads)
        .select("dataset", "header", explode_outer("records").alias("record"))
        .withColumn("fields", fields)
    )
    # Ragged records and header-only files still contribute column names, but no values.
    valid_fields = when(array_size("fields") == size("header"), col("fields"))
    cells = arrays_zip("header", coalesce(valid_fields, array()))
    field = col("field")
    type_index = when(
        field.isNotNull(), csv_text.infer_type_index(csv_text.marker_as_null(field))
    )
    widest_type_index = coalesce(
        F.max(type_index), csv_text.infer_type_index(lit(None))
    )
    return (
        records_df.select("dataset", inline(cells).alias("column_name", "field"))
        .groupBy("dataset", "column_name")
        .agg(
            lit(list(csv_text.TYPE_PROMOTION_ORDER))[widest_type_index].alias(
                "inferred_type"
            ),
            count_if(~csv_text.is_marker(field)).alias("present_values"),
            count_if(csv_text.is_marker(field)).alias("missing_values"),
        )
    )


def parse_records(uploads: DataFrame, dataset: str, schema: str) -> DataFrame:
    """Parse a dataset's files by column position into a schema whose first column is an ID.

    Returns every non-header record as ``upload_id``, the schema's columns, ``record_no``,
    ``reason`` and ``record``. The last two are null for valid records; for invalid records they
    hold the rejection reason and the raw text.
    """
    schema_fields = StructType.fromDDL(schema).fields
    records_df = (
        uploads.where(col("dataset") == dataset)
        .select("upload_id", posexplode(csv_text.records(col("body"))))
        .toDF("upload_id", "record_no", "record")
        .where(col("record_no") > 0)
        .withColumn("fields", csv_text.fields(col("record")))
    )

    def get_field_text(idx: int) -> Column:
        return csv_text.marker_as_null(get("fields", idx))

    def cast_field(idx: int, field: StructField) -> Column:
        return get_field_text(idx).try_cast(field.dataType)

    reason = (
        when(size("fields") < len(schema_fields), "too_few_fields")
        .when(size("fields") > len(schema_fields), "too_many_fields")
        .when(~get("fields", 0).rlike(ID_PATTERN), f"bad_{schema_fields[0].name}")
    )
    for idx, field in enumerate(schema_fields):
        if idx and not isinstance(field.dataType, StringType):
            cast_failed = (
                get_field_text(idx).isNotNull() & cast_field(idx, field).isNull()
            )
            reason = reason.when(cast_failed, f"bad_{field.name}")
    return records_df.withColumn("reason", reason).select(
        "upload_id",
        *(
            cast_field(idx, field).alias(field.name)
            for idx, field in enumerate(schema_fields)
        ),
        "record_no",
        "reason",
        when(col("reason").isNotNull(), col("record")).alias("record"),
    )
