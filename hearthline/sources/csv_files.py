"""Read and write RFC 4180 CSV files with a header row and common missing-value markers.

Spark's CSV reader infers one line ending per file, alters line breaks inside quotes and silently
drops extra fields. Files are therefore read as text lines, each ending in LF or CRLF, and a single
expression splits every record into fields. The result does not depend on file size or on how files
are split across tasks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    get,
    lag,
    last,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from hearthline.functions import csv_text
from hearthline.functions.columns import quoted_col, deduplicate_names
from hearthline.functions.parsing import cast_text
from hearthline.functions.scalars import drop_last_chars
from hearthline.operators.columns import require_columns
from hearthline.operators.rows import evaluate_once
from hearthline.operators.skew import lookup_join
from hearthline.scratch import materialize
from hearthline.sources.tables import replace_table

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Matches complete fields followed by an unclosed quoted field. Quotes only open at a field's start.
UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    required_cols: Sequence[str] = (),
    strict: bool = True,
    quarantine: str | None = None,
) -> DataFrame:
    """Read a CSV file or a directory of files with the same header.

    Quoted fields may contain line breaks. A file with multiline records is sorted by a single task,
    so split very large inputs of that kind into many files. All other files are splittable.

    Args:
        schema: Column types, matched to the header by name; omitted columns remain strings.
            If unset, types are inferred from all rows, which requires an extra pass.
        required_cols: Columns that must be present in the header.
        strict: If true, a value that cannot be cast to its declared type fails the job.
            Otherwise it becomes null.
        quarantine: Table that receives records with more or fewer fields than the header.
            If unset, such records fail the job.
    """
    header = (
        spark.read.options(**CSV_OPTIONS)
        .csv(path, header=False, multiLine=True)
        .first()
        or ()
    )
    column_names = deduplicate_names(name or f"_c{i}" for i, name in enumerate(header))
    require_columns(
        spark.range(0).select([lit(0).alias(n) for n in column_names]),
        required_cols,
        path,
    )
    text_df = _split_fields(_records(spark, path, header), column_names, quarantine)
    if schema is None:
        types = infer_types(text_df)
    else:
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        types = {field.name: field.dataType.simpleString() for field in declared_schema}
    casts = {
        name: cast_text(
            quoted_col(name), types[name], strict, what=f"{types[name]} in {name}"
        )
        for name in text_df.columns
        if types.get(name, "string") != "string"
    }
    return text_df.withColumns(casts)


def _records(spark: SparkSession, path: str, header: Sequence[str | None]) -> DataFrame:
    """Return ``file, record`` for every data record, skipping headers and empty lines."""
    block_start = col("_metadata.file_block_start")
    row_id = monotonically_increasing_id()
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        struct(block_start.alias("block"), row_id.alias("row")).alias("place"),
        col("value").alias("line"),
    )
    record = _strip_carriage_return(col("line"))
    non_empty_df = lines_df.withColumn("record", record).where(col("record") != "")
    header_patterns = (re.escape(name or "").replace('"', '""?') for name in header)
    is_header = col("record").rlike(
        r"\A" + ",".join(f'"?{pattern}"?' for pattern in header_patterns) + r"\z"
    )

    # Line order matters only if a record spans lines or the header can't be identified by content.
    needs_order = (
        bool_or(col("line").rlike(UNCLOSED_QUOTE_PATTERN))
        | (count_if(is_header) != 1)
        | ~min_by(is_header, when(col("place.block") == 0, col("place.row")))
    )
    files_df = non_empty_df.groupBy("file").agg(needs_order.alias("needs_order"))
    files_to_sort_df = materialize(files_df.where("needs_order").select("file"))
    single_line_df = non_empty_df.where(~is_header).select("file", "record")
    if files_to_sort_df.isEmpty():
        return single_line_df

    error_message = concat("file", lit(" does not have the header of the other files"))
    is_data = when(col("number") > 1, True).when(~is_header, raise_error(error_message))
    merged_df = _merge_multiline_records(
        lookup_join(lines_df, files_to_sort_df, ["file"], "semi")
    ).where(is_data)
    return lookup_join(single_line_df, files_to_sort_df, ["file"], "anti").union(
        merged_df.drop("number")
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into ``file, number, record`` rows. A record ends at an unquoted line break."""
    window = Window.partitionBy("file").orderBy("place")
    open_if_outside = col("line").rlike(UNCLOSED_QUOTE_PATTERN).cast("int")
    open_if_inside = concat(lit('"'), "line").rlike(UNCLOSED_QUOTE_PATTERN).cast("int")
    # Each line either resets the quote state to a fixed value, preserves it, or toggles it.
    toggle_count = count_if(open_if_outside > open_if_inside).over(window)
    reset_state = when(
        open_if_outside == open_if_inside, open_if_outside + col("flips")
    )
    is_open = (
        zeroifnull(last(reset_state, ignorenulls=True).over(window)) + col("flips")
    ) % 2
    is_continuation = lag("is_open", default=0).over(window) == 1
    sorted_lines = sort_array(collect_list(struct("place", "line")))["line"]
    return (
        lines_df.withColumn("flips", toggle_count)
        .withColumn("is_open", is_open)
        .withColumn("continues", is_continuation)
        .where(col("continues") | ~col("line").isin("", "\r"))
        .withColumn("number", count_if(~col("continues")).over(window))
        .groupBy("file", "number")
        .agg(_strip_carriage_return(array_join(sorted_lines, "\n")).alias("record"))
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), drop_last_chars(line, 1)).otherwise(line)


def _split_fields(
    records_df: DataFrame, column_names: Sequence[str], quarantine: str | None
) -> DataFrame:
    """Split records into one string column per name, replacing missing-value markers with null."""
    split_df = records_df.withColumn("fields", csv_text.split_raw_fields(col("record")))
    parsed_df = evaluate_once(split_df, "fields")
    is_well_formed = size("fields") == len(column_names)
    if quarantine:
        replace_table(
            parsed_df.where(~is_well_formed).select("file", "record"), quarantine
        )
    else:
        error_message = concat("file", lit(" has a ragged record: "), "record")
        is_well_formed = when(is_well_formed, True).otherwise(
            raise_error(error_message)
        )
    field_exprs = (
        csv_text.unquote(get("fields", i)).alias(name)
        for i, name in enumerate(column_names)
    )
    text_df = parsed_df.where(is_well_formed).select(*field_exprs)
    return text_df.select(
        [csv_text.marker_as_null(quoted_col(name)).alias(name) for name in column_names]
    )


def infer_types(text_df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type (bigint, double or string) that fits all values in each column."""
    type_indices = text_df.agg(
        *(
            F.max(csv_text.infer_type_index(quoted_col(name)))
            for name in text_df.columns
        )
    ).first()
    return {
        name: (
            "string"
            if type_index is None
            else csv_text.TYPE_PROMOTION_ORDER[type_index]
        )
        for name, type_index in zip(text_df.columns, type_indices)
    }


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files with headers that round-trip through :func:`read_csv`."""
    df.write.options(**CSV_OPTIONS, quoteAll=True).csv(path)
