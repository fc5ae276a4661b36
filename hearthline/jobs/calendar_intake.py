"""Load uploaded calendar files, accepting or rejecting each file as a whole.

Each file is validated within a single row, so its records are never shuffled and can't affect
other files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    size,
    struct,
    transform,
    when,
)

from hearthline.functions import csv_text
from hearthline.functions.parsing import parse_date, parse_money
from hearthline.rentals.fields import BOOKED
from hearthline.scratch import materialize, scratch_scope
from hearthline.sources.tables import replace_table, qualify_table_name
from hearthline.sources.uploads import ID_PATTERN, split_header_and_records


def load_calendar_uploads(
    uploads: DataFrame, target: str, strict: bool = False
) -> DataFrame:
    """Write the typed rows of valid calendar files and return a per-file load report.

    A file is rejected if any record has more than four fields, or a non-null id, date or price that
    can't be parsed. The tables ``uploaded_calendar`` and ``upload_report`` are overwritten in
    ``target``, a folder or a catalog database. With ``strict``, a rejected file fails the job
    before either table is written.
    """
    with scratch_scope(uploads.sparkSession):
        files = materialize(
            _validate_files(uploads.where(col("dataset") == "calendar"))
        )
        if strict and (rejected := files.drop("rows").dropna(subset="fault").first()):
            raise ValueError(
                f"upload {rejected.upload_id} is refused: {rejected.fault} "
                f"in record {rejected.fault_record}"
            )
        accepted = files.where(isnull("fault")).select("upload_id", inline("rows"))
        stored = replace_table(
            accepted.drop("fault"), qualify_table_name(target, "uploaded_calendar")
        )
        totals = stored.groupBy("upload_id").agg(
            count("*").alias("stored_rows"),
            count_if(col("available") == BOOKED).alias("booked_rows"),
            F.sum("price").alias("price_total"),
        )
        report = files.drop("rows").join(totals, "upload_id", "left")
        report = report.fillna(0, ["stored_rows", "booked_rows"])
        return replace_table(report, qualify_table_name(target, "upload_report"))


def _validate_files(uploads: DataFrame) -> DataFrame:
    """Return each file's ``records`` count, first ``fault``, ``fault_record`` and ``rows``."""
    rows = transform(transform("records", _values), _parse_row)
    first_error = get(array_compact("rows.fault"), 0)
    parsed = split_header_and_records(uploads).withColumn("rows", rows)
    return parsed.select(
        "upload_id",
        size("rows").cast("bigint").alias("records"),
        first_error.alias("fault"),
        array_position("rows.fault", first_error).alias("fault_record"),
        "rows",
    )


def _values(record: Column) -> Column:
    return transform(csv_text.fields(record), csv_text.marker_as_null)


def _parse_row(values: Column) -> Column:
    listing_id, date, available, price = (get(values, i) for i in range(4))
    error = (
        when(size(values) > 4, "too_long")
        .when(~listing_id.rlike(ID_PATTERN), "bad_id")
        .when(date.isNotNull() & parse_date(date).isNull(), "bad_date")
        .when(price.isNotNull() & parse_money(price).isNull(), "bad_price")
    )
    return struct(
        listing_id.try_cast("bigint").alias("listing_id"),
        parse_date(date).alias("date"),
        available.alias("available"),
        parse_money(price).alias("price"),
        error.alias("fault"),
    )
