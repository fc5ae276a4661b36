"""Read and write pages as dictionary-compressed WARC archives.

A Zstandard dictionary is trained on a bounded sample of the records and stored in a skippable frame
at the start of every archive. Each record is compressed as a separate frame, so records can be read
independently while their shared content is still stored only once.

Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a null page id stays
null. Rows that tie for the largest id of a payload are all written as responses. Duplicate rows
produce duplicate records. Other columns are ignored, and an empty table produces a folder with no
archives.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    length,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hearthline.concurrency import map_concurrently
from hearthline.llm.batches import CHUNK_BYTES, iter_chunks, sanitize_text
from hearthline.llm.rows import join_lookup
from hearthline.llm.warc_format import (
    EMPTY_FRAME,
    RECORD_SCHEMA,
    iter_archive_records,
    build_dictionary_frame,
    serialize_page_record,
)
from hearthline.scratch import materialize, scratch_scope
from hearthline.sources import filesystem

ARCHIVE_SUFFIX = ".warc.zst"
MIN_REVISIT_BYTES = 1000
ARCHIVE_MEGABYTES = 64
COMPRESSION_LEVEL = 6
DICTIONARY_BYTES = 110 * 1024
SAMPLE_RECORDS = 2000
# For longer pages, train the dictionary on the head and tail, where site boilerplate usually is.
SAMPLE_BYTES = 16 * 1024
# Dictionary training fails below roughly this many samples, so tiny tables are oversampled.
MIN_SAMPLES = 16
MEGABYTE = 1024**2


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_megabytes: int = ARCHIVE_MEGABYTES,
    sample_records: int = SAMPLE_RECORDS,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row to a new folder.

    Args:
        captured_at: Capture timestamp for the records. Defaults to the current time.
        min_revisit_bytes: Minimum payload size to deduplicate. Among identical payloads, the one with
            the largest ``page_id`` is stored as a response and the rest as revisits that refer to it.
        archive_megabytes: Size at which a task rolls over to a new archive.
        sample_records: Maximum number of records used to train the dictionary.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        col("page_id").cast("long"),
        "url",
        sanitize_text("html").cast("binary").alias("payload"),
    )
    dictionary = _train_dictionary(captures, date, sample_records)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, block in enumerate(_compress_records(batches, dictionary, date)):
            header = (
                b"" if index % archive_megabytes else build_dictionary_frame(dictionary)
            )
            yield pa.record_batch([pa.array([header + block], pa.binary())], ["frames"])

    # Spark's text writer passes bytes through, supports every file system and commits each task only
    # once. It requires a line separator, so use an empty skippable frame, which readers ignore.
    with scratch_scope(spark):
        blocks = _with_originals(captures, min_revisit_bytes).mapInArrow(
            compress, "frames binary"
        )
        writer = blocks.select(col("frames").cast("string")).write
        writer.option("maxRecordsPerFile", archive_megabytes).text(
            folder, compression="none", lineSep=EMPTY_FRAME.decode()
        )
    _rename_archives(spark, folder)


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records in a folder. Each task loads one archive at a time.

    A response's ``payload_bytes`` and ``payload_digest`` are computed from its payload and validated
    against its header. A revisit has a null ``payload``; its header describes the referenced payload.
    """
    schema = (
        RECORD_SCHEMA
        if payloads
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for archive in (content for batch in batches for content in batch["content"]):
            for row in iter_archive_records(archive.as_py()):
                rows.append(row)
                batch_bytes += sum(
                    len(value)
                    for value in row.values()
                    if isinstance(value, bytes | str)
                )
                if batch_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(folder)
    )
    archives = files.where(col("length") > 0).select("content")
    return archives.mapInArrow(parse_archives, from_arrow_schema(schema))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``page_id, url, html`` for each record, resolving revisits to their response's HTML.

    ``html`` is null if the referenced response is not in the folder. Invalid UTF-8 becomes U+FFFD.
    """
    records = materialize(read_warc(spark, folder))
    is_revisit = col("record_type") == "revisit"
    responses = records.where(~is_revisit).select(
        "page_id", "url", "record_id", sanitize_text("payload").alias("html")
    )
    revisits = records.where(is_revisit).select(
        "page_id", "url", col("refers_to_record").alias("record_id")
    )
    referenced = responses.join(
        materialize(revisits.select("record_id").distinct()), "record_id"
    )
    originals = materialize(
        referenced.select("record_id", "html").dropDuplicates(["record_id"])
    )
    resolved_revisits = join_lookup(revisits, originals, ["record_id"])
    return responses.unionByName(resolved_revisits).drop("record_id")


def _train_dictionary(captures: DataFrame, date: str, sample_records: int) -> bytes:
    row_hash = xxhash64("page_id", "url")
    payload = col("payload")
    half = SAMPLE_BYTES // 2
    head_and_tail = concat(substring(payload, 1, half), substring(payload, -half, half))
    sample = (
        captures.where(pmod(row_hash, lit(captures.count() // sample_records + 1)) == 0)
        .withColumn(
            "payload",
            when(length(payload) > SAMPLE_BYTES, head_and_tail).otherwise(payload),
        )
        .orderBy(row_hash)
        .limit(sample_records)
    )
    pages = sample.toArrow().to_pylist() or [
        {"page_id": None, "url": None, "payload": b""}
    ]
    records = [serialize_page_record(page, date) for page in pages] * -(
        -MIN_SAMPLES // len(pages)
    )
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, records, level=COMPRESSION_LEVEL
    ).as_bytes()


def _with_originals(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page that each revisit refers to, found by shuffling digests, not payloads."""
    # SHA-1 is vulnerable to collision attacks, so deduplicate on SHA-256.
    hashed = captures.withColumn("content", unhex(sha2("payload", 256)))
    duplicates = (
        hashed.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    joined = join_lookup(hashed, materialize(duplicates.drop("copies")), ["content"])
    original = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
    )
    return joined.select(*captures.columns, original.alias("original"))


def _compress_records(
    batches: Iterator[pa.RecordBatch], dictionary: bytes, date: str
) -> Iterator[bytes]:
    """Compress each record as a separate frame and yield the frames in blocks of about a megabyte."""
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    buffer = bytearray()
    for chunk in (
        batch[rows] for batch in batches for rows in iter_chunks(batch["payload"])
    ):
        for page in chunk.to_pylist():
            buffer += compressor.compress(serialize_page_record(page, date))
            if len(buffer) >= MEGABYTE:
                yield bytes(buffer)
                buffer.clear()
    if buffer:
        yield bytes(buffer)


def _rename_archives(spark: SparkSession, folder: str) -> None:
    def rename(path: str) -> None:
        filesystem.rename(spark, path, path.removesuffix(".txt") + ARCHIVE_SUFFIX)

    map_concurrently(spark, rename, filesystem.glob(spark, f"{folder}/part-*.txt"))
