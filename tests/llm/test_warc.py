"""Tests for reading and writing WARC archives. All pages are synthetic."""

from __future__ import annotations

import random
import struct
from collections import Counter
from hashlib import sha1

import pytest
import zstandard

from hearthline.llm.queries import archive_report
from hearthline.llm.queries_sql import ARCHIVE_REPORT
from hearthline.llm.warc import read_pages, read_warc, write_warc
from hearthline.llm.warc_format import (
    iter_archive_records,
    build_dictionary_frame,
    serialize_page_record,
)
from hearthline.sources.datasets import load, table_path
from tests.llm.corpora import EDGE_CASE_TEXTS, row_multiset, with_conflicting_columns
from tests.support import assert_matches_sql, configured

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_DATE = "2020-01-01T00:00:00Z"
SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def expected_summary(rows):
    summary = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            (n for n, _, other in rows if other == html and n is not None), default=None
        )
        is_revisit = len(payload) >= 1000 and page_id != canonical_id
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        summary[page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref] += 1
    return summary


def frames(archive: bytes) -> list[tuple[int, bytes]]:
    """Return the compressed size and decompressed content of each data frame.

    Each frame is decompressed independently, using only the archive's dictionary.
    """
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    decoded_frames = []
    remaining = archive[8 + size :]
    while remaining:
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        if content := decompressor.decompress(remaining):
            assert (
                zstandard.get_frame_parameters(remaining).dict_id
                == dictionary.dict_id()
                != 0
            )
            decoded_frames.append(
                (len(remaining) - len(decompressor.unused_data), content)
            )
        remaining = decompressor.unused_data
    return decoded_frames


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_edge_case_pages_and_revisits_round_trip(spark, tmp_path, threshold):
    long_html = "é" * 500
    embedded_warc = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [(n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(100 + n, f"http://a.example/{n}", long_html) for n in range(200)]
    rows += [
        (20, "http://x/\r\nWARC-Type: é", embedded_warc),
        (21, "u", "x" * 999),
        (22, "u", "x" * 999),
    ]
    rows += [(30, "u", "y" * 1000)] * 2 + [
        (-1, "v", "y" * 1000),
        (None, "u", long_html),
    ]
    pages = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        write_warc(pages, str(tmp_path / "out"))

    records_df = read_warc(spark, str(tmp_path / "out"))
    assert row_multiset(records_df.select(SUMMARY_COLUMNS)) == expected_summary(rows)
    records = records_df.collect()
    payload_by_id = {row.record_id: row.payload for row in records}
    restored = Counter(
        (r.page_id, payload_by_id[r.refers_to_record or r.record_id]) for r in records
    )
    assert restored == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    )
    assert {"about:blank", "http://x/%0D%0AWARC-Type:%20%C3%A9"} < {
        row.url for row in records
    }

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        restored = row_multiset(read_pages(spark, str(tmp_path / "out")).drop("url"))
    assert restored == Counter((page_id, html or "") for page_id, _, html in rows)


def test_revisit_of_missing_response_has_null_html(spark, tmp_path):
    page = {
        "page_id": 1,
        "url": "u",
        "payload": b"x",
        "original": {"page_id": 2, "url": "v"},
    }
    (tmp_path / "a.warc.zst").write_bytes(
        zstandard.compress(serialize_page_record(page, WARC_DATE))
    )
    assert row_multiset(read_pages(spark, str(tmp_path))) == Counter([(1, "u", None)])


def test_each_archive_has_dictionary_and_one_frame_per_record(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, f"http://a.example/{n}", rng.randbytes(50_000).hex()) for n in range(100)
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1)
    write_warc(pages, str(tmp_path / "out"), archive_megabytes=2)

    archives = [
        frames(path.read_bytes()) for path in (tmp_path / "out").glob("*.warc.zst")
    ]
    records = [content for archive in archives for _, content in archive]
    assert len(archives) == 3 and len(records) == len(rows)
    assert all(
        r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records
    )


def test_dictionary_improves_compression(spark, small_dir, tmp_path):
    write_warc(
        load(spark, small_dir, "pages"), str(tmp_path / "out"), sample_records=60
    )
    all_frames = [
        f
        for path in (tmp_path / "out").glob("*.warc.zst")
        for f in frames(path.read_bytes())
    ]
    size_without_dictionary = sum(
        len(zstandard.compress(content, 6)) for _, content in all_frames
    )
    assert sum(size for size, _ in all_frames) < 0.8 * size_without_dictionary


def test_corrupt_record_raises():
    record = serialize_page_record(
        {"page_id": 1, "url": "u", "payload": b"sound"}, WARC_DATE
    )
    assert [
        row["payload"] for row in iter_archive_records(zstandard.compress(record))
    ] == [b"sound"]
    # Deliberately corrupt inputs: a modified payload and a truncated record.
    for corrupt_record in (record.replace(b"sound", b"wrong"), record[:-6]):
        with pytest.raises(ValueError):
            list(iter_archive_records(zstandard.compress(corrupt_record)))


def test_archive_truncated_mid_frame_raises():
    records = [
        serialize_page_record({"page_id": n, "url": "u", "payload": b"x"}, WARC_DATE)
        for n in range(20)
    ]
    dictionary = zstandard.train_dictionary(1024, records)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    archive = b""
    for frame in (
        build_dictionary_frame(dictionary.as_bytes()),
        *map(compressor.compress, records[:2]),
    ):
        # Deliberately truncate the archive at every byte offset within the frame.
        for size in range(1, len(frame)):
            with pytest.raises((ValueError, zstandard.ZstdError)):
                list(iter_archive_records(archive + frame[:size]))
        archive += frame
    assert [row["page_id"] for row in iter_archive_records(archive)] == [0, 1]


def test_empty_table_round_trips_and_existing_output_path_raises(spark, tmp_path):
    pages = spark.createDataFrame([], PAGES_SCHEMA)
    write_warc(pages, str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).count() == 0
    assert read_pages(spark, str(tmp_path / "out")).count() == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_warc(pages, str(tmp_path / "out"))


def test_report_summarizes_every_page(spark, small_dir):
    rows = load(spark, small_dir, "pages").collect()
    assert row_multiset(archive_report(spark, small_dir)) == expected_summary(rows)


def test_report_matches_reference_sql_on_duplicate_pages(spark, tiny_dir, tmp_path):
    pages = load(spark, tiny_dir, "pages")
    duplicate_pages = pages.selectExpr("-1 - page_id", "url", "html")
    pages.union(duplicate_pages).toPandas().to_parquet(table_path(tmp_path, "pages"))
    assert_matches_sql(
        archive_report(spark, str(tmp_path)), ARCHIVE_REPORT, str(tmp_path)
    )
