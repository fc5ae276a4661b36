"""Test that streaming results match batch results across micro-batch splits, restarts and replays."""

import re
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from hearthline.plans import streams, streams_sql
from hearthline.plans.shared_sql import parse_date_sql
from hearthline.sources import schemas
from hearthline.sources.datasets import load, read_stream
from hearthline.sources.keyed_table import KeyedTable
from hearthline.streaming.messages import label_messages, score_messages, track_volume
from hearthline.streaming.operators import deduplicate_by_key
from hearthline.streaming.rentals import (
    track_booked_ratios,
    track_host_prices,
    track_latest_days,
)
from hearthline.streaming.sinks import StreamOutput
from tests.support import assert_matches_sql, assert_same_rows

STREAMED_TABLES = {
    "stream_booked_ratio": ["calendar"],
    "stream_monthly_host_prices": ["calendar"],
    "stream_calendar_latest": ["calendar_updates"],
    "stream_message_labelling": ["messages", "categories"],
    "stream_message_volume": ["incoming_messages"],
}


def write_table_batch(
    source_dir: str, target_dir: Path, table: str, batch: int = 0, num_batches: int = 1
) -> None:
    """Split a table into random batches and atomically write one of them to the target directory."""
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    indices = np.random.default_rng(1).permutation(len(rows))[batch::num_batches]
    staging_path = target_dir / f"{table}.parquet" / "_arriving"
    staging_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows.take(indices), staging_path)
    staging_path.rename(staging_path.with_name(f"{batch}.parquet"))


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_resumes_with_out_of_order_rows(
    spark, awkward_dir, tmp_path, no_broadcast, name
):
    write_table_batch(awkward_dir, tmp_path, "listings")
    for batch in range(2):
        for table in STREAMED_TABLES[name]:
            write_table_batch(awkward_dir, tmp_path, table, batch, 2)
        result = getattr(streams, name)(spark, str(tmp_path), f"{tmp_path}/output")
    assert_matches_sql(result, getattr(streams_sql, name.upper()), awkward_dir)


@pytest.mark.parametrize("method", ["upsert", "replace"])
def test_written_but_uncommitted_batch_is_applied_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch, method
):
    for batch in range(3):
        write_table_batch(awkward_dir, tmp_path, "calendar", batch, 3)
    original_write = getattr(KeyedTable, method)
    write_calls = []

    def fail_after_second_write(table, df):
        original_write(table, df)
        write_calls.append(table)
        if len(write_calls) == 2:
            raise RuntimeError("stopped")

    def run_stream():
        calendar_df = read_stream(
            spark, f"{tmp_path}/calendar.parquet", schemas.CALENDAR, 1
        )
        output = StreamOutput(f"{tmp_path}/output")
        if method == "upsert":
            return (
                track_booked_ratios(calendar_df, output).finish(),
                streams_sql.STREAM_BOOKED_RATIO,
            )
        price_stream = track_host_prices(
            calendar_df, load(spark, awkward_dir, "listings"), output
        )
        return price_stream.finish(), streams_sql.STREAM_MONTHLY_HOST_PRICES

    monkeypatch.setattr(KeyedTable, method, fail_after_second_write)
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_stream()
    assert_matches_sql(*run_stream(), awkward_dir)


@pytest.mark.parametrize(
    ("name", "start", "owner", "method", "fatal_write"),
    [
        ("stream_message_volume", track_volume, KeyedTable, "upsert", 2),
        ("stream_calendar_latest", track_latest_days, KeyedTable, "upsert", 2),
        ("stream_message_labelling", label_messages, StreamOutput, "_write_batch", 3),
    ],
)
def test_batch_replay_is_idempotent_without_python_udfs(
    spark, awkward_dir, tmp_path, monkeypatch, name, start, owner, method, fatal_write
):
    sources = []
    original_write = getattr(owner, method)
    call_counter = count(1)
    for table in STREAMED_TABLES[name]:
        for batch in range(2):
            write_table_batch(awkward_dir, tmp_path, table, batch, 2)
        schema = getattr(schemas, table.upper())
        sources.append(read_stream(spark, f"{tmp_path}/{table}.parquet", schema, 1))

    def fail_after_write(*args):
        result = original_write(*args)
        if next(call_counter) == fatal_write:
            raise RuntimeError("stopped")
        return result

    monkeypatch.setattr(owner, method, fail_after_write)
    with pytest.raises(StreamingQueryException, match="stopped"):
        start(*sources, StreamOutput(f"{tmp_path}/output")).finish()
    resumed = start(*sources, StreamOutput(f"{tmp_path}/output"))
    assert_matches_sql(
        resumed.finish(), getattr(streams_sql, name.upper()), awkward_dir
    )
    assert not re.search("Python|Arrow", resumed.queries[0]._jsq.explainInternal(False))


def test_deduplication_aggregates_before_shuffle(spark, tmp_path):
    spark.range(90_000, numPartitions=3).selectExpr("id % 2 AS id").write.parquet(
        f"{tmp_path}/in"
    )
    deduplicated_df = deduplicate_by_key(
        read_stream(spark, f"{tmp_path}/in", "id bigint")
    )
    stream = StreamOutput(str(tmp_path)).append("once", deduplicated_df)
    assert_same_rows(stream.finish(), [(0,), (1,)])
    (state_operator,) = stream.queries[0].lastProgress.stateOperators
    plan = stream.queries[0]._jsq.explainInternal(False)
    assert plan.rindex("HashAggregate") > plan.rindex("Exchange")
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)


def test_processing_time_trigger_picks_up_new_files(spark, tiny_dir, tmp_path):
    write_table_batch(tiny_dir, tmp_path, "calendar", 0, 2)
    calendar_df = read_stream(spark, f"{tmp_path}/calendar.parquet", schemas.CALENDAR)
    stream = track_booked_ratios(
        calendar_df, StreamOutput(f"{tmp_path}/output", "200 milliseconds")
    )
    try:
        stream.queries[0].processAllAvailable()
        write_table_batch(tiny_dir, tmp_path, "calendar", 1, 2)
        stream.queries[0].processAllAvailable()
    finally:
        stream.stop()
    assert_matches_sql(stream.read(), streams_sql.STREAM_BOOKED_RATIO, tiny_dir)


def test_updates_with_invalid_dates_are_quarantined_once(spark, awkward_dir, tmp_path):
    streams.stream_calendar_latest(spark, awkward_dir, str(tmp_path))
    expected_sql = f"SELECT DISTINCT * FROM calendar_updates WHERE {parse_date_sql('date')} IS NULL"
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").drop("batch")
    assert_matches_sql(quarantined_df, expected_sql, awkward_dir)


def test_stream_restores_session_conf_and_leaves_no_active_queries(spark, empty_dir):
    original_conf = spark.conf.getAll
    assert streams.stream_booked_ratio(spark, empty_dir).isEmpty()
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
