"""Run each streaming query over the available files in a data directory and return its result.

Rerunning with the same ``output`` resumes from the checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.plans.classification import save_standard_model
from hearthline.scratch import create_scratch_dir
from hearthline.sources import schemas
from hearthline.sources.datasets import load, load_stream
from hearthline.streaming import messages, rentals
from hearthline.streaming.sinks import StreamOutput


def _create_stream_output(spark: SparkSession, folder: str | None) -> StreamOutput:
    return StreamOutput(folder or create_scratch_dir(spark))


def stream_booked_ratio(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each listing's booked ratio from the calendar stream."""
    calendar_stream = load_stream(spark, data_dir, "calendar", schemas.CALENDAR)
    return rentals.track_booked_ratios(
        calendar_stream, _create_stream_output(spark, output)
    ).finish()


def stream_monthly_host_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update monthly price statistics by host type from the calendar stream."""
    calendar_stream = load_stream(spark, data_dir, "calendar", schemas.CALENDAR)
    listings_df = load(spark, data_dir, "listings")
    return rentals.track_host_prices(
        calendar_stream, listings_df, _create_stream_output(spark, output)
    ).finish()


def stream_calendar_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the latest state of each updated listing-day, handling late and duplicate updates."""
    updates_stream = load_stream(
        spark, data_dir, "calendar_updates", schemas.CALENDAR_UPDATES
    )
    return rentals.track_latest_days(
        updates_stream, _create_stream_output(spark, output)
    ).finish()


def stream_message_labelling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the message and label streams, writing each labelled message once when both arrive."""
    messages_stream = load_stream(spark, data_dir, "messages", schemas.MESSAGES)
    categories_stream = load_stream(spark, data_dir, "categories", schemas.CATEGORIES)
    return messages.label_messages(
        messages_stream, categories_stream, _create_stream_output(spark, output)
    ).finish()


def stream_message_volume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track daily volume, late arrivals and mean token count of incoming messages by genre."""
    incoming_stream = load_stream(
        spark, data_dir, "incoming_messages", schemas.INCOMING_MESSAGES
    )
    return messages.track_volume(
        incoming_stream, _create_stream_output(spark, output)
    ).finish()


def stream_message_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the classifier, then score each incoming message delivery exactly once."""
    stream_output = _create_stream_output(spark, output)
    model_path = f"{stream_output.folder}/model"
    save_standard_model(spark, data_dir, model_path)
    incoming_stream = load_stream(
        spark, data_dir, "incoming_messages", schemas.INCOMING_MESSAGES
    )
    return messages.score_messages(incoming_stream, model_path, stream_output).finish()
