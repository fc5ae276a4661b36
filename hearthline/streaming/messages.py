"""Message tables updated incrementally from message and label streams."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from hearthline.functions.text import token_count
from hearthline.messages.labels import LABEL_COUNT, MESSAGE_COLUMNS, parse_label_digits
from hearthline.ml.classifier import classify, load_model, save_model
from hearthline.operators.skew import skew_join
from hearthline.sources import filesystem
from hearthline.streaming.operators import deduplicate_by_key
from hearthline.streaming.sinks import RunningStream, StreamOutput

WATERMARK_DELAY = "INTERVAL 1 HOUR"


def label_messages(
    messages: DataFrame,
    categories: DataFrame,
    output: StreamOutput,
    labels: int = LABEL_COUNT,
) -> RunningStream:
    """Append each message to ``labelled_messages`` exactly once, when it and its labels arrive.

    Each micro-batch's new rows are joined to the stored history of the other stream. Because this
    is a batch join, only ids that are actually hot keys are spread across tasks.
    """
    messages_df = messages.select(*MESSAGE_COLUMNS)
    labels_df = parse_label_digits(categories, labels).toDF("id", "label_values")

    def join_labels(message_side: DataFrame, label_side: DataFrame) -> DataFrame:
        return skew_join(
            message_side.where(isnull("label_values")).select(messages_df.columns),
            label_side.where(isnotnull("label_values")).select(labels_df.columns),
            ["id"],
        )

    def join_incrementally(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
        return join_labels(new_df, history_df.union(new_df)).union(
            join_labels(history_df, new_df)
        )

    combined_df = deduplicate_by_key(
        messages_df.unionByName(labels_df, allowMissingColumns=True)
    )
    return output.append_with_history(
        "labelled_messages", combined_df, join_incrementally
    )


def score_messages(
    incoming: DataFrame, model_path: str, output: StreamOutput
) -> RunningStream:
    """Append each delivery to ``scored_deliveries`` exactly once, with a saved model's predictions.

    The stream pins a copy of the model on first start, so retraining does not affect it.
    """
    table_name = "scored_deliveries"
    model = _load_pinned_model(incoming.sparkSession, model_path, output, table_name)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        predicted = when(col("message").isNotNull(), col("predicted"))
        return classify(model, batch_df).select(
            "delivery_id", "id", predicted.alias("predicted")
        )

    deduplicated_df = deduplicate_by_key(
        incoming.select("delivery_id", "id", "message"), "delivery_id"
    )
    return output.append(table_name, deduplicated_df, score_batch)


def _load_pinned_model(
    spark: SparkSession, model_path: str, output: StreamOutput, table_name: str
) -> PipelineModel:
    pinned_path = f"{output.folder}/pinned_model"
    if not filesystem.glob(spark, output.progress_folder(table_name)):
        save_model(load_model(model_path), pinned_path)
    return load_model(pinned_path)


def track_volume(incoming: DataFrame, output: StreamOutput) -> RunningStream:
    """Maintain ``daily_volume``: total and late deliveries and mean tokens per day and genre."""
    sent_at = col("sent_at")
    received_at = col("received_at")
    # Count tokens before deduplicating so the message text is never shuffled.
    metrics_df = incoming.select(
        "delivery_id",
        coalesce(sent_at, received_at).cast("date").alias("sent_day"),
        coalesce("genre", lit("unknown")).alias("genre"),
        (received_at > sent_at + expr(WATERMARK_DELAY)).alias("is_late"),
        token_count(col("message")).alias("mean_tokens"),
    )
    counts_df = deduplicate_by_key(metrics_df, "delivery_id").withColumns(
        {
            "deliveries": lit(1),
            "late_deliveries": col("is_late").eqNullSafe(True).cast("int"),
            "texts": isnotnull("mean_tokens").cast("int"),
        }
    )
    # Rounding recovers the integer token count, so the mean does not depend on batch boundaries.
    total_tokens = F.sum(F.round(col("mean_tokens") * col("texts")))
    aggregates = [
        F.sum(name).alias(name) for name in ("deliveries", "late_deliveries", "texts")
    ]
    aggregates.append(try_divide(total_tokens, F.sum("texts")).alias("mean_tokens"))
    return output.merge(
        "daily_volume", counts_df, ["sent_day", "genre"], aggregates
    ).without("texts")
