"""Join messages with their labels to build the labelled table, training examples and documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, lit, when, xxhash64

from hearthline.functions.columns import columns
from hearthline.messages.labels import (
    LABEL_COUNT,
    MESSAGE_COLUMNS,
    column_names,
    parse_label_digits,
    complete_label_digits,
    infer_label_names,
    with_label_columns,
    with_targets,
)
from hearthline.ml.splits import is_held_out
from hearthline.operators.ordered import with_running_total
from hearthline.operators.rows import deduplicate_with_counts, drop_missing
from hearthline.operators.sizing import repartition_by_row_count, is_broadcastable
from hearthline.operators.skew import skew_join
from hearthline.scratch import materialize
from hearthline.sources.datasets import load_tables
from hearthline.sources.feeds import ChangeFeed

DOCUMENT_KEY = ("id", "variant")
# Estimated rows per document after exploding into unigrams and bigrams. Only used to size partitions.
TERMS_PER_DOCUMENT = 50
MESSAGE_FEED = ChangeFeed(keys=("id",), version=("sent_at", "delivery_id"))


def _join_distinct(messages: DataFrame, digits: DataFrame, how: str) -> DataFrame:
    """Deduplicate messages and join them to distinct label digits, so duplicates do not fan out."""
    # Hot key detection should not shuffle the message text or parse the labels a second time.
    fingerprints = messages.select("id", xxhash64("*")).distinct()
    digits = digits if is_broadcastable(digits) else materialize(digits)
    return skew_join(
        messages.distinct(), digits, ["id"], how, match_nulls=True, probe=fingerprints
    )


def labelled_messages(
    messages: DataFrame, categories: DataFrame, labels: int | None = LABEL_COUNT
) -> DataFrame:
    """Return the deduplicated full outer join of messages and categories, with one column per label."""
    label_names = column_names(categories, labels)
    digits = parse_label_digits(categories, len(label_names)).distinct()
    return with_label_columns(_join_distinct(messages, digits, "full"), label_names)


def join_coverage(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Report match status and row, version and join output counts per id, without a row-level join."""

    def count_by_id(df: DataFrame, prefix: str) -> DataFrame:
        per_id = deduplicate_with_counts(df).groupBy("id")
        row_count = F.sum("copies")
        version_count = count("*")
        return per_id.agg(
            row_count.alias(f"{prefix}_rows"), version_count.alias(f"{prefix}_versions")
        )

    counts = (
        count_by_id(messages, "message")
        .join(count_by_id(categories, "category"), "id", "full")
        .fillna(0)
    )
    message_rows = col("message_rows")
    category_rows = col("category_rows")
    status = (
        when(category_rows == 0, "message_only")
        .when(message_rows == 0, "categories_only")
        .otherwise("matched")
    )
    joined_rows = greatest(message_rows, lit(1)) * greatest(category_rows, lit(1))
    return counts.select(
        "id",
        status.alias("status"),
        message_rows,
        category_rows,
        "message_versions",
        "category_versions",
        joined_rows.alias("joined_rows"),
    )


def distinct_texts(messages: DataFrame) -> DataFrame:
    """Return the distinct ``id, message`` pairs, dropping rows with a missing message."""
    return drop_missing(messages.select("id", "message"), ["message"]).distinct()


def documents(messages: DataFrame) -> DataFrame:
    """Return :func:`distinct_texts` with ``variant``, a row number per id in code-point order."""
    numbered = with_running_total(
        distinct_texts(messages),
        "variant",
        lit(1),
        ["message"],
        by=["id"],
        bound=messages,
    )
    texts = numbered.select("id", col("variant").cast("int"), "message")
    return repartition_by_row_count(
        texts, DOCUMENT_KEY, bound=messages, fan_out=TERMS_PER_DOCUMENT
    )


def deliveries(feed: DataFrame) -> DataFrame:
    """Return a feed's ``delivery_id, id, message`` rows, deduplicating redeliveries."""
    return feed.select("delivery_id", "id", "message").distinct()


@dataclass(frozen=True)
class LabelledExamples:
    """Distinct messages with text and a complete set of labels, stored in the ``targets`` column."""

    rows: DataFrame
    label_names: list[str]

    @classmethod
    def from_packed(
        cls, messages: DataFrame, categories: DataFrame, labels: int = LABEL_COUNT
    ) -> LabelledExamples:
        """Join raw messages to their packed labels."""
        texts = drop_missing(messages, ["message"])
        joined = _join_distinct(
            texts, complete_label_digits(categories, labels), "inner"
        )
        return cls(with_targets(joined), infer_label_names(categories, labels))

    @classmethod
    def from_table(cls, table: DataFrame) -> LabelledExamples:
        """Build examples from :func:`labelled_messages` output, whose labels start at the fifth column."""
        base_cols = table.columns[: len(MESSAGE_COLUMNS)]
        label_cols = table.columns[len(MESSAGE_COLUMNS) :]
        if not label_cols:
            raise ValueError(f"the table has no label columns after {base_cols}")
        complete = drop_missing(table, ["message", *label_cols])
        return cls(
            complete.select(
                *columns(base_cols), array(*columns(label_cols)).alias("targets")
            ),
            label_cols,
        )

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> LabelledExamples:
        """Load examples from the ``messages`` and ``categories`` tables in ``data_dir``."""
        return cls.from_packed(**load_tables(spark, data_dir, "messages", "categories"))

    def materialized(self) -> LabelledExamples:
        """Return a materialised copy to avoid recomputing the rows on each training pass."""
        return LabelledExamples(materialize(self.rows), self.label_names)

    def only_label(self, position: int) -> LabelledExamples:
        """Return the same rows with only the label at the given 1-based position."""
        rows = self.rows.withColumn("targets", F.slice("targets", position, 1))
        return LabelledExamples(rows, [self.label_names[position - 1]])

    @property
    def training(self) -> DataFrame:
        """The training split."""
        return self.rows.where(~is_held_out(col("id")))

    @property
    def held_out(self) -> DataFrame:
        """The held-out evaluation split, covering about a quarter of the ids."""
        return self.rows.where(is_held_out(col("id")))
