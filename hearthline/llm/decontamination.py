"""Detect benchmark contamination in documents using word-level Wu-Manber search.

A window is an n-gram of ``window_words`` words from a benchmark item, or the whole item if it is
shorter. A document word is a hit if it falls within a match of any window. Words are sequences of
ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lower-cased.

The corpus is never shuffled. The benchmark is split into blocks of bounded size, and tasks write an
index for each block to the shared scratch directory. The corpus is scanned once per block and the
hits are merged, so the result does not depend on the block size.

Null texts have no words, and a document without words is clean. An item without words has no
windows. Items that share an id count as one item. An item with a null id produces hits but is left
out of ``item_ids``. Duplicate documents each get a result. If the benchmark is empty, all documents
are clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_sort,
    array_union,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.pandas.types import from_arrow_type

from hearthline.functions.columns import quoted_col, deduplicate_names
from hearthline.llm.batches import (
    chunked_udf,
    distinct_pairs,
    expand_ranges,
    group_values_by_row,
    sanitize_text,
)
from hearthline.llm.words import TokenizedTexts
from hearthline.llm.wu_manber import WuManber
from hearthline.operators.ordered import with_running_total
from hearthline.scratch import materialize, create_scoped_dir, scratch_scope

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
# In each running task, the search tables use about 20 times the block size in memory.
BLOCK_BYTES = 8 * 1024**2
PIECE_BYTES = 16 * 1024
PIECES = "block long, piece long, content binary"

SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
OVERLAP = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(SPAN)),
        ("item_ids", pa.list_(pa.string())),
    ]
)
# Translation table that lower-cases A to Z and maps non-alphanumeric ASCII characters to spaces.
FOLDED_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def add_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    output_col: str = "overlap",
    window_words: int = WINDOW_WORDS,
    contaminated_percent: float = CONTAMINATED_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace a struct column describing each document's overlap with the benchmark.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The struct has these fields:

    - ``n_words``: the number of words in the document.
    - ``spans``: the ranges of hit words, as word offsets with an exclusive end.
    - ``item_ids``: the ids of the matched items, sorted as strings.
    - ``n_hit``: the number of hit words.
    - ``contaminated``: true if there are hits and they make up at least ``contaminated_percent``
      of the words.
    """
    overlap = quoted_col(output_col)
    spans = array().cast(from_arrow_type(pa.list_(SPAN)))
    item_ids = array().cast("array<string>")
    for pass_number, index in enumerate(
        _build_indexes(benchmark, window_words, block_bytes)
    ):
        if pass_number:
            # Materialize between passes, or one task would run them all and hold every index.
            docs = materialize(docs)
            spans = overlap["spans"]
            item_ids = overlap["item_ids"]
        overlap_udf = chunked_udf(index.overlap, OVERLAP)
        matches = overlap_udf(sanitize_text(text_col), spans)
        merged_ids = array_sort(
            array_union(item_ids, array_compact(matches["item_ids"]))
        )
        docs = docs.withColumn(output_col, matches.withField("item_ids", merged_ids))

    n_hit = aggregate(
        overlap["spans"],
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= contaminated_percent * overlap["n_words"]
    )
    return docs.withColumn(
        output_col,
        overlap.withField("n_hit", n_hit).withField("contaminated", is_contaminated),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Drop rows that :func:`add_benchmark_overlap` flags as contaminated. Others are unchanged."""
    (overlap_col,) = deduplicate_names(["overlap"], docs.columns)
    flagged_df = add_benchmark_overlap(
        docs, benchmark, text_col, overlap_col, **options
    )
    return flagged_df.where(~col(overlap_col)["contaminated"]).drop(overlap_col)


def _build_indexes(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> Iterator[_StoredIndex | _BenchmarkIndex]:
    """Yield one index per benchmark block, or a single empty index if there are no blocks.

    Block indexes are serialized into the query plan only if Arrow can't open the scratch directory.
    """

    def build_block_index(items: pa.Table) -> pa.Table:
        ids, texts = (
            items[name].combine_chunks().cast(pa.string()) for name in ("id", "text")
        )
        serialized = cloudpickle.dumps(_BenchmarkIndex(ids, texts, window_words))
        offsets = range(0, len(serialized), PIECE_BYTES)
        content = [serialized[offset : offset + PIECE_BYTES] for offset in offsets]
        block = pa.repeat(items["block"][0], len(offsets))
        return pa.table({"block": block, "piece": list(offsets), "content": content})

    spark = benchmark.sparkSession
    index_dir = f"{create_scoped_dir(spark)}/indexes"
    with scratch_scope(spark):
        pieces_df = (
            _assign_blocks(benchmark, block_bytes)
            .groupBy("block")
            .applyInArrow(build_block_index, PIECES)
        )
        pieces_df.write.partitionBy("block").parquet(index_dir)
    stored_df = spark.read.schema(PIECES).parquet(index_dir)
    block_ids = sorted(
        row.block for row in stored_df.select("block").distinct().collect()
    )
    if not block_ids:
        yield _BenchmarkIndex(
            pa.array([], pa.string()), pa.array([], pa.string()), window_words
        )
    for block_id in block_ids:
        if _arrow_opens(index_dir):
            yield _StoredIndex(f"{index_dir}/block={block_id}")
        else:
            yield _deserialize_index(
                stored_df.where(col("block") == block_id).toArrow()
            )


def _assign_blocks(benchmark: DataFrame, block_bytes: int) -> DataFrame:
    """Assign items to blocks and return ``id, text, block``.

    Only a block's last item can push it over ``block_bytes``.
    """
    item_id = col("item_id").cast("string")
    text = sanitize_text("text")
    items_df = benchmark.select(item_id.alias("id"), text.alias("text")).where(
        col("text") != ""
    )
    numbered_df = materialize(items_df.withColumn("row", monotonically_increasing_id()))
    text_bytes = octet_length("text")
    block_id = floor((col("end") - text_bytes) / block_bytes)
    return with_running_total(numbered_df, "end", text_bytes, ["row"]).select(
        "id", "text", block_id.alias("block")
    )


def _arrow_opens(uri: str) -> bool:
    try:
        fs, path = FileSystem.from_uri(uri)
        return fs.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _deserialize_index(pieces: pa.Table) -> _BenchmarkIndex:
    return cloudpickle.loads(b"".join(pieces.sort_by("piece")["content"].to_pylist()))


class _StoredIndex:
    """An index in the shared scratch directory, loaded lazily by each task."""

    def __init__(self, folder: str):
        self.folder = folder

    @cached_property
    def index(self) -> _BenchmarkIndex:
        fs, path = FileSystem.from_uri(self.folder)
        return _deserialize_index(pq.read_table(path, filesystem=fs, use_threads=False))

    def overlap(self, texts: pa.Array, previous_spans: pa.ListArray) -> pa.StructArray:
        return self.index.overlap(texts, previous_spans)


def _split_words(texts: pa.Array) -> TokenizedTexts:
    normalized = [
        text.translate(FOLDED_BYTES) for text in texts.cast(pa.binary()).to_pylist()
    ]
    strings = pa.array(normalized, pa.binary()).view(pa.string())
    return TokenizedTexts.from_lists(pc.ascii_split_whitespace(strings))


class _WindowIndex:
    """An inverted index from the distinct windows of one length to the items that contain them."""

    def __init__(self, words: TokenizedTexts, items: np.ndarray, length: int):
        range_ids, starts = expand_ranges(
            words.offsets[items], words.offsets[items + 1] - length + 1
        )
        windows = np.lib.stride_tricks.sliding_window_view(words.codes, length)[starts]
        patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
        self.matcher = WuManber(patterns)
        pattern_ids, self.items = distinct_pairs(pattern_ids.ravel(), items[range_ids])
        self.item_offsets = np.searchsorted(pattern_ids, np.arange(len(patterns) + 1))

    def find(
        self, token_ids: np.ndarray, row_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return match start positions and the matching (row, item) pairs.

        Matches that cross a text boundary are ignored.
        """
        starts, pattern_ids = self.matcher.search(token_ids)
        within_row = row_ids[starts] == row_ids[starts + self.matcher.length - 1]
        matched_rows, pattern_ids = distinct_pairs(
            row_ids[starts[within_row]], pattern_ids[within_row]
        )
        range_ids, postings = expand_ranges(
            self.item_offsets[pattern_ids], self.item_offsets[pattern_ids + 1]
        )
        return starts[within_row], matched_rows[range_ids], self.items[postings]


class _BenchmarkIndex:
    """The search index for one block of benchmark items.

    Short items get separate tables, so they don't reduce the Wu-Manber shifts for all patterns.
    """

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int):
        self.item_ids = item_ids
        words = _split_words(texts)
        self.vocabulary = words.spellings
        lengths = np.minimum(np.diff(words.offsets), window_words)
        self.window_sets = [
            _WindowIndex(words, np.flatnonzero(lengths == length), int(length))
            for length in np.unique(lengths[lengths > 0])
        ]

    def overlap(self, texts: pa.Array, previous_spans: pa.ListArray) -> pa.StructArray:
        """Return each text's word count, hit spans and the ids of matched items in this block.

        The returned spans are merged with ``previous_spans``.
        """
        words = _split_words(texts)
        row_ids = words.rows()
        vocab_ids = pc.index_in(words.spellings, self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        token_ids = vocab_ids.to_numpy()[words.codes]

        row_offsets = np.repeat(
            words.offsets[:-1], previous_spans.value_lengths().to_numpy()
        )
        starts, ends = (
            [row_offsets + bounds.to_numpy()]
            for bounds in previous_spans.flatten().flatten()
        )
        hit_rows, hit_items = [row_ids[:0]], [row_ids[:0]]
        for window_index in self.window_sets:
            match_starts, matched_rows, matched_items = window_index.find(
                token_ids, row_ids
            )
            starts.append(match_starts)
            ends.append(match_starts + window_index.matcher.length)
            hit_rows.append(matched_rows)
            hit_items.append(matched_items)

        matched_rows, matched_items = distinct_pairs(
            np.concatenate(hit_rows), np.concatenate(hit_items)
        )
        fields = [
            pa.array(np.diff(words.offsets)),
            _merge_spans(
                np.concatenate(starts), np.concatenate(ends), row_ids, words.offsets
            ),
            group_values_by_row(
                matched_rows, self.item_ids.take(matched_items), len(texts)
            ),
        ]
        return pa.StructArray.from_arrays(fields, fields=list(OVERLAP))


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, row_ids: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent word ranges in a chunk into one list of spans per text."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (
        row_ids[starts[1:]] != row_ids[starts[:-1]]
    )
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    row_offsets = offsets[row_ids[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - row_offsets, ends - row_offsets], fields=list(SPAN)
    )
    return group_values_by_row(row_ids[starts], spans, len(offsets) - 1)
