"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row digest content rank salt variant overlap fingerprint word n label features host "
    "paragraph payload score kept _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "two words",
    "12345 !!! ???",
    "İstanbul STRASSE straße ǅ     \x00 \x1c \x85 é",
    "日本語のテキスト 😀 🧬 Привет мир",
    "word " * 60_000,
    "ab" * 3_000,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo"
) -> str:
    """Generate seeded random text in which each word has one to four syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, plus a map column with a dotted name."""
    conflicting_df = df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )
    return conflicting_df.withColumn("a.b", create_map(lit("k"), lit(1)))


def values(df: DataFrame, column) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def row_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, df.collect()))
