"""Split text into tokens, words and n-grams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    trim,
    zip_with,
)

# A run of letters and numbers, or any other single non-whitespace code point.
TOKEN_PATTERN = r"[\p{L}\p{N}]+|\P{IsWhite_Space}"
# A run of two or more letters, numbers or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Characters allowed in keywords: ASCII letters and digits.
ALPHANUMERIC_CHARS = "a-zA-Z0-9"


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def tokens(text: Column) -> Column:
    """Tokenize text into words and punctuation marks, preserving order and case."""
    return _extract_matches(text, TOKEN_PATTERN)


def token_count(text: Column) -> Column:
    """Count the tokens in a text, returning null for null input."""
    return regexp_count(text, lit(TOKEN_PATTERN))


def words(text: Column) -> Column:
    """Extract lowercased words of at least two characters, preserving order."""
    return _extract_matches(lower(text), WORD_PATTERN)


def ngrams(unigrams: Column, max_n: int) -> Column:
    """Return the unigrams followed by all space-joined n-grams of size 2 to ``max_n``."""
    if max_n < 1:
        raise ValueError("an n-gram has at least one word")
    if max_n == 1:
        return unigrams

    def build_ngrams(terms: Column) -> Column:
        ngrams_by_size = [terms]
        for n in range(2, max_n + 1):
            count = greatest(array_size(terms) - n + 1, lit(0))
            prefixes = F.slice(ngrams_by_size[-1], 1, count)
            suffixes = F.slice(terms, n, count)
            ngrams_by_size.append(
                zip_with(prefixes, suffixes, lambda a, b: concat(a, lit(" "), b))
            )
        return concat(*ngrams_by_size)

    # Wrapping the input in a one-element array evaluates it once instead of once per n-gram size.
    return transform(array(unigrams), build_ngrams)[0]


def ngram_size(term: Column) -> Column:
    """Count the words in an n-gram."""
    return length(term) - length(replace(term, lit(" "))) + 1


def replace_non_alphanumeric(text: Column) -> Column:
    """Replace every character other than an ASCII letter or digit with a space."""
    return regexp_replace(text, f"[^{ALPHANUMERIC_CHARS}]", " ")


def alphanumeric_tokens(text: Column) -> Column:
    """Extract in one step the tokens that :func:`replace_non_alphanumeric` would leave."""
    return _extract_matches(text, f"[{ALPHANUMERIC_CHARS}]+")


def lower_trim(token: Column) -> Column:
    """Lowercase the token and trim leading and trailing spaces."""
    return trim(lower(token))
