"""Tokenize chunks of text into dictionary-encoded words, so each distinct word is processed once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthline.llm.batches import lengths_to_offsets


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` consists of ``spellings[codes[offsets[i]:offsets[i + 1]]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    spellings: pa.Array

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> TokenizedTexts:
        """Build from one list of tokens per text, dropping empty strings."""
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(pa.array(is_word)).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        return cls(offsets, encoded.indices.to_numpy(), encoded.dictionary)

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def substitute(
        self, offsets: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each token to its dictionary entry's values, returning per-text offsets and values."""
        expanded = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values).take(
            self.codes
        )
        return expanded.offsets.to_numpy()[self.offsets], expanded.values.to_numpy()


def split_letter_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of letters and combining marks in any script."""
    # Split on whitespace first: it is much cheaper than the regex, which then runs once per distinct token.
    tokens = TokenizedTexts.from_lists(pc.ascii_split_whitespace(texts))
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(tokens.spellings), r"[^\pL\pM]+", " "
    )
    subtokens = TokenizedTexts.from_lists(pc.ascii_split_whitespace(normalised))
    return TokenizedTexts(
        *tokens.substitute(subtokens.offsets, subtokens.codes), subtokens.spellings
    )


def split_before_spaces(texts: pa.Array) -> TokenizedTexts:
    """Split texts before each run of spaces, so that each word keeps its leading spaces."""
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
        0
    ].as_buffer()
    is_space = np.frombuffer(joined, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(is_space) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), joined
    )
    offsets = np.searchsorted(boundaries, text_offsets)
    encoded = words.dictionary_encode()
    return TokenizedTexts(offsets, encoded.indices.to_numpy(), encoded.dictionary)
