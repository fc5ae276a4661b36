"""The first transducer of a SentencePiece cascade: character rules, then whitespace handling.

It is deterministic, so composing with it just rewrites the input.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from hearthline.llm.piece_model import SPACE_SYMBOL
from hearthline.llm.words import split_before_spaces


class NormalisationRules:
    """Rewrite rules such as NFKC, applied from left to right by longest match.

    Each state is a prefix of a rule's source string. Only complete matches have an output.
    """

    def __init__(self, rules: Mapping[str, str]):
        prefixes = (source[:end] for source in rules for end in range(1, len(source)))
        self.outputs: dict[str, str | None] = dict.fromkeys(prefixes) | dict(rules)

    def apply(self, texts: pa.Array) -> pa.Array:
        """Apply the rules. No rule spans two words, so each distinct word is rewritten once."""
        words = split_before_spaces(texts)
        normalised_words = pa.array(
            map(self._rewritten, words.spellings.to_pylist()), pa.string()
        )
        offsets = pa.array(words.offsets, pa.int32())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, normalised_words.take(words.codes)), ""
        )

    def _rewritten(self, word: str) -> str:
        parts, start = [], 0
        while start < len(word):
            output, match_end = word[start], start + 1
            for end in range(start + 1, len(word) + 1):
                if (state := word[start:end]) not in self.outputs:
                    break
                if self.outputs[state] is not None:
                    output, match_end = self.outputs[state], end
            parts.append(output)
            start = match_end
        return "".join(parts)


class Normaliser(NamedTuple):
    """The text normalisation that a SentencePiece model applies before tokenization."""

    rules: NormalisationRules | None
    adds_prefix: bool
    squeezes_spaces: bool

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise texts to match the vocabulary, with plain spaces for ``SPACE_SYMBOL``."""
        normalised = self.rules.apply(texts) if self.rules else texts
        if self.squeezes_spaces:
            normalised = pc.replace_substring_regex(normalised, "  +", " ")
            normalised = pc.utf8_rtrim(
                pc.utf8_ltrim(normalised, " "), f" {SPACE_SYMBOL}"
            )
        if self.adds_prefix:
            # A text that the rules delete entirely keeps its prefix, unless spaces are trimmed.
            is_empty = pc.equal(normalised if self.squeezes_spaces else texts, "")
            normalised = pc.if_else(
                is_empty, normalised, pc.binary_join_element_wise("", normalised, " ")
            )
        return pc.replace_substring(normalised, SPACE_SYMBOL, " ")

    def invert(self, piece_bytes: bytes) -> str:
        """Decode concatenated pieces to text. Normalisation rules are not reversed."""
        return piece_bytes.removeprefix(b" " * self.adds_prefix).decode(
            errors="replace"
        )
