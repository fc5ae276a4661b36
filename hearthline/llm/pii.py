"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds anchors: at-signs, URL schemes, digits and keywords. At each anchor
a deterministic parser finds the identifier's boundaries, and a validator accepts or rejects it.

Candidates of the same kind are leftmost, non-overlapping matches, and a candidate that fails
validation is discarded entirely. Spans of different kinds may overlap. Offsets are zero-based code
point indices with exclusive ends. Null text is treated as empty and has no spans. Both functions
return column expressions, so they need no shuffle and no special handling for duplicate rows, extra
columns or empty DataFrames.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from string import digits, hexdigits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column

from hearthline.llm import pii_parsers as parsers
from hearthline.llm.batches import chunked_udf, sanitize_text

SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


class Detector(NamedTuple):
    """The anchors, parser and validator for one kind of PII."""

    kind: str
    anchors: Sequence[str]
    parse: parsers.Parser
    is_valid: Callable[[str], bool] = bool


def case_variants(*words: str) -> list[str]:
    """Return the distinct lowercase, uppercase, title-case and capitalised forms of the words."""
    case_funcs = (str.lower, str.upper, str.title, str.capitalize)
    return sorted({case_func(word) for word in words for case_func in case_funcs})


# These detectors match on format alone and need no keyword.
FORMAT_DETECTORS = (
    Detector("email", ["@"], parsers.email),
    Detector(
        "ip", [f".{digit}" for digit in digits], parsers.parse_ipv4, parsers.is_ipv4
    ),
    Detector(
        "card", list(digits), parsers.parse_digit_sequence, parsers.is_card_number
    ),
    Detector(
        "phone",
        [f"+{digit}" for digit in digits],
        parsers.parse_international_phone,
        parsers.digit_count_validator(10, 15),
    ),
)
DETECTORS = (
    *FORMAT_DETECTORS,
    Detector(
        "ipv6",
        [f":{char}" for char in f"{hexdigits}:"],
        parsers.parse_ipv6,
        parsers.is_ipv6,
    ),
    Detector(
        "url_login",
        case_variants(
            "http://",
            "https://",
            "ftp://",
            "sftp://",
            "ssh://",
            "postgresql://",
            "mysql://",
        ),
        parsers.match_after_keyword(r"[^\s/?#@]{1,256}+(?=@[\w\[])", gap=""),
    ),
    Detector(
        "local_phone",
        case_variants("tel", "tel.", "telephone", "phone", "mobile", "fax"),
        parsers.match_after_keyword(r"\(?[0-9][ ().0-9-]{5,24}[0-9](?![0-9])"),
        parsers.digit_count_validator(7, 15),
    ),
    Detector(
        "iban",
        case_variants("iban", "account"),
        parsers.match_after_keyword(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2})?\b"
        ),
        parsers.is_iban,
    ),
    Detector(
        "account",
        case_variants("account", "acct", "acct."),
        parsers.match_after_keyword(r"[0-9](?:-?[0-9]){5,16}+\b"),
    ),
    Detector(
        "ssn",
        case_variants("ssn", "social security"),
        parsers.match_after_keyword(r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b"),
        parsers.is_social_security_number,
    ),
    Detector(
        "secret",
        case_variants(
            "token",
            "secret",
            "password",
            "passwd",
            "api_key",
            "api key",
            "apikey",
            "access_key",
        ),
        parsers.match_after_keyword(
            r"""[^\s"',;]{8,}+""", gap=r"""["']?[ \t]{0,3}[:=][ \t]{0,3}["']?"""
        ),
        parsers.looks_generated,
    ),
    Detector(
        "street_address",
        [
            " Street",
            " Avenue",
            " Road",
            " Boulevard",
            " Lane",
            " Drive",
            " Ave",
            " Blvd",
        ],
        parsers.street_address,
    ),
)


def detect_pii(text: Column | str, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return an array of ``kind, start, end`` spans, sorted by start and then by detector order."""
    scanner = _Scanner(detectors)

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array([scanner.spans(text) for text in texts.to_pylist()], SPANS_TYPE)

    return chunked_udf(find_spans, SPANS_TYPE)(sanitize_text(text))


def redact_pii(text: Column | str, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Replace each PII span with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder.
    """
    scanner = _Scanner(detectors)

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.redact(text) for text in texts.to_pylist()], pa.string()
        )

    return chunked_udf(redact, pa.string())(sanitize_text(text))


class _Scanner:
    def __init__(self, detectors: Sequence[Detector]):
        self.detectors = tuple(detectors)
        indices_by_anchor = defaultdict(list)
        for index, detector in enumerate(detectors):
            for anchor in detector.anchors:
                indices_by_anchor[anchor].append(index)
        self.anchors = ahocorasick.Automaton()
        for anchor, detector_indices in indices_by_anchor.items():
            self.anchors.add_word(anchor, (len(anchor), detector_indices))
        self.anchors.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        min_starts = [0] * len(self.detectors)
        matches = []
        for last_pos, (anchor_length, detector_indices) in self.anchors.iter(text):
            anchor_start = last_pos + 1 - anchor_length
            for index in detector_indices:
                detector = self.detectors[index]
                min_start = min_starts[index]
                if anchor_start >= min_start and (
                    bounds := detector.parse(
                        text, anchor_start, last_pos + 1, min_start
                    )
                ):
                    start, end = bounds
                    min_starts[index] = end
                    if detector.is_valid(text[start:end]):
                        matches.append((start, index, end))
        return [
            (self.detectors[index].kind, start, end)
            for start, index, end in sorted(matches)
        ]

    def redact(self, text: str) -> str:
        parts, offset = [], 0
        for kind, start, end in self.spans(text):
            if start >= offset:
                parts += [text[offset:start], f"<{kind.upper()}>"]
            offset = max(offset, end)
        return "".join(parts) + text[offset:]
