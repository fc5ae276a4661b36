"""Parsers that expand an anchor into a candidate PII span, and validators for the candidates.

A parser takes the text, the anchor's start and end offsets, and ``floor``, the earliest allowed
start offset (the end of the previous candidate of the same kind). It returns the candidate's start
and end, or None. Patterns are always matched at a fixed position rather than searched for, so
runtime is linear in the length of the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from ipaddress import IPv6Address
from string import ascii_letters, digits, hexdigits

Bounds = tuple[int, int] | None
Parser = Callable[[str, int, int, int], Bounds]

EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
# Separator between a keyword and its value, as in `IBAN: `, `account no. ` or `"token" = "`.
KEYWORD_GAP_PATTERN = (
    r"""(?i:[ _](?:number|no\.?|id))?["']?[ \t]{0,3}(?:is |[:=#][ \t]{0,3})?["']?"""
)
STREET_PREFIX_PATTERN = re.compile(
    r"(?<![\w.-])[0-9]{1,5}[A-Za-z]?(?: [A-Z0-9][\w'.-]{0,24}){1,3}\Z"
)
MAX_STREET_PREFIX_CHARS = 90


def match_around_anchor(
    left_chars: str, right_pattern: str, least_left: int = 1
) -> Parser:
    """Build a parser that extends a match on both sides of the anchor.

    The parser requires a run of at least ``least_left`` characters from ``left_chars`` before the
    anchor, and matches ``right_pattern`` from the start of the anchor.
    """
    allowed_chars = frozenset(left_chars)
    right_regex = re.compile(right_pattern)

    def parse(text: str, start: int, end: int, floor: int) -> Bounds:
        span_start = start
        while span_start > floor and text[span_start - 1] in allowed_chars:
            span_start -= 1
        match = start - span_start >= least_left and right_regex.match(text, start)
        return (span_start, match.end()) if match else None

    return parse


def match_from_anchor(pattern: str) -> Parser:
    """Build a parser that matches ``pattern`` from the start of the anchor."""
    return match_around_anchor("", pattern, least_left=0)


def match_after_keyword(value_pattern: str, gap: str = KEYWORD_GAP_PATTERN) -> Parser:
    """Build a parser that matches the value after a keyword or URL scheme.

    The keyword is ignored if it is the suffix of a longer word.
    """
    value_regex = re.compile(f"{gap}({value_pattern})")

    def parse(text: str, start: int, end: int, floor: int) -> Bounds:
        match = not text[start - 1 : start].isalnum() and value_regex.match(text, end)
        return match.span(1) if match else None

    return parse


def street_address(text: str, start: int, end: int, floor: int) -> Bounds:
    """Parse an address by scanning backwards from a suffix such as "Street" to the house number."""
    if text[end : end + 1].isalnum():
        return None
    for span_start in range(
        start - 1, max(floor, start - MAX_STREET_PREFIX_CHARS) - 1, -1
    ):
        if text[span_start] in digits and STREET_PREFIX_PATTERN.match(
            text, span_start, start
        ):
            return span_start, end
    return None


email = match_around_anchor(
    EMAIL_LOCAL_PART_CHARS, r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
parse_ipv4 = match_around_anchor(digits, r"(?:\.[0-9]++){3}")
parse_ipv6 = match_around_anchor(hexdigits, r"(?::[0-9A-Fa-f]*+)++", least_left=0)
parse_digit_sequence = match_from_anchor(r"[0-9](?:[ -]?[0-9])++")
parse_international_phone = match_from_anchor(r"\+[0-9][ ().0-9-]+[0-9]")


def extract_digits(value: str) -> str:
    """Remove all characters except ASCII digits."""
    return re.sub("[^0-9]", "", value)


def is_ipv4(value: str) -> bool:
    """Check that every octet is at most 255, ignoring leading zeros."""
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(value: str) -> bool:
    """Check that the value is a valid IPv6 address with at least three groups.

    The minimum avoids false positives such as ``a::b`` in source code.
    """
    if sum(map(bool, value.split(":"))) < 3:
        return False
    try:
        IPv6Address(value)
    except ValueError:
        return False
    return True


def is_card_number(value: str) -> bool:
    """Check that the value has 14 to 19 digits and passes the Luhn checksum."""
    number = extract_digits(value)
    if not 14 <= len(number) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def digit_count_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    """Build a validator that checks the digit count is within the given inclusive range."""
    return lambda value: min_digits <= len(extract_digits(value)) <= max_digits


def is_iban(value: str) -> bool:
    """Check the IBAN length and the ISO 13616 checksum (remainder 1 modulo 97)."""
    iban = value.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(number) % 97 == 1


def is_social_security_number(value: str) -> bool:
    """Check that the area, group and serial numbers are in the valid ranges for a US SSN."""
    number = extract_digits(value)
    area = int(number[:3])
    group = int(number[3:5])
    serial = int(number[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def looks_generated(value: str) -> bool:
    """Check for a mix of letters and digits, which is rare in placeholders and variable names."""
    return any(map(str.isdigit, value)) and any(map(str.isalpha, value))
