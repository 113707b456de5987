"""Regex detection of fixed-format PII: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import string
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A labelled text range in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15


# Maps each kind to (prefilter characters, pattern, validator). Every match contains a prefilter character.
# If a match fails after its leading run, so does any match starting inside that run. (*SKIP) skips those
# positions, which keeps the search linear.
_PATTERNS = {
    "email": (
        "@",
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
        bool,
    ),
    "ip": (string.digits, regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]++){3}"), _is_ip),
    "card": (string.digits, regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": ("+", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and then by start."""
    return [
        Span(kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _PATTERNS.items()
        if any(char in text for char in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
