"""Regex-based detection of PII that is identifiable by its format alone."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span: its kind and its code point offsets, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def _is_email(found: str) -> bool:
    return "@" in found


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(found) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15


# Maps each PII kind to (required substring, regex, validator). The first two regexes also match their leading run of
# characters on its own, which the validator then rejects. This consumes an invalid run in one step, whereas retrying
# from each of its characters would take quadratic time.
_PII_PATTERNS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        _is_email,
    ),
    "ip": (".", re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?"), _is_ip),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": ("+", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PATTERN_KINDS = tuple(_PII_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Find emails, IP addresses, card numbers and international phone numbers, sorted by start, then in that order.

    Each kind uses its leftmost non-overlapping matches. A match that fails validation is dropped, and no
    part of it is rescanned. Spans of different kinds may overlap.
    """
    if not any(char in text for char in "@0123456789"):
        return []
    spans = [
        Span(kind, *match.span())
        for kind, (required_substring, pattern, is_valid) in _PII_PATTERNS.items()
        if required_substring in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)
