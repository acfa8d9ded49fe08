"""Regex-based PII detection: email addresses, IP addresses, card numbers and phone numbers.

Matches are leftmost and non-overlapping within each kind. A match that fails validation is dropped
without retrying its substrings. The lookbehinds do not affect the results; they only prevent a long
run of letters or digits from being rescanned at every position.
"""

import re

import regex

Span = tuple[str, int, int]

_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

PATTERN_KINDS = ("email", "ip", "card", "phone")


def find_pattern_spans(text: str) -> list[Span]:
    """Return ``(kind, start, end)`` for each match, ordered by ``PATTERN_KINDS``, then by start."""
    spans = (
        [("email", *match.span()) for match in _EMAIL.finditer(text)]
        if "@" in text
        else []
    )
    if _DIGIT.search(text):
        checks = [
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ]
        for kind, pattern, is_valid in checks:
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(found))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= len(_DIGIT.findall(found)) <= 15
