"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A text span in code point offsets (end exclusive) and the replacement used to redact it."""

    kind: str
    start: int
    end: int
    replacement: str


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return re.sub("[^0-9]", "", text)


def _is_email(match: re.Match) -> bool:
    return match["rest"] is not None


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return match["rest"] is not None and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = extract_digits(match[0])
    luhn_terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        16 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
    )


def _is_phone(match: re.Match) -> bool:
    return 8 <= len(extract_digits(match[0])) <= 15


# Maps each kind to its trigger characters (the text must contain at least one), regex and match validator.
# ``rest`` is optional so a run without it is consumed in one match instead of being rescanned from every character.
_DETECTORS: dict[str, tuple[str, re.Pattern, Callable[[re.Match], bool]]] = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(?P<rest>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _is_email,
    ),
    "ip": (
        "0123456789",
        re.compile(r"[0-9]+(?P<rest>\.[0-9]+\.[0-9]+\.[0-9]+)?"),
        _is_ip,
    ),
    "card": ("0123456789", re.compile(r"[0-9](?:[\x20-]?[0-9])+"), _is_card),
    "phone": ("+", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone),
}
KINDS = tuple(_DETECTORS)


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each kind that pass validation, ordered by kind and start."""
    return [
        Span(kind, *match.span(), f"[{kind.upper()}]")
        for kind, (trigger_chars, pattern, is_valid) in _DETECTORS.items()
        if any(char in text for char in trigger_chars)
        for match in pattern.finditer(text)
        if is_valid(match)
    ]
