"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

import re
from collections.abc import Callable

Span = tuple[str, int, int]

# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = r"[0-9@]"


def _digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_email(match: str) -> bool:
    return "@" in match


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_card(match: str) -> bool:
    digits = _digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_digits(match)) <= 15


# The email and IP patterns also match incomplete candidates, so the search consumes them once
# instead of retrying from each character. The validator then rejects them.
DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _is_email,
    ),
    "ip": (re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def find_identifiers(text: str) -> list[Span]:
    """Return (kind, start, end) spans in code points, ordered by kind and then by start.

    Only spans of different kinds can overlap.
    """
    has_digit = any(digit in text for digit in "0123456789")
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in DETECTORS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
