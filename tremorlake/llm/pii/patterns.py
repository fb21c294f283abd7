"""PII kinds, regular expressions for their common formats, and validators."""

import ipaddress
import re
import string
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "secret")
# API key formats of some public services, as (prefix, suffix alphabet, suffix length).
API_KEY_FORMATS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("ghp_", string.ascii_letters + string.digits, 36),
    ("sk-", string.ascii_letters + string.digits, 32),
)


class Span(NamedTuple):
    """A labelled text range, in code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in "0123456789"]


def luhn_sum(digits: list[int]) -> int:
    return sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )


def _is_ipv4(value: str) -> bool:
    octets = value.split(".")
    return len(octets) == 4 and all(float(octet) <= 255 for octet in octets)


def _is_ip_address(value: str) -> bool:
    try:
        return bool(ipaddress.ip_address(value))
    except ValueError:
        return False


def _is_card(value: str) -> bool:
    return (
        13 <= len(digits := extract_digits(value)) <= 19 and luhn_sum(digits) % 10 == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def _is_secret(value: str) -> bool:
    """Check for 8+ characters mixing letters and digits, or for a known API key format."""
    return bool(re.fullmatch(r"(?=.*[0-9])(?=.*[A-Za-z])[!-~]{8,}", value)) or any(
        value.startswith(prefix) and len(value) == len(prefix) + length
        for prefix, _, length in API_KEY_FORMATS
    )


# Maps each kind to (required character, regex, validator). The email and IP regexes have optional
# suffixes that the validator enforces instead. A long run of letters or digits that is not a valid
# value is therefore consumed once rather than rescanned from every position.
_PATTERNS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda value: "@" in value,
    ),
    "ip": (".", re.compile(r"[0-9][0-9]*+(?:(?:\.[0-9]++){3})?"), _is_ipv4),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": ("+", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PATTERN_KINDS = tuple(_PATTERNS)

# A character-level model cannot verify checksums, so its predictions are validated here. A colon
# indicates a time of day, and a single trailing digit indicates an ISBN.
_PLAUSIBILITY_CHECKS = {
    "email": re.compile(r"(?i)\w\W*(@|\bat\b)\W*\w").search,
    "ip": _is_ip_address,
    "card": lambda value: _is_card(value) and ":" not in value,
    "phone": lambda value: _is_phone(value) and not re.search(r":|\D\d$", value),
    "secret": _is_secret,
}


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping regex matches that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, (required_char, pattern, validator) in _PATTERNS.items()
        if required_char in text
        for match in pattern.finditer(text)
        if validator(match[0])
    ]


def is_plausible(kind: str, value: str) -> bool:
    return bool(_PLAUSIBILITY_CHECKS[kind](value))
