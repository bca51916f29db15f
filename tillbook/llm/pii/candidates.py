"""Rule-based PII matching, and generation of possibly overlapping candidate spans to classify.

No pattern matches across lines, and each runs in time linear in the length of the line.
"""

import re
import string
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

RULE_BASED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_BASED_KINDS, "national_id", "iban", "birth_date", "secret")


class Span(NamedTuple):
    """A PII kind and its half-open code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_HERE = re.compile(_EMAIL)
_EMAIL_LATER = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?@ ?| ?[\[(](?i:at)[\])] ?| (?i:at) )"
_DOT = r"(?:\.| ?[\[(](?i:dot)[\])] ?| (?i:dot) )"
_SECRET_NAME = r"(?i:password|passwd|passwort|pwd|secret|token|key)"

# Prefilter: a line without a match has no spans. Only obfuscated emails can lack all of [0-9@=:].
# The pattern must work in both the Python and Arrow regex engines.
TRIGGER = rf"[0-9@=:]|{_AT}[\w-]+{_DOT}[\w-]"

# Each pattern is tried at every word start, so its candidates may overlap.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(rf"(?<![A-Za-z0-9])(?=({pattern})(?![A-Za-z0-9]))", re.ASCII))
    for kind, pattern in [
        (
            "email",
            rf"[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,5}}",
        ),
        ("ip", r"\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}"),
        ("ip", r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
        ("card", r"\d{13,19}"),
        ("card", r"\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{4,5}"),
        (
            "phone",
            r"(?:\+?\d{1,3}[ .-])?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{4}",
        ),
        ("phone", r"\+?\d{1,5}(?:[ ./-]\d{2,8}){1,5}|\+?\d{7,15}"),
        (
            "national_id",
            r"\d{3}[ -]?\d{2}[ -]?\d{4}|\d[ -]\d{4}[ -]\d{5}[ -]\d{2}[ -]\d",
        ),
        ("iban", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"),
        ("birth_date", r"\d{4}-\d{2}-\d{2}|\d{1,2}[./-]\d{1,2}[./-]\d{4}"),
    ]
]

_KEY_RUN = re.compile(r"(?<![\w-])[\w-]{20,}+", re.ASCII)
_KEY_START = re.compile(r"(?<![A-Za-z0-9])(?=[\w-]{20})", re.ASCII)
_ASSIGNMENT = re.compile(
    rf"(?<![A-Za-z0-9]){_SECRET_NAME}[\"']? ?[=:] ?[\"']?", re.ASCII
)
_VALUE_RUN = re.compile(r"[^\s\"',;]*+", re.ASCII)

# The full secret is always a candidate, whatever its length. At most this many of its suffixes are
# candidates too; scoring all of them would take quadratic time.
_INNER_STARTS = 200

_TRIGGER = re.compile(TRIGGER, re.ASCII)
_NOT_DIGIT = re.compile("[^0-9]+")


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in ``value``."""
    return _NOT_DIGIT.sub("", value)


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number has a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each line that could contain PII."""
    end = 0
    while match := _TRIGGER.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, end


def find_rule_based_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield well-formed emails, IPv4 addresses, card numbers and international phone numbers.

    Each kind is matched leftmost and without overlaps. A match that fails validation is dropped,
    and no part of it is retried.
    """
    pos = start
    while match := _EMAIL_HERE.match(text, pos, end) or _EMAIL_LATER.search(
        text, pos, end
    ):
        yield Span("email", *match.span())
        pos = match.end()
    for match in _IP.finditer(text, start, end):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text, start, end):
        if 16 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text, start, end):
        if 8 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield the spans in a line that loosely match a PII format."""
    for kind, pattern in _CANDIDATE_PATTERNS:
        for match in pattern.finditer(text, start, end):
            yield Span(kind, *match.span(1))
    for finder in (_find_bare_keys, _find_assigned_values):
        for _, (full_span, *suffixes) in groupby(
            finder(text, start, end), lambda span: span.end
        ):
            yield from (full_span, *suffixes[-_INNER_STARTS:])


def _find_bare_keys(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield token suffixes that begin at a word start and have 20+ characters including a digit."""
    for token in _KEY_RUN.finditer(text, start, end):
        digits_end = token.start() + len(token[0].rstrip(string.ascii_letters + "_-"))
        for match in _KEY_START.finditer(text, *token.span()):
            if match.start() < digits_end:
                yield Span("secret", match.start(), token.end())


def _find_assigned_values(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield values of 6+ characters after a prefix like ``token =``, excluding trailing dots."""
    token_end = value_end = start
    for prefix in _ASSIGNMENT.finditer(text, start, end):
        if prefix.end() >= token_end:
            token = _VALUE_RUN.match(text, prefix.end(), end)
            token_end = token.end()
            value_end = token.start() + len(token[0].rstrip("."))
        if value_end - prefix.end() >= 6:
            yield Span("secret", prefix.end(), value_end)
