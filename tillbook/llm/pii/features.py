"""Feature extraction from the format and surrounding context of a candidate span."""

import ipaddress
import math
import re
from collections import Counter

from tillbook.llm.pii.candidates import KINDS, Span, extract_digits, passes_luhn

# Cue words that precede each PII kind, in English, German, French and Spanish.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "address", "host", "server", "client", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": (
        "ssn",
        "social security",
        "national id",
        "citizen id",
        "ausweis",
        "dni",
    ),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "birth_date": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "secret": (
        "password",
        "passwd",
        "passwort",
        "pwd",
        "secret",
        "token",
        "api key",
        "api_key",
    ),
}

# Cue words that precede non-PII numbers and codes.
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "ticket",
        "serial",
        "item",
        "isbn",
        "sku",
        "ref",
        "bestellung",
    ),
    *("version", "release", "build", "commit", "checksum", "sha", "md5", "uuid"),
    *(
        "total",
        "price",
        "sum",
        "page",
        "pages",
        "updated",
        "published",
        "facture",
        "pedido",
    ),
)

# Prefixes of well-known access key formats.
SECRET_PREFIXES = ("AKIA", "ASIA", "ghp_", "sk_live_", "xoxb-", "AIza")

CONTEXT_CHARS = 40


def _compile_cue_pattern(words: tuple[str, ...]) -> re.Pattern:
    return re.compile(rf"(?<![^\W_])(?:{'|'.join(words)})(?![^\W_])", re.IGNORECASE)


_CUE_PATTERNS = {kind: _compile_cue_pattern(words) for kind, words in CUES.items()}
_NON_PII_PATTERN = _compile_cue_pattern(NON_PII_CUES)

# Binary features of the span, its left context and its right context.
_VALUE_PATTERNS = [
    re.compile(pattern)
    for pattern in (
        r"^\+",
        r"\(",
        r"\[",
        "@",
        r"(?i)\bdot\b",
        "^[0-9a-f]+$",
        r"\W[A-Za-z]{2,4}$",
    )
]
_LEFT_CONTEXT_PATTERNS = [
    re.compile(pattern)
    for pattern in (
        r"\w[._:/+%-]$|\]$",
        r"[0-9)] $",
        r"[+(]$",
        r"= ?[\"']?$",
        r": ?[\"']?$",
    )
]
_RIGHT_CONTEXT_PATTERNS = [
    re.compile(pattern) for pattern in (r"^[._:/,-]\w|^\[", "^ [0-9]")
]


def iban_remainder(value: str) -> int:
    """Return the IBAN mod-97 checksum, which is 1 when the check digits are valid."""
    rotated = value[4:] + value[:4]
    return int("".join(str(int(char, 36)) for char in rotated if char != " ")) % 97


def features(text: str, span: Span) -> list[float]:
    """Return a fixed-length feature vector for the span."""
    value = text[span.start : span.end]
    left_context = text[max(0, span.start - CONTEXT_CHARS) : span.start]
    right_context = text[span.end : span.end + CONTEXT_CHARS]
    digits = extract_digits(value)
    group_lens = [*map(len, re.findall("[0-9]+", value))] or [0]
    char_freqs = [count / len(value) for count in Counter(value).values()]
    return [
        *(span.kind == kind for kind in KINDS),
        *(
            len(value),
            len(digits),
            len(group_lens),
            group_lens[0],
            group_lens[-1],
            max(group_lens),
        ),
        *(sum(map(str.isupper, value)), sum(map(str.islower, value))),
        *(value.count(separator) for separator in " .-:"),
        int(digits[:1] or -1),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        _is_valid(span.kind, value),
        *(bool(pattern.search(value)) for pattern in _VALUE_PATTERNS),
        *(
            bool(pattern.search(left_context[-3:]))
            for pattern in _LEFT_CONTEXT_PATTERNS
        ),
        *(bool(pattern.search(right_context)) for pattern in _RIGHT_CONTEXT_PATTERNS),
        _cue_proximity(_CUE_PATTERNS[span.kind], left_context),
        _cue_proximity(_NON_PII_PATTERN, left_context),
    ]


def _cue_proximity(cue_pattern: re.Pattern, left_context: str) -> float:
    """Score the nearest cue from 1 (adjacent to the span) to 0 (none in the context window)."""
    distances = [
        len(left_context) - match.end() for match in cue_pattern.finditer(left_context)
    ]
    return 1 - min(distances, default=CONTEXT_CHARS) / CONTEXT_CHARS


def _is_valid(kind: str, value: str) -> bool:
    """Return whether the value passes its kind's validation, or ``False`` if the kind has none."""
    if kind == "card":
        return passes_luhn(extract_digits(value))
    if kind == "iban":
        return iban_remainder(value) == 1
    if kind == "ip":
        try:
            return bool(ipaddress.ip_address(value.replace("[.]", ".")))
        except ValueError:
            return False
    return kind == "secret" and value.startswith(SECRET_PREFIXES)
