"""Normalization and fuzzy matching of manually entered names.

:func:`normalize_nfc` and :func:`single_edit_keys` use pandas UDFs, so apply them to distinct names
rather than to every row. The UDFs are closures, which Spark serializes with the task, so executors
do not need this package installed.
"""

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, lower, pandas_udf, regexp_replace, split
from pyspark.sql.types import ArrayType, BinaryType, StringType

from tillbook.functions.text import to_ascii_digits

# Unicode whitespace, plus the zero-width space that separates words in Thai text.
_WHITESPACE = r"[\p{IsWhite_Space}\u200B]+"

# Noise in item names: lot numbers, counters like "(2)", and null placeholders.
_ITEM_NOISE = r"(?:#|\blot\b\.?|ล็อต) ?\d[\w-]*|\(\d+\)|\b(?:null|undefined)\b"

# Everything but letters, digits and decimal points.
_SYMBOLS = r"[^\p{L}\p{M}\p{N}.]|\uFE0F|(?<!\d)\.|\.(?!\d)"


def normalize_nfc(text: Column | str) -> Column:
    """Normalize text to Unicode NFC with a UDF, since Spark has no built-in for it."""

    @pandas_udf(StringType())
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return normalize(text)


def lower_without_whitespace(text: Column) -> Column:
    """Lowercase the text and remove all whitespace."""
    return regexp_replace(lower(text), _WHITESPACE, "")


def product_words(name: Column) -> Column:
    """Tokenize an item name into lowercase product words, dropping noise and symbols."""
    cleaned = regexp_replace(lower(to_ascii_digits(name)), _ITEM_NOISE, " ")
    return array_remove(split(cleaned, _SYMBOLS), "")


def single_edit_keys(text: Column) -> Column:
    """Generate join keys that overlap if and only if two strings are within edit distance 1.

    An edit inserts, deletes or substitutes one code point. Each key combines the hashes of the
    prefix and suffix around one position, skipping zero or one characters there. Incremental
    hashing keeps the cost linear in the string length.
    """

    def hash_prefixes(characters: Iterable[str]) -> list[bytes]:
        hasher = hashlib.blake2b(digest_size=12)
        digests = [hasher.digest()]
        for character in characters:
            hasher.update(character.encode())
            digests.append(hasher.digest())
        return digests

    def build_keys(value: str) -> list[bytes]:
        prefixes = hash_prefixes(value)
        suffixes = hash_prefixes(reversed(value))[::-1]
        return [
            prefix + suffix
            for skip in (0, 1)
            for prefix, suffix in zip(prefixes, suffixes[skip:])
        ]

    @pandas_udf(ArrayType(BinaryType()))
    def edit_keys_udf(texts: pd.Series) -> pd.Series:
        return texts.map(build_keys, na_action="ignore")

    return edit_keys_udf(text)
