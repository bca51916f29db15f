"""Column expressions for parsing and comparing free text."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    min_by,
    nanvl,
    sha2,
    struct,
    to_json,
    translate,
    try_element_at,
    unhex,
    when,
)

THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"

_DECIMAL_NUMBER = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"
_FULL_PRECISION_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null unless it is a finite decimal number.

    A plain cast would also accept ``NaN``, ``Infinity`` and ``2d``, and one such value would
    corrupt every downstream sum.
    """
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    finite_value = nanvl(text.try_cast("double") % math.inf, lit(None))
    return when(text.rlike(_DECIMAL_NUMBER), finite_value)


def to_ascii_digits(text: Column) -> Column:
    """Replace Thai digits with ASCII digits."""
    return translate(text, THAI_DIGITS, "0123456789")


def lookup_value(text: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``text`` in a small ``mapping``, returning null if there is no exact match."""
    if not mapping:
        return lit(None)
    literals = [lit(x) for entry in mapping.items() for x in entry]
    return try_element_at(create_map(*literals), text)


def fingerprint(*cols: Column | str) -> Column:
    """Hash ``cols`` to a 32-byte digest for equality checks, to avoid shuffling long strings.

    Nulls compare equal to each other and differ from the empty string.
    """
    return unhex(sha2(to_json(struct(*cols), _FULL_PRECISION_OPTIONS), 256))


def weighted_mode(value_col: str, weight_col: str) -> Column:
    """Return the group's value with the highest weight, breaking ties by the smallest value."""
    return min_by(value_col, struct(-col(weight_col), value_col))
