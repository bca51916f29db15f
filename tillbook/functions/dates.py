"""Bill date parsing and calendar helpers."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat_ws,
    lag,
    length,
    lit,
    make_date,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    trim,
    trunc,
    try_to_date,
    when,
)

from tillbook.functions.text import to_ascii_digits

# Placeholders the application writes for a date part it could not read.
NULL_MARKERS = ("undefined", "null")

# Replacements for Buddhist years and Thai month names, applied in order during loads.
# July matches the application's spelling, which uses U+0E0F.
DATE_REPLACEMENTS = (
    ("2564", "2021"),
    ("2563", "2020"),
    ("กันยายน", "9"),
    ("สิงหาคม", "8"),
    ("มิถุนายน", "6"),
    ("กรกฏาคม", "7"),
    ("มกราคม", "1"),
)

# Buddhist era constants: the offset from the Gregorian calendar, the century assumed for
# two-digit years, and the minimum year treated as Buddhist.
BUDDHIST_YEAR_OFFSET = 543
BUDDHIST_CENTURY = 2500
MIN_BUDDHIST_YEAR = 2400

_LEADING_ZEROS = r"(?<![0-9])0+"
_DAY_MONTH_YEAR = r"\A[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,4}\z"
_YEAR_FIRST = r"\A([0-9]{4})-([^-]+)-([^-]+)\z"
_DAY_FIRST = r"\A[0-9]{1,2}-[^-]+-(?:[0-9]{2}|[0-9]{4})\z"
_MONTH_NUMBER = r"\A[0-9]{1,2}\z"


def has_date_text(printed: Column) -> Column:
    """Check that the date string is non-null and has no null markers. Never returns null."""
    is_complete = printed.isNotNull()
    for marker in NULL_MARKERS:
        is_complete &= ~printed.contains(marker)
    return is_complete


def gregorian_text(
    printed: Column, replacements: Sequence[tuple[str, str]] = DATE_REPLACEMENTS
) -> Column:
    """Replace known Buddhist years with Gregorian years and Thai month names with numbers."""
    for old, new in replacements:
        printed = replace(printed, lit(old), lit(new))
    return printed


def parse_day_month_year(text: Column) -> Column:
    """Parse a date like ``5-9-2021`` without converting the year; return null for other text."""
    unpadded = regexp_replace(text, _LEADING_ZEROS, "")
    return try_to_date(regexp_substr(unpadded, lit(_DAY_MONTH_YEAR)), "d-M-y")


def bill_date(
    printed: Column, replacements: Sequence[tuple[str, str]] = DATE_REPLACEMENTS
) -> Column:
    """Parse a bill's printed date for loading, returning null if it is unparseable."""
    return parse_day_month_year(gregorian_text(printed, replacements))


def split_date_parts(printed: Column) -> Column:
    """Split a printed date into a ``[day, month, year]`` string array, or null if malformed.

    Accepts Thai digits, slash and space separators, year-first order, and any word as the month.
    """
    hyphenated = regexp_replace(to_ascii_digits(trim(printed)), "[-/ ]+", "-")
    day_first = regexp_replace(hyphenated, _YEAR_FIRST, "$3-$2-$1")
    return split(regexp_substr(day_first, lit(_DAY_FIRST)), "-")


def date_from_parts(parts: Column, named_month: Column) -> Column:
    """Build a date from the output of :func:`split_date_parts`, or null if it is invalid.

    The year may be Buddhist or Gregorian. ``named_month`` supplies the month number when the
    month is written as a word.
    """
    day, month, year = parts[0], parts[1], parts[2]
    full_year = year.cast("int") + when(length(year) == 2, BUDDHIST_CENTURY).otherwise(
        0
    )
    era_offset = when(full_year >= MIN_BUDDHIST_YEAR, BUDDHIST_YEAR_OFFSET).otherwise(0)
    month_number = when(month.rlike(_MONTH_NUMBER), month).otherwise(
        named_month.cast("string")
    )
    return parse_day_month_year(
        concat_ws("-", day, month_number, full_year - era_offset)
    )


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    column = col(date_col) if isinstance(date_col, str) else date_col
    return trunc(column.cast("date"), "month")


def to_gregorian_month(date_col: Column | str) -> Column:
    """Truncate a loaded date to its month, converting any two- or four-digit Buddhist year."""
    year = F.year(date_col) + when(F.year(date_col) < 100, BUDDHIST_CENTURY).otherwise(
        0
    )
    era_offset = when(year >= MIN_BUDDHIST_YEAR, BUDDHIST_YEAR_OFFSET).otherwise(0)
    return make_date(year - era_offset, F.month(date_col), lit(1))


def previous_month_value(value: Column | str, partition_cols: Sequence[str]) -> Column:
    """Return the value for the previous calendar month, or null if that month has no row.

    Assumes one row per ``month`` in each window partition.
    """
    window = Window.partitionBy(*partition_cols).orderBy("month")
    is_consecutive = lag("month").over(window) == add_months("month", -1)
    return when(is_consecutive, lag(value).over(window))


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, avoiding the local time zone shift of a plain ``lit``."""
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)
