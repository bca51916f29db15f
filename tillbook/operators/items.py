"""Parsing a bill's JSON item list into typed item rows.

The transformation is a single scan with no shuffle or Python UDFs: each JSON string is parsed once
and its items are exploded alongside the bill's columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    date_format,
    explode,
    format_string,
    lit,
    ltrim,
    raise_error,
    size,
    substring,
    when,
)

from tillbook.functions.dates import (
    DATE_REPLACEMENTS,
    bill_date,
    date_from_parts,
    split_date_parts,
    gregorian_text,
    has_date_text,
)
from tillbook.functions.expense_types import EXPENSE_LABELS, expense_type
from tillbook.functions.money import zero_if_null
from tillbook.functions.text import lookup_value, number
from tillbook.operators.parsing import with_json_array

# Every field is read as a string, because the application writes numbers with and without quotes.
ITEM_OBJECT_DDL = "struct<name string, amount string, unit string, price string, total string, type string>"

# The ``items`` value the application stores for a bill entered as a total only.
EMPTY_ITEMS_JSON = "[]"

# The bill columns used to build item rows.
ITEM_INPUT_COLUMNS = (
    "id",
    "store_id",
    "date",
    "issuer",
    "items",
    "total_price",
    "updated_at",
)

_JSON_WHITESPACE = " \t\r\n"


class OnMalformed(StrEnum):
    """How to handle a bill whose items JSON cannot be parsed."""

    DEFAULT = "default"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class ItemRules:
    """Configuration for item parsing.

    ``month_numbers`` (month name to number) enables lenient date parsing without replacements.
    """

    date_replacements: Sequence[tuple[str, str]] = DATE_REPLACEMENTS
    expense_labels: Mapping[str, str] = EXPENSE_LABELS
    on_malformed: OnMalformed = OnMalformed.DEFAULT
    month_numbers: Mapping[str, int] | None = None


DEFAULT_RULES = ItemRules()


def with_item_objects(bills: DataFrame) -> DataFrame:
    """Add ``objects``: the raw parsed items, or null if the JSON is not an array of objects.

    Null elements are kept.
    """
    return with_json_array(bills, "objects", col("items"), ITEM_OBJECT_DDL)


def with_item_lines(
    bills: DataFrame, on_malformed: OnMalformed = OnMalformed.DEFAULT
) -> DataFrame:
    """Add a ``lines`` array with one element per item row, and a ``total_only`` flag.

    A single JSON object yields one line and a blank string yields none. A total-only bill yields
    one null line, as does missing or malformed JSON by default. Extract the values of a line
    with :func:`line_fields`.
    """
    return (
        _parse_items(bills)
        .withColumn("lines", _build_lines(on_malformed))
        .drop("opening", "objects")
    )


def explode_lines(
    bills: DataFrame, on_malformed: OnMalformed = OnMalformed.DEFAULT
) -> DataFrame:
    """Like :func:`with_item_lines`, but with one row per ``line``."""
    line = explode(_build_lines(on_malformed))
    return _parse_items(bills).withColumn("line", line).drop("opening", "objects")


def _parse_items(bills: DataFrame) -> DataFrame:
    items_json = col("items")
    annotated = bills.withColumns(
        {
            "total_only": items_json.eqNullSafe(EMPTY_ITEMS_JSON),
            "opening": substring(ltrim(items_json, lit(_JSON_WHITESPACE)), 1, 1),
        }
    )
    wrapped_json = concat(lit("["), items_json, lit("]"))
    array_json = when(col("opening") == "{", wrapped_json).otherwise(items_json)
    return with_json_array(annotated, "objects", array_json, ITEM_OBJECT_DDL)


def _build_lines(on_malformed: OnMalformed) -> Column:
    objects = col("objects")
    first_char = col("opening")
    null_line = array(lit(None).cast(ITEM_OBJECT_DDL))
    match OnMalformed(on_malformed):
        case OnMalformed.DEFAULT:
            fallback = null_line
        case OnMalformed.DROP:
            fallback = array()
        case OnMalformed.FAIL:
            fallback = raise_error(format_string("bill %s has unreadable items", "id"))
    return (
        when(col("total_only"), null_line)
        .when(
            objects.isNotNull() & ((first_char == "[") | (size(objects) == 1)), objects
        )
        .when(first_char == "", array())
        .otherwise(fallback)
    )


def line_total(line: Column) -> Column:
    """Return a line's total or price (``total_price`` for total-only bills), defaulting to zero."""
    item_total = coalesce(number(line["total"]), number(line["price"]))
    return zero_if_null(
        when(col("total_only"), col("total_price")).otherwise(item_total)
    )


def line_fields(
    line: Column, labels: Mapping[str, str] = EXPENSE_LABELS
) -> dict[str, Column]:
    """Return the typed fields of a bill line, with defaults for missing values.

    The line of a total-only bill uses the issuer as its name and the bill's total as its total.
    """
    total_only = col("total_only")
    return {
        "name": when(total_only, col("issuer")).otherwise(
            coalesce(line["name"], lit(""))
        ),
        "amount": coalesce(number(line["amount"]), lit(1.0)),
        "unit": when(total_only, "").otherwise(coalesce(line["unit"], lit("none"))),
        "price": zero_if_null(number(line["price"])),
        "total": line_total(line),
        "type": expense_type(line["type"], labels),
    }


def filter_has_date_text(bills: DataFrame) -> DataFrame:
    """Return the bills to load: those with a populated date, whether or not it can be parsed."""
    return bills.filter(has_date_text(col("date")))


def with_calendar_date(
    bills: DataFrame, rules: ItemRules = DEFAULT_RULES, output_col: str = "date"
) -> DataFrame:
    """Parse the ``date`` string into ``output_col``. Unparseable dates become null."""
    raw_date = col("date")
    if rules.month_numbers is None:
        return bills.withColumn(
            output_col, bill_date(raw_date, rules.date_replacements)
        )
    parts = col(output_col)
    parsed = date_from_parts(parts, lookup_value(parts[1], rules.month_numbers))
    return bills.withColumn(output_col, split_date_parts(raw_date)).withColumn(
        output_col, parsed
    )


def build_bill_items(
    bills: DataFrame, extra_cols: Sequence[str] = (), rules: ItemRules = DEFAULT_RULES
) -> DataFrame:
    """Build warehouse item rows from ``bills``, appending the bill columns in ``extra_cols``.

    An unparseable date becomes null, and a missing ``store_id`` defaults to 0.
    """
    dated = with_calendar_date(filter_has_date_text(bills), rules)
    return _build_item_rows(
        dated.withColumn("store_id", zero_if_null("store_id")), extra_cols, rules
    )


def record_items(
    bills: DataFrame, extra_cols: Sequence[str] = (), rules: ItemRules = DEFAULT_RULES
) -> DataFrame:
    """Like :func:`build_bill_items`, but the date stays a string and a missing store stays null.

    Leniently parsed dates are formatted as ``d-M-y``, e.g. ``5-9-2021``.
    """
    dated = filter_has_date_text(bills)
    date_text = gregorian_text(col("date"), rules.date_replacements)
    if rules.month_numbers is not None:
        dated = with_calendar_date(dated, rules, "day")
        date_text = coalesce(date_format("day", "d-M-y"), date_text)
    return _build_item_rows(dated.withColumn("date", date_text), extra_cols, rules)


def _build_item_rows(
    bills: DataFrame, extra_cols: Sequence[str], rules: ItemRules
) -> DataFrame:
    if "issuer" not in bills.columns:
        bills = bills.withColumn("issuer", lit(""))
    fields = line_fields(col("line"), rules.expense_labels)
    return explode_lines(bills, rules.on_malformed).select(
        col("id").alias("bill_id"),
        "store_id",
        "date",
        "issuer",
        *[value.alias(name) for name, value in fields.items()],
        "updated_at",
        *extra_cols,
    )
