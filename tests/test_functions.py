"""Tests for the scalar column functions. The malformed dates and numbers are synthetic."""

from datetime import date
from itertools import combinations, product

from pyspark.sql.functions import col

from tests.rows import evaluate, make_df
from tillbook.functions.dates import (
    DATE_REPLACEMENTS,
    bill_date,
    gregorian_text,
    has_date_text,
)
from tillbook.functions.expense_types import EXPENSE_LABELS, expense_type
from tillbook.functions.money import cents
from tillbook.functions.spelling import (
    normalize_nfc,
    product_words,
    single_edit_keys,
    lower_without_whitespace,
)
from tillbook.functions.text import fingerprint, number
from tillbook.schemas import EXPENSE_TYPES


def assert_evaluates_to(
    spark, column_fn, expected: dict, data_type: str = "string"
) -> None:
    assert evaluate(spark, column_fn(col("value")), expected, data_type) == expected


def test_missing_date_markers_are_case_sensitive(spark):
    present = dict.fromkeys(["1-6-2021", "", "UNDEFINED", "Null", "NaN-NaN-NaN"], True)
    missing = dict.fromkeys([None, "undefined", "1-null-2564", "annulled"], False)
    assert_evaluates_to(spark, has_date_text, present | missing)


def test_known_years_and_months_are_replaced_at_any_position(spark):
    expected = {
        "05-มิถุนายน-2564": "05-6-2021",
        "1-กรกฏาคม-2563": "1-7-2020",
        "1-กรกฎาคม-2565": "1-กรกฎาคม-2565",
        " 2564/12564 ": " 2021/12021 ",
        "2564กันยายนสิงหาคมมกราคม": "2021981",
        "25มิถุนายน4": "2564",
    }
    assert_evaluates_to(spark, gregorian_text, expected)


def test_bill_date_parses_day_month_and_literal_year(spark):
    valid = {
        "5-กันยายน-2564": date(2021, 9, 5),
        "0005-009-02021": date(2021, 9, 5),
        "29-2-2563": date(2020, 2, 29),
        "5-9-2565": date(2565, 9, 5),
        "5-9-64": date(64, 9, 5),
        "10-10-1582": date(1582, 10, 10),
        "31-12-9999": date(9999, 12, 31),
    }
    out_of_range = [
        "29-2-2564",
        "29-2-1500",
        "0-1-2021",
        "1-13-2021",
        "1-1-0",
        "1-1-10000",
    ]
    malformed = [
        " 5-9-2021",
        "5-9-2021\n",
        "5/9/2021",
        "2021-09-05",
        "๕-๙-๒๕๖๔",
        "5-9",
        "",
        None,
    ]
    assert_evaluates_to(
        spark, bill_date, valid | dict.fromkeys(out_of_range + malformed)
    )


def test_bill_date_accepts_custom_replacements(spark):
    replacements = (*DATE_REPLACEMENTS, ("2565", "2022"), ("ตุลาคม", "10"))
    expected = {"3-ตุลาคม-2565": date(2022, 10, 3)}
    assert_evaluates_to(
        spark, lambda raw_date: bill_date(raw_date, replacements), expected
    )


def test_only_finite_decimal_numbers_are_parsed(spark):
    valid = {"2": 2.0, " 7.50 ": 7.5, "-4": -4.0, "+.5": 0.5, "3.": 3.0, "1e2": 100.0}
    invalid = [
        "",
        " ",
        "1,000",
        "40.-",
        "๕",
        "2d",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "true",
        None,
    ]
    assert_evaluates_to(spark, number, valid | dict.fromkeys(invalid))


def test_labels_must_match_exactly(spark):
    unmatched = dict.fromkeys(["ค่าเช่า ", "rent", "", None], "none")
    assert_evaluates_to(
        spark, expense_type, {"ค่าเช่า": "rent", "ทางอ้อม": "inventory"} | unmatched
    )


def test_every_label_has_a_column_in_the_outcome_table():
    assert set(EXPENSE_LABELS.values()) == set(EXPENSE_TYPES) - {"invesment", "none"}


def test_cents_rounds_half_away_from_zero(spark):
    expected = {
        0.125: 13,
        -0.125: -13,
        19.99: 1999,
        123_456_789.01: 12_345_678_901,
        None: 0,
    }
    assert_evaluates_to(spark, cents, expected, "double")


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    rows = [
        ("a", "b"),
        ("ab", ""),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        (None, None),
    ]
    fingerprints = make_df(spark, "x string, y string", rows * 2).select(
        fingerprint("x", "y")
    )
    assert fingerprints.distinct().count() == len(rows)


def test_normalizes_case_whitespace_and_unicode_form(spark):
    spellings = ["Café Noir", "CAFÉ noir", " café​noir\n"]
    expected = dict.fromkeys(spellings, "cafénoir")
    assert_evaluates_to(
        spark, lambda text: lower_without_whitespace(normalize_nfc(text)), expected
    )


def test_product_words_exclude_lot_numbers_and_symbols(spark):
    names = [
        "Jasmine rice 1.5kg",
        "JASMINE  RICE ๑.๕kg lot 77-A",
        "jasmine rice, 1.5kg (2) 🍚",
    ]
    assert_evaluates_to(
        spark, product_words, dict.fromkeys(names, ["jasmine", "rice", "1.5kg"])
    )


def test_strings_share_an_edit_key_iff_edit_distance_is_one(spark):
    alphabet = "aก😀"
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    keys = evaluate(spark, single_edit_keys(col("value")), texts)

    def generate_single_edits(text: str) -> set[str]:
        edits = product(range(len(text) + 1), [*alphabet, ""], (0, 1))
        return {
            text[:pos] + inserted + text[pos + num_deleted :]
            for pos, inserted, num_deleted in edits
        }

    for left, right in combinations(texts, 2):
        shared_keys = set(map(bytes, keys[left])) & set(map(bytes, keys[right]))
        assert bool(shared_keys) == (right in generate_single_edits(left)), (
            left,
            right,
        )
