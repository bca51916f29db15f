"""Test jobs that detect errors and suggest corrections against known expected results."""

from datetime import date

import pytest

from tests.comparison import assert_same_rows, query
from tests.rows import ITEM_ROW_SCHEMA, at, bill, make_df, item, to_sorted_tuples
from tillbook.quality.corrections import build_correction_bridge, find_decimal_errors
from tillbook.quality.labels import expense_label_suggestions
from tillbook.reports.prices import compute_chained_price_index
from tillbook.reports.recurring import find_missing_payments
from tillbook.schemas import BILL_SCHEMA


def month(number: int) -> date:
    return date(2021, number, 1)


def test_high_confidence_label_suggestions_match_manual_labels(spark, large_dir):
    manual_labels = dict(query(large_dir, "SELECT label, type FROM extra_labels"))
    high_confidence_df = expense_label_suggestions(spark, large_dir).filter(
        "agreement > 0.7"
    )
    labelled_rows = [
        row for row in high_confidence_df.collect() if row.label in manual_labels
    ]
    assert len(labelled_rows) >= 15
    assert all(row.suggested_type == manual_labels[row.label] for row in labelled_rows)


def test_flags_only_prices_off_by_two_decimal_places(spark):
    prices = [38.0, 39.0, 40.0, 40.0, 42.0, 400.0, 0.41, 3950.0, 0.0]
    rows = [item(bill_id, price=price) for bill_id, price in enumerate(prices)]
    superseded = item(0, price=3800.0, updated_at=at(0))
    rare_items = [item(20, name="oil", price=price) for price in (1.0, 1.0, 100.0)]
    errors_df = find_decimal_errors(
        make_df(spark, ITEM_ROW_SCHEMA, [*rows, superseded, *rare_items])
    )
    assert to_sorted_tuples(errors_df, "price", "repaired_price") == [
        (0.41, 41.0),
        (3950.0, 39.5),
    ]


def test_correction_bridge_does_not_double_count_errors(spark):
    reloaded_and_deleted = [item(1, total=1.0, updated_at=at(0)), item(1, total=2.0)]
    rows = [
        *reloaded_and_deleted,
        item(2, total=4.0),
        item(3, total=8.0, date=date(2564, 6, 9)),
    ]
    bills = make_df(spark, BILL_SCHEMA, [bill(1, deleted_at=at(9)), bill(2)])
    assert to_sorted_tuples(
        build_correction_bridge(make_df(spark, ITEM_ROW_SCHEMA, rows), bills)
    ) == [
        (1, month(6), 7.0, -1.0, -2.0, 8.0, 12.0),
        (1, date(2564, 6, 1), 8.0, 0.0, 0.0, -8.0, 0.0),
    ]


def test_payment_is_missing_only_if_store_has_later_activity(spark):
    paid_months = {
        "skipped": (1, 2, 3, 5),
        "ended": (1, 2, 3),
        "pending": (2, 3, 4),
        "new": (1, 2),
    }
    rows = [
        item(1, issuer=name, date=month(n))
        for name, months in paid_months.items()
        for n in months
    ]
    increased_payments = [
        item(2, issuer="raised", date=month(n)) for n in (1, 2, 3, 4, 4)
    ]
    misdated_item = item(3, date=date(2564, 1, 1))
    gaps_df = find_missing_payments(
        make_df(spark, ITEM_ROW_SCHEMA, [*rows, *increased_payments, misdated_item])
    )
    assert to_sorted_tuples(
        gaps_df, "issuer", "month", "expected_spend", "next_paid_month"
    ) == [
        ("ended", month(4), 10.0, None),
        ("skipped", month(4), 10.0, month(5)),
    ]


def test_price_index_uses_only_matched_offers(spark):
    prices = {"rice": (10, 11, 22), "oil": (50, 55, 11_000), "caviar": (0, 900, 1800)}
    rows = [
        item(1, name=name, date=month(number), price=float(price))
        for name, series in prices.items()
        for number, price in enumerate(series, start=1)
    ]
    index_rows = sorted(
        compute_chained_price_index(
            make_df(spark, ITEM_ROW_SCHEMA, rows), min_offers=2
        ).collect()
    )
    assert [(row.matched_offers, row.misread_offers) for row in index_rows] == [
        (0, 0),
        (2, 0),
        (2, 1),
    ]
    assert [row.price_index for row in index_rows] == pytest.approx([1.0, 1.1, 2.2])


def test_reports_every_missing_month_despite_reloaded_bill(spark):
    rows = [item(n, date=month(n)) for n in (1, 2, 3, 7)]
    rows[-1]["updated_at"] = at(40)
    reloaded = item(2, date=month(2), transform_timestamp=at(9))
    gaps_df = find_missing_payments(make_df(spark, ITEM_ROW_SCHEMA, [*rows, reloaded]))
    actual = to_sorted_tuples(gaps_df, "month", "expected_spend", "next_paid_month")
    assert actual == [(month(n), 10.0, month(7)) for n in (4, 5, 6)]


def test_price_index_is_robust_to_sparse_offers_superseded_loads_and_buddhist_years(
    spark,
):
    rows = [item(1, name="stray", date=month(n), price=3.0**n) for n in (1, 2, 3)]
    rows[2]["price"] = 9.9
    for bill_id, day, price in [(2, month(2), 10.0), (3, date(2564, 3, 5), 11.0)]:
        rows += [
            item(bill_id, name=name, date=day, price=price) for name in ("rice", "oil")
        ]
    superseded = item(3, date=month(3), price=30.0, updated_at=at(0))
    rows += [superseded, item(4, date=month(4), price=33.0)]
    index_df = compute_chained_price_index(
        make_df(spark, ITEM_ROW_SCHEMA, rows), min_offers=2
    )
    assert_same_rows(
        to_sorted_tuples(
            index_df, "month", "change", "is_thin", "base_month", "price_index"
        ),
        [
            (month(1), None, True, month(2), None),
            (month(2), 3.0, True, month(2), 1.0),
            (month(3), 1.1, False, month(2), 1.1),
            (month(4), 3.0, True, month(2), 1.1),
        ],
    )
