"""Edge-case tests for jobs, using small synthetic inputs and hand-computed expected results."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from tests.comparison import assert_same_rows
from tests.rows import at, bill, item, make_items_json, to_sorted_tuples, write_tables
from tillbook.models import price_levels
from tillbook.plans import landing
from tillbook.quality import (
    dates,
    labels,
    load_audits,
    profiles,
    reconciliation,
    sampling,
    validation,
)
from tillbook.reports import bookkeeping, charges, prices, purchasing, recurring, spend

MAY, JUNE, JULY = (date(2021, month, 1) for month in (5, 6, 7))
MAY_CLOSE_TIME = datetime(2021, 6, 10)


class Example(NamedTuple):
    job: Callable
    tables: dict[str, list]
    columns: str
    expected: list[tuple]


def day(number: int) -> date:
    return at(number).date()


def make_items_example(
    job: Callable, items: list[dict], columns: str, *expected: tuple
) -> Example:
    return Example(job, {"bills_items": items}, columns, list(expected))


def make_bills_example(
    job: Callable, bills: list[dict], columns: str, *expected: tuple, **extra_tables
) -> Example:
    return Example(
        job,
        {"bills": bills, "bills_extracted": bills, **extra_tables},
        columns,
        list(expected),
    )


EXAMPLES = {
    "exactly 80 and 95 percent start the next class": make_items_example(
        purchasing.item_abc_classes,
        [
            item(1, name=name, total=total)
            for name, total in zip("adcbe", (80, 15, 2.5, 2.5, 0))
        ],
        "name rank cumulative_share abc_class",
        *[
            ("a", 1, 0.8, "A"),
            ("d", 2, 0.95, "B"),
            ("b", 3, 0.975, "C"),
            ("c", 4, 1.0, "C"),
        ],
    ),
    "a card number as total is classed": make_items_example(
        purchasing.item_abc_classes,
        [item(1, name="a", total=1e18), item(1, name="b", total=4.1e15), item(1)],
        "name abc_class",
        *[("a", "A"), ("b", "C"), ("rice", "C")],
    ),
    "exactly a tenth more continues a streak": make_items_example(
        recurring.recurring_expenses,
        [
            item(1, date=date(2021, n, 9), total=t)
            for n, t in enumerate((100, 110, 99, 108.91), 1)
        ],
        "first_month last_month months mean_spend",
        (date(2021, 1, 1), date(2021, 3, 1), 3, 103.0),
    ),
    "a card number as total ends a streak": make_items_example(
        recurring.recurring_expenses,
        [
            item(1, date=date(2021, n, 1), total=t)
            for n, t in enumerate((5, 5, 5, 4.1e15, 1e18), 1)
        ],
        "months mean_spend",
        (3, 5.0),
    ),
    "shares need a positive month, and peers meet in the middle": make_items_example(
        spend.expense_mix_monthly,
        [
            *[item(1, date=MAY, total=1e18), item(1, total=30), item(1, type="rent")],
            *[item(2, store_id=2), item(3, store_id=3, total=0)],
        ],
        "store_id month type previous_spend share peer_share",
        (1, MAY, "inventory", None, 1.0, 1.0),
        (1, JUNE, "inventory", 1e18, 0.75, 0.875),
        (1, JUNE, "rent", None, 0.25, 0.25),
        (2, JUNE, "inventory", None, 1.0, 0.875),
        (3, JUNE, "inventory", None, None, 0.875),
    ),
    "a bill in two months or stores counts once above them": make_items_example(
        spend.outcome_period_rollup,
        [item(1), item(1, date=MAY, type="other"), item(1, store_id=2), item(2)],
        "level store_id month inventory total bills",
        *[("month", 1, 5, 0.0, 10.0, 1), ("month", 1, 6, 20.0, 20.0, 2)],
        *[(level, 1, None, 20.0, 30.0, 2) for level in ("year", "store")],
        *[(level, 2, None, 10.0, 10.0, 1) for level in ("year", "store")],
        *[("month", 2, 6, 10.0, 10.0, 1), ("all", None, None, 30.0, 40.0, 2)],
    ),
    "a week is seven days and a month starts afresh": make_items_example(
        spend.outcome_calendar_rolling,
        [
            item(1, date=day(0)),
            item(1, date=day(7), total=1),
            item(1, date=date(2022, 1, 1)),
        ],
        "date total total_7d total_30d month_to_date",
        (day(0), 10.0, 10.0, 10.0, 10.0),
        *[(day(n), 0.0, 10.0, 10.0, 0.0) for n in range(1, 7)],
        (day(7), 1.0, 1.0, 11.0, 1.0),
    ),
    "a score of exactly three is no spike, and day 90 is history": make_items_example(
        spend.daily_spend_anomalies,
        [
            item(1, store_id=store, date=day(number), total=total)
            for store, last_total in [(1, 13), (2, 14)]
            for number, total in [
                *enumerate([9] * 4 + [10] + [11] * 4),
                (-1, 500),
                (90, last_total),
            ]
        ],
        "store_id history_days history_mean history_sd score",
        (2, 9, 10.0, 1.0, 4.0),
    ),
    "a tie for fifth goes by name, and all issuers concentrate": make_items_example(
        purchasing.top_issuers_per_store,
        [
            *[item(1, issuer=name) for name in "fedcbB"],
            item(1, issuer="refund", total=-5),
        ],
        "rank issuer share concentration",
        *[(rank, name, 1 / 6, 1 / 6) for rank, name in enumerate("Bbcde", 1)],
    ),
    "the lower of two middle gaps sets the next order": make_items_example(
        purchasing.reorder_intervals,
        [item(1, date=day(n), updated_at=at(16)) for n in (1, 2, 2, 4, 8, 16, 17)],
        "purchase_days last_date median_gap_days next_due",
        (5, day(16), 2, day(18)),
    ),
    "five shared baskets make a pair and four do not": make_items_example(
        purchasing.items_bought_together,
        [
            item(n, name=name)
            for n, basket in enumerate(["abc"] * 4 + ["aab", "d"])
            for name in basket
        ],
        "name_a name_b bills lift",
        ("a", "b", 5, 1.2),
    ),
    "three stores make a market with interpolated quartiles": make_items_example(
        prices.item_price_benchmark,
        [
            item(1, store_id=n % 3, price=p, issuer="ba"[n % 2])
            for n, p in enumerate((1, 1, 3, 7))
        ]
        + [item(1, name="oil", store_id=store) for store in (1, 2, 2)],
        "name stores p25_price median_price p75_price cheapest_issuer",
        ("rice", 3, 1.0, 2.0, 4.0, "a"),
    ),
    "a day's highest price is compared with the last one": make_items_example(
        prices.item_price_changes,
        [
            item(1, date=day(n), price=p)
            for n, p in [(1, 10), (2, 10), (2, 4), (3, 0), (99, 15)]
        ],
        "date previous_date price_ratio",
        (day(99), day(2), 1.5),
    ),
    "price and volume multiply to the change in spend": make_items_example(
        prices.price_volume_variance,
        [item(1, date=MAY, amount=2), item(1, amount=3, total=30), item(1, name="new")],
        "month products spend_at_old_prices price_index volume_index",
        (JUNE, 1, 15.0, 2.0, 1.5),
    ),
    "tied remainders go to earlier lines, with the sign of the charge": make_bills_example(
        charges.bill_charges_allocation,
        [
            bill(1, items=make_items_json(a=1, b=1, c=1, d=-1), vat_price=0.05),
            bill(2, items=make_items_json(a=0, b=-2), discount_price=0.03),
            bill(3, items="[]", vat_price=9.0),
        ],
        "bill_id line_no charge_cents",
        *[
            (1, 1, 2),
            (1, 2, 2),
            (1, 3, 1),
            (1, 4, 0),
            (2, 1, -2),
            (2, 2, -1),
            (3, 1, 0),
        ],
    ),
    "only bills with positive tax form its base": make_bills_example(
        bookkeeping.vat_monthly_summary,
        [
            bill(n, store_id=None, vat_price=vat)
            for n, vat in enumerate((0.7, 0.0, -0.2, None))
        ],
        "store_id bills vat_bills vat_price vat_base",
        (0, 4, 1, 0.5, 9.3),
    ),
    "seven days are not late and zero are not early": make_bills_example(
        bookkeeping.bill_entry_delay,
        [
            bill(n, created_at=at(1.9 + delay))
            for n, delay in enumerate((-1, 0, 3, 7, 8))
        ],
        "bills future_dated late_bills median_days p90_days",
        (5, 1, 1, 3, 8),
    ),
    "a store that returns counts again": make_bills_example(
        bookkeeping.store_cohort_retention,
        [bill(1, updated_at=datetime(2021, 8, 1)), bill(2, store_id=None)],
        "cohort_month months_since active_stores retention",
        *[(JUNE, 0, 2, 1.0), (JUNE, 2, 1, 0.5)],
        bills_items=[item(1, store_id=store) for store in (0, 1, 2)],
    ),
    "a load at the stroke of the close is a restatement": make_items_example(
        load_audits.outcome_restatements,
        [
            item(
                1,
                date=MAY,
                transform_timestamp=MAY_CLOSE_TIME - timedelta(microseconds=1),
            ),
            item(2, date=MAY, total=1, transform_timestamp=MAY_CLOSE_TIME),
            item(1, date=JULY, total=4, updated_at=at(11), transform_timestamp=at(12)),
        ],
        "month closed_total final_total restated",
        *[(MAY, 10.0, 1.0, -9.0), (JULY, 4.0, 4.0, 0.0)],
    ),
    "an equal or older state is a reload, and the mark never falls": make_items_example(
        load_audits.load_run_audit,
        [
            item(bill_id, updated_at=at(update_day), transform_timestamp=at(run_day))
            for bill_id, update_day, run_day in [
                (1, 2, 5),
                (2, 2, 5),
                (1, 2, 6),
                (2, 3, 6),
                (2, 1, 7),
            ]
        ],
        "new_bills edited_bills reloaded_bills mark_after previous_run",
        *[(2, 0, 0, at(2), None), (0, 1, 1, at(3), at(5)), (0, 0, 1, at(3), at(6))],
    ),
    "a load that does not count still supersedes": make_items_example(
        load_audits.outcome_overcount_audit,
        [
            item(1),
            item(1),
            item(1, issuer="unknown", updated_at=at(2)),
            item(2, total=1),
        ],
        "superseded_rows superseded_bills overcount reported_total current_total",
        (2, 1, 20.0, 21.0, 1.0),
    ),
    "the first reason that applies is given": make_bills_example(
        validation.landed_bills_quarantine,
        [
            bill(1, store_id=None, date=None),
            bill(2, date="null-6-2021", items=None),
            bill(3, date="31-6-2021", items=None),
            bill(4, items=" "),
            bill(5, items='[{"price": "x"}, null]'),
            bill(6, items='[{"price": "1,250"}]', total_price=None),
            bill(7, items="[]", total_price=None),
            bill(8, items='[{"price": ""}]', total_price=None),
        ],
        "id reason",
        *enumerate(["no_store", "date_missing", "date_unreadable", "items_missing"], 1),
        *enumerate(["items_malformed", "bad_number", "no_total"], 5),
    ),
    "a gap of one cent passes and one of two does not": make_bills_example(
        validation.bill_totals_check,
        [
            bill(1, price=10.01, total_price=10.02),
            bill(2, price=9.98, total_price=9.98),
            bill(3, items="[]", discount_price=1.0, vat_price=0.5),
        ],
        "id items_gap header_gap",
        *[(2, -0.02, 0.0), (3, None, 0.5)],
    ),
    "a point on a bill's last cent draws that bill": make_bills_example(
        sampling.audit_sample,
        [
            bill(n, total_price=p)
            for n, p in enumerate((12_345.67, 0.01, -5.0, 99_999.99, 1.0))
        ],
        "id running_cents hits",
        *[(0, 1_234_567, 1), (3, 11_234_567, 2)],
    ),
    "lengths count code points and zero has no sign": make_bills_example(
        lambda *args: profiles.bills_column_profile(*args).filter(
            "column_name IN ('issuer', 'price')"
        ),
        [
            bill(1, issuer=i, price=p)
            for i, p in [("😀ก", 0.0), ("", -0.0), (None, -2.0)]
        ],
        "column_name null_rows distinct_values empty_rows max_length min_value",
        *[("issuer", 1, 2, 1, 2, None), ("price", 0, 2, None, None, -2.0)],
    ),
    "a repeated key counts once, with its last value": make_bills_example(
        profiles.item_json_profile,
        [bill(1, items='[{"a": 1, "\\u0061": "1"}, {"a": "2", "b": {"c": 1}}, 7]')],
        "json_key json_type objects bills",
        *[("a", "string", 2, 1), ("b", "object", 1, 1)],
    ),
    "a bill at the mark is not after it": make_bills_example(
        reconciliation.bills_extract_funnel,
        [
            bill(1, is_analyzed=2, bill_path=None),
            bill(2, bill_path=None, deleted_at=at(3)),
            bill(3, deleted_at=at(3), updated_at=None),
            bill(4, updated_at=at(1), date=None),
            bill(5, date="x", issuer=None),
            bill(6, issuer="Unknown"),
        ],
        "stage bills",
        *[
            (stage, 1)
            for stage in ("not_analyzed", "no_path", "deleted", "not_after_mark")
        ],
        *[("date_unreadable", 1), ("passed", 1)],
        bills_items=[item(1)],
    ),
    "every bill gets the first status that applies": make_bills_example(
        reconciliation.source_warehouse_reconcile,
        [bill(2, updated_at=None), bill(3, is_analyzed=0), bill(4), bill(5)]
        + [bill(6, updated_at=at(0)), bill(7, updated_at=at(1))],
        "bill_id status",
        *enumerate(["warehouse_only", "withdrawn", "not_eligible", "not_loaded"], 1),
        *enumerate(["outdated", "ahead", "in_sync"], 5),
        bills_items=[item(n) for n in (1, 2, 5, 6, 7)],
    ),
    "the leap day is checked after the year is converted": make_bills_example(
        dates.bill_dates_repair,
        [
            bill(n, date=d)
            for n, d in enumerate(["29/2/63", "29-2-2564", "๒๐๒๑ Jun 1", "1-6-2564"])
        ],
        "id repaired_date status",
        *[(0, date(2020, 2, 29), "repaired"), (1, None, "unreadable")],
        *[(2, JUNE, "repaired"), (3, JUNE, "same")],
        month_names=[("Jun", 6)],
    ),
    "an added label overrides the dictionary, but only as written": make_bills_example(
        labels.expense_types_reclassify,
        [
            bill(
                1,
                items='[{"type": "ค่าเช่า", "total": 5}, {"type": "gas"}, {"type": "Gas"}]',
            )
        ],
        "old_type new_type total",
        *[
            ("rent", "operation", 5.0),
            ("none", "utilities", 0.0),
            ("none", "none", 0.0),
        ],
        extra_labels=[("ค่าเช่า", "operation"), ("gas", "utilities")],
    ),
    "an older version that lands later does not win": make_bills_example(
        landing.landing_compact,
        [bill(1, issuer=None)] * 2
        + [bill(1, updated_at=at(1), extract_timestamp=at(9))],
        "issuer landed_rows versions",
        (None, 3, 2),
    ),
    "a return to earlier content is a new version": make_bills_example(
        landing.bill_version_history,
        [
            bill(1, issuer=i, updated_at=at(n))
            for n, i in enumerate([None, None, "a", None], 1)
        ],
        "version_no valid_from valid_to issuer",
        *[(1, at(1), at(3), None), (2, at(3), at(4), "a"), (3, at(4), None, None)],
    ),
    "reordering items is no change": make_bills_example(
        landing.bill_item_changes,
        [
            bill(1, items=items, updated_at=at(n))
            for n, items in enumerate(
                [
                    make_items_json(a=1, b=2),
                    make_items_json(b=2, a=1),
                    make_items_json(b=3, c=4),
                ]
            )
        ],
        "name change old_total new_total",
        *[
            ("a", "removed", 1.0, None),
            ("b", "changed", 2.0, 3.0),
            ("c", "added", None, 4.0),
        ],
    ),
    "a supplier at four times another's prices is at twice the usual": make_items_example(
        price_levels.issuer_price_levels,
        [
            item(1, issuer=issuer, name=name, price=level * len(name))
            for issuer, level in [("a", 1), ("b", 4)]
            for name in ("oil", "rice")
        ],
        "issuer products price_level",
        *[("a", 2, 0.5), ("b", 2, 2.0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory) -> dict[str, Future]:
    """Run the selected examples concurrently, since each is too small to use all cores."""

    def run_example(example: Example, data_dir: str) -> list[tuple]:
        return to_sorted_tuples(example.job(spark, data_dir), *example.columns.split())

    selected = [
        test for test in request.session.items if "results" in test.fixturenames
    ]
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp("example"), **EXAMPLES[name].tables)
        for name in (test.callspec.params["name"] for test in selected)
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_example, EXAMPLES[name], path)
            for name, path in data_dirs.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)
