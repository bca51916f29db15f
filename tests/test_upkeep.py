"""Tests for the results and idempotency of the table maintenance jobs."""

from datetime import date

from tests.comparison import assert_same_rows
from tests.rows import (
    ITEM_ROW_SCHEMA,
    at,
    bill,
    make_df,
    item,
    make_items_json,
    to_sorted_tuples,
)
from tillbook.operators.loads import get_current_items
from tillbook.operators.outcome import compute_daily_outcome
from tillbook.plans.item_upkeep import item_table, purge_deleted_bills, upsert_bills
from tillbook.plans.outcome_upkeep import (
    backfill,
    merge_changed_bills,
    merge_landed_bills,
    outcome_table,
)
from tillbook.quality.validation import quarantine
from tillbook.schemas import BILL_SCHEMA, BILLS_EXTRACTED, LANDED_BILL_SCHEMA
from tillbook.sources.tables import read_table


def test_upsert_replaces_only_bills_with_newer_versions(spark, tmp_path):
    items = item_table(
        spark,
        str(tmp_path),
        make_df(spark, ITEM_ROW_SCHEMA, map(item, [1, 1, 2, 3, 4])),
    )
    landed = [
        bill(
            1, items=make_items_json(oil=1), updated_at=at(4), extract_timestamp=at(5)
        ),
        bill(
            1, items=make_items_json(stale=1), updated_at=at(3), extract_timestamp=at(9)
        ),
        bill(2, items=make_items_json(tied=1), updated_at=at(1)),
        bill(3, items="[ ]"),
        bill(5, items=make_items_json(salt=1)),
    ]
    for _ in range(2):
        upsert_bills(items, make_df(spark, LANDED_BILL_SCHEMA, landed * 2))
        stored_rows = to_sorted_tuples(
            item_table(spark, str(tmp_path)).read(), "bill_id", "name"
        )
        assert stored_rows == [(1, "oil"), (2, "rice"), (4, "rice"), (5, "salt")]


def test_get_current_items_keeps_latest_load_per_bill(spark):
    latest = item(1, name="latest", updated_at=at(2), transform_timestamp=at(4))
    superseded = [
        latest | {"transform_timestamp": at(3)},
        item(1, transform_timestamp=at(9)),
    ]
    current = get_current_items(
        make_df(spark, ITEM_ROW_SCHEMA, [*superseded, latest, latest, item(2)])
    )
    assert to_sorted_tuples(current) == to_sorted_tuples(
        make_df(spark, ITEM_ROW_SCHEMA, [latest, latest, item(2)])
    )
    assert to_sorted_tuples(get_current_items(current)) == to_sorted_tuples(current)


def test_purge_reverses_deleted_bills_exactly_once(spark, tmp_path):
    loaded_items = [
        item(1),
        item(1, updated_at=at(2)),
        item(1, issuer="unknown"),
        item(2),
        item(3),
    ]
    items = item_table(
        spark, f"{tmp_path}/items", make_df(spark, ITEM_ROW_SCHEMA, loaded_items)
    )
    bills = make_df(
        spark, BILL_SCHEMA, [bill(1, deleted_at=at(9), updated_at=None), bill(2)]
    )
    for _ in range(2):
        corrections = purge_deleted_bills(items, bills, f"{tmp_path}/first")
        assert to_sorted_tuples(corrections, "inventory", "total") == [(-20.0, -20.0)]
    assert purge_deleted_bills(items, bills, f"{tmp_path}/second").isEmpty()
    assert to_sorted_tuples(items.read(), "bill_id") == [(2,), (3,)]


def test_merge_moves_edited_bill_between_stores(spark, tmp_path):
    store_by_bill = {1: 1, 2: 2, 3: 2, 4: 4}
    items = make_df(
        spark,
        ITEM_ROW_SCHEMA,
        [item(bill_id, store_id=store) for bill_id, store in store_by_bill.items()],
    )
    changed_bills = make_df(
        spark,
        BILL_SCHEMA,
        [bill(1, store_id=3), bill(2, store_id=2, items=make_items_json(oil=1))],
    )
    outcome = outcome_table(spark, str(tmp_path))
    outcome.overwrite(compute_daily_outcome(items))
    for _ in range(2):
        changes = to_sorted_tuples(
            merge_changed_bills(outcome, items, changed_bills), "store_id", "change"
        )
        assert changes == [(1, "deleted"), (2, "updated"), (3, "inserted")]
        assert to_sorted_tuples(outcome.read(), "store_id", "total") == [
            (2, 11.0),
            (3, 10.0),
            (4, 10.0),
        ]


def test_incremental_merge_preserves_earlier_edits(spark, tmp_path):
    items = item_table(
        spark, f"{tmp_path}/items", make_df(spark, ITEM_ROW_SCHEMA, [item(1), item(2)])
    )
    outcome = outcome_table(spark, f"{tmp_path}/outcome")
    outcome.overwrite(compute_daily_outcome(items.read()))
    for batch, expected_total in [(1, 11.0), (2, 3.0), (1, 3.0)]:
        edited_bill = bill(
            batch, items=make_items_json(rice=batch), updated_at=at(batch + 1)
        )
        merge_landed_bills(
            outcome, items, make_df(spark, LANDED_BILL_SCHEMA, [edited_bill])
        )
        assert to_sorted_tuples(outcome.read(), "total") == [(expected_total,)]


def test_backfill_replaces_only_requested_date_range(spark, tmp_path):
    may, june, july = (date(2021, month, 1) for month in (5, 6, 7))
    outcome = outcome_table(spark, str(tmp_path))
    items = make_df(
        spark, ITEM_ROW_SCHEMA, [item(1, date=day) for day in (may, june, july)]
    )
    outcome.overwrite(compute_daily_outcome(items))
    bills = [
        bill(2, date=raw_date, items=make_items_json(oil=1))
        for raw_date in ("30-6-2021", "1-7-2021")
    ]
    for _ in range(2):
        backfill(outcome, make_df(spark, BILL_SCHEMA, bills), june, date(2021, 6, 30))
        stored_rows = to_sorted_tuples(outcome.read(), "date", "total")
        assert stored_rows == [(may, 10.0), (date(2021, 6, 30), 1.0), (july, 10.0)]


def test_union_of_accepted_and_quarantined_bills_equals_input(spark, odd_dir, tmp_path):
    landed = read_table(spark, odd_dir, BILLS_EXTRACTED)
    accepted, quarantined = quarantine(landed, f"{tmp_path}/validated")
    assert not accepted.isEmpty() and quarantined.filter("reason IS NULL").isEmpty()
    assert_same_rows(
        accepted.union(quarantined.drop("reason")).collect(), landed.collect()
    )
