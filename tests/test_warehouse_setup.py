"""Tests for configuration-driven loads and warehouse rebuilds from landed files."""

from datetime import date

import pytest

from tests.commands import run
from tests.rows import (
    LEGACY_BILL_SCHEMA,
    at,
    bill,
    make_df,
    make_items_json,
    to_sorted_tuples,
    write_tables,
)
from tillbook.operators.items import ItemRules, build_bill_items, record_items
from tillbook.plans.rebuild import warehouse_rebuild_from_landing
from tillbook.schemas import BILL_SCHEMA

CUSTOM_TABLE_NAMES = {"bills_items": "purchases", "outcome_daily": "expenses"}


def legacy_bill(id: int, **values) -> dict:
    date_fields = {
        "updated_at": date(2021, 6, 2),
        "extracted_timestamp": date(2021, 6, 3),
    }
    return bill(id, created_at=None, **date_fields) | values


def test_month_lookup_enables_lenient_date_parsing_in_both_loads(spark):
    bills = make_df(
        spark, BILL_SCHEMA, [bill(1, date="05/03/2565"), bill(2, date="5-March-2564")]
    )
    rules = ItemRules(month_numbers={})
    assert to_sorted_tuples(build_bill_items(bills, rules=rules), "date") == [
        (None,),
        (date(2022, 3, 5),),
    ]
    assert to_sorted_tuples(record_items(bills, rules=rules), "date") == [
        ("5-3-2022",),
        ("5-March-2021",),
    ]


def test_rebuild_deduplicates_bills(spark, tmp_path):
    def make_bill(factory, bill_id: int, total: int, **values) -> dict:
        return factory(
            bill_id, store_id=bill_id, items=make_items_json(rice=total), **values
        )

    current = [
        *[
            make_bill(bill, 1, 1, updated_at=at(2.5)),
            make_bill(bill, 1, 9, extract_timestamp=at(9)),
        ],
        *[make_bill(bill, 2, 2)] * 2,
        make_bill(bill, 3, 9, updated_at=at(1)),
        make_bill(bill, 5, 9, updated_at=at(2.5), date="undefined"),
    ]
    legacy = [
        *[
            make_bill(legacy_bill, bill_id, total)
            for bill_id, total in [(2, 9), (3, 3), (5, 9)]
        ],
        *[
            make_bill(legacy_bill, 4, 4),
            make_bill(legacy_bill, 4, 30),
            legacy_bill(4, items=None),
        ],
    ]
    data_dir = write_tables(
        tmp_path, bills_extracted=current, bills_extracted_legacy=legacy
    )
    rebuilt = warehouse_rebuild_from_landing(spark, data_dir)
    assert to_sorted_tuples(rebuilt, "store_id", "total") == [
        (1, 1.0),
        (2, 2.0),
        (3, 3.0),
        (4, 4.0),
    ]
