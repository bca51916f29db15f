"""Tests for bill item parsing and daily expense aggregation. The malformed JSON is synthetic."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from tests.rows import (
    ITEM_ROW_SCHEMA,
    at,
    bill,
    make_df,
    item,
    make_items_json,
    to_sorted_tuples,
)
from tillbook.operators.items import (
    ItemRules,
    OnMalformed,
    build_bill_items,
    record_items,
)
from tillbook.operators.outcome import compute_daily_outcome
from tillbook.schemas import (
    BILL_SCHEMA,
    ITEM_SCHEMA,
    LANDED_BILL_SCHEMA,
    LANDED_ITEM_SCHEMA,
    OUTCOME_SCHEMA,
)

FIELDS = ("name", "amount", "unit", "price", "total", "type")


def line(name="", amount=1.0, unit="none", price=0.0, total=0.0, type="none") -> tuple:
    return name, amount, unit, price, total, type


EXPECTED_LINES_BY_JSON = {
    '[{"name":"ไข่","amount":2,"unit":"tray","price":90,"total":175,"type":"วัตถุดิบ"}]': [
        line("ไข่", 2.0, "tray", 90.0, 175.0, "inventory")
    ],
    '[{"amount":" 2 ","price":"7.5"}]': [line(amount=2.0, price=7.5, total=7.5)],
    '[{"amount":"","unit":"","price":3,"total":"1,000"}]': [
        line(unit="", price=3.0, total=3.0)
    ],
    '[{"amount":0,"price":5,"total":0}]': [line(amount=0.0, price=5.0)],
    '[{"name":null,"amount":null,"unit":null,"price":null,"total":null,"type":null}]': [
        line()
    ],
    '[{"name":42,"unit":true,"amount":[1],"price":{"net":1}}]': [
        line("42", unit="true")
    ],
    '[{"total":1,"Total":2,"total":3,"note":{"total":4}}]': [line(total=3.0)],
    '[{"total":1,"total":null}]': [line()],
    '[{"type":"\\u0e27\\u0e31\\u0e2a\\u0e14\\u0e38"}]': [line(type="material")],
    '[{"total":1},{"total":1}]': [line(total=1.0)] * 2,
    '[{"total":1},null]': [line(), line(total=1.0)],
    ' {"name":"oil"}': [line("oil")],
    "[]": [line("Market", unit="", total=10.0)],
    **dict.fromkeys(["[ ]", " []", "", " \n"], []),
    **dict.fromkeys(
        [None, "null", "7", "oops", '"[{}]"', '[{"total":1}', "{},{}"], [line()]
    ),
    **dict.fromkeys(
        ['[{"total":1},5]', '[[{"total":1}]]', '[{"total":1},""]'], [line()]
    ),
    **dict.fromkeys(['[{"total":1}] x', '[{"total":1},]', "[{'total':1}]"], [line()]),
    **dict.fromkeys(['[{"total":1}],[{"total":2}]', '[{"total":NaN}]'], [line()]),
    **dict.fromkeys(['[{"total":1}]]}}', '[{"total":1}]],"more":['], [line()]),
}


@pytest.fixture(scope="module")
def parsed(spark) -> dict:
    json_texts = list(EXPECTED_LINES_BY_JSON)
    bills = make_df(
        spark,
        BILL_SCHEMA,
        [bill(bill_id, items=text) for bill_id, text in enumerate(json_texts)],
    )
    lines_by_json = defaultdict(list)
    for bill_id, *values in to_sorted_tuples(
        build_bill_items(bills), "bill_id", *FIELDS
    ):
        lines_by_json[json_texts[bill_id]].append(tuple(values))
    return lines_by_json


@pytest.mark.parametrize("text", EXPECTED_LINES_BY_JSON)
def test_items_json_parses_to_expected_lines(parsed, text):
    assert parsed[text] == EXPECTED_LINES_BY_JSON[text]


def test_items_include_bill_header_and_match_declared_schema(spark):
    bills = make_df(
        spark,
        LANDED_BILL_SCHEMA,
        [bill(2**40, store_id=None, issuer=None, date="1/6/2021")],
    )
    items = build_bill_items(bills, ["extract_timestamp"])
    assert items.dtypes == make_df(spark, LANDED_ITEM_SCHEMA, []).dtypes
    assert to_sorted_tuples(items) == [
        (2**40, 0, None, None, *line("rice", total=10.0), at(2), at(3))
    ]


def test_large_item_array_is_not_truncated(spark):
    items_json = make_items_json(**{f"product {i}": i for i in range(20_000)})
    totals = (
        build_bill_items(make_df(spark, BILL_SCHEMA, [bill(1, items=items_json)]))
        .groupBy()
        .sum("total")
    )
    assert totals.first()[0] == sum(range(20_000))


def test_total_only_bill_allows_missing_issuer_and_total(spark):
    bills = make_df(
        spark, BILL_SCHEMA, [bill(1, items="[]", issuer=None, total_price=None)]
    )
    assert to_sorted_tuples(build_bill_items(bills), "issuer", "name", "total") == [
        (None, None, 0.0)
    ]
    assert to_sorted_tuples(
        build_bill_items(bills.drop("issuer")), "issuer", "name"
    ) == [("", "")]


def test_record_items_preserve_date_strings_and_null_store_id(spark):
    dates = ["05-มิถุนายน-2564", " soon ", "1-null-2564", None]
    bills = make_df(
        spark,
        BILL_SCHEMA,
        [bill(n, date=text, store_id=None) for n, text in enumerate(dates)],
    )
    actual = to_sorted_tuples(record_items(bills), "bill_id", "store_id", "date")
    assert actual == [(0, None, "05-6-2021"), (1, None, " soon ")]


def test_malformed_items_can_be_dropped_or_fail_the_job(spark):
    bills = make_df(
        spark, BILL_SCHEMA, [bill(1), bill(2, items="oops"), bill(3, items="[]")]
    )
    drop_rules, fail_rules = (
        ItemRules(on_malformed=mode) for mode in (OnMalformed.DROP, "fail")
    )
    assert to_sorted_tuples(build_bill_items(bills, rules=drop_rules), "bill_id") == [
        (1,),
        (3,),
    ]
    with pytest.raises(SparkRuntimeException, match="bill 2 has unreadable items"):
        build_bill_items(bills, rules=fail_rules).collect()


def test_expense_label_mapping_can_be_overridden(spark):
    bills = make_df(
        spark, BILL_SCHEMA, [bill(1, items='[{"type":"lease"},{"type":"ค่าเช่า"}]')]
    )
    items = build_bill_items(bills, rules=ItemRules(expense_labels={"lease": "rent"}))
    assert to_sorted_tuples(items, "type") == [("none",), ("rent",)]


def test_outcome_has_a_column_per_type_and_a_grand_total(spark):
    totals_by_type = {"rent": 0.1, "none": 0.2, "Rent": 4.0, "inventory": -1.0}
    items = make_df(
        spark,
        ITEM_SCHEMA,
        [item(1, type=name, total=total) for name, total in totals_by_type.items()] * 2,
    )
    sums = {"rent": 0.2, "none": 0.4, "inventory": -2.0, "total": 6.6}
    expected = (
        dict.fromkeys(OUTCOME_SCHEMA.names, 0.0)
        | {"store_id": 1, "date": date(2021, 6, 1)}
        | sums
    )
    assert [row.asDict() for row in compute_daily_outcome(items).collect()] == [
        expected
    ]


def test_outcome_excludes_items_with_nulls_or_unknown_issuer(spark):
    valid_rows = [item(1, issuer=issuer) for issuer in ("Unknown", "unknown ", "")]
    rows_with_nulls = [item(2) | {name: None} for name in ITEM_ROW_SCHEMA.names]
    items = make_df(
        spark,
        ITEM_ROW_SCHEMA,
        [*valid_rows, *rows_with_nulls, item(3, issuer="unknown")],
    )
    assert to_sorted_tuples(compute_daily_outcome(items), "store_id", "total") == [
        (1, 30.0)
    ]


def test_outcome_has_full_schema_for_empty_input(spark):
    outcome = compute_daily_outcome(make_df(spark, ITEM_SCHEMA, []))
    assert outcome.dtypes == make_df(spark, OUTCOME_SCHEMA, []).dtypes
    assert outcome.isEmpty()
