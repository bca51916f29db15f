"""Tests for the accounting journal export and the reporting star schema."""

import csv
import json
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import raise_error

from tests.commands import run
from tests.rows import (
    ITEM_ROW_SCHEMA,
    at,
    bill,
    make_df,
    item,
    make_items_json,
    to_sorted_tuples,
    write_parquet_file,
)
from tillbook.plans.mart import ISSUERS, PRODUCTS, ExpenseMart
from tillbook.reports.journal import (
    POSTING_SCHEMA,
    export_journal,
    build_journal_postings,
    read_journal,
)
from tillbook.schemas import BILL_SCHEMA

# Synthetic supplier names that exercise CSV quoting, escaping and encoding.
EDGE_CASE_NAMES = [
    *(
        "",
        " ",
        "  padded\t",
        "ร้านป้า, จำกัด",
        '"',
        '""',
        'say "hi"',
        'back\\"slash\\',
        "null",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "return\r",
        "\n",
        "#1",
        "\ufeffmark",
        'nul\0"\0',
        "😀",
    ),
    *(
        "".join(chars)
        for length in range(5)
        for chars in product('",\r\n\\\0 a', repeat=length)
    ),
]


def test_postings_balance_for_every_bill(spark):
    line_items = [
        ("ค่าเช่า", 100),
        ("วัสดุ", 0.1),
        ("วัสดุ", 0.2),
        ("บริหาร", 5),
        ("บริหาร", -5),
    ]
    items_json = json.dumps(
        [{"type": label, "total": total} for label, total in line_items]
    )
    charges = {"service_price": 10.0, "transport_price": 2.0, "vat_price": 7.0}
    bills = [
        bill(1, items=items_json, **charges, discount_price=4.0, total_price=115.0),
        bill(2, items="[]", **charges, date="undefined"),
        bill(3, items=" "),
        bill(4, items=make_items_json(refund=-3), total_price=None),
        bill(5, items=None, total_price=0.0),
        bill(6, deleted_at=at(2)),
    ]
    postings = build_journal_postings(make_df(spark, BILL_SCHEMA, bills))
    assert to_sorted_tuples(postings, "bill_id", "account", "amount") == [
        *[(1, "difference", -0.3), (1, "discount", -4.0), (1, "material", 0.3)],
        *[(1, "paid", -115.0), (1, "rent", 100.0), (1, "service", 10.0)],
        *[(1, "transport", 2.0), (1, "vat", 7.0)],
        *[(2, "none", 10.0), (2, "paid", -10.0)],
        *[(3, "difference", 10.0), (3, "paid", -10.0)],
        *[(4, "difference", 3.0), (4, "none", -3.0)],
    ]
    assert "Exchange" not in postings._jdf.queryExecution().executedPlan().toString()


def test_supplier_names_round_trip_through_csv(spark, tmp_path):
    bills = [bill(bill_id, issuer=name) for bill_id, name in enumerate(EDGE_CASE_NAMES)]
    postings = build_journal_postings(make_df(spark, BILL_SCHEMA, bills))
    export_journal(postings, f"{tmp_path}/journal")
    assert to_sorted_tuples(
        read_journal(spark, f"{tmp_path}/journal")
    ) == to_sorted_tuples(postings)
    (csv_path,) = tmp_path.rglob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert [row["issuer"] for row in csv.DictReader(csv_file)][
            ::2
        ] == EDGE_CASE_NAMES


def test_journal_is_partitioned_by_month_with_fixed_point_amounts(spark, tmp_path):
    bills = [
        bill(1, date="30-6-2021", items="[]", total_price=12345678.9),
        bill(2, date="1-7-2021"),
        bill(3, date=None, store_id=None, issuer=None),
    ]
    bills_path = write_parquet_file(tmp_path / "bills.parquet", BILL_SCHEMA, bills)
    run("journal", application=bills_path, output=tmp_path / "journal")
    paid_by_partition = {}
    for csv_path in tmp_path.rglob("*.csv"):
        header, _, paid_by_partition[csv_path.parent.name] = csv.reader(
            csv_path.read_text().splitlines()
        )
        assert header == POSTING_SCHEMA.names
    assert paid_by_partition == {
        "month=2021-06": ["1", "paid", "1", "2021-06-30", "Market", "-12345678.90"],
        "month=2021-07": ["2", "paid", "1", "2021-07-01", "Market", "-10.00"],
        "month=undated": ["3", "paid", "0", "", "", "-10.00"],
    }
    july_postings = read_journal(spark, f"{tmp_path}/journal/month=2021-07")
    assert set(to_sorted_tuples(july_postings, "date")) == {(date(2021, 7, 1),)}


def test_surrogate_keys_are_stable_and_sequential_across_batches(spark, tmp_path):
    batches = {
        1: [item(1, issuer="unknown"), item(2, issuer=None, name=None)],
        2: [item(3, issuer=None, name=None), *[item(4, issuer="", unit="bag")] * 2],
    }
    for batch_id in (1, 2, 2):
        items_path = write_parquet_file(
            tmp_path / f"{batch_id}.parquet", ITEM_ROW_SCHEMA, batches[batch_id]
        )
        run("mart", items=items_path, batch=batch_id, path=tmp_path / "mart")
    mart = ExpenseMart(spark, f"{tmp_path}/mart")
    assert to_sorted_tuples(mart.members(ISSUERS)) == [
        (1, None),
        (2, "unknown"),
        (3, ""),
    ]
    products = to_sorted_tuples(mart.members(PRODUCTS))
    assert products == [(1, None, "kg"), (2, "rice", "kg"), (3, "rice", "bag")]
    fact_keys = to_sorted_tuples(
        mart.facts(), "batch", "bill_id", "issuer_key", "product_key"
    )
    assert fact_keys == [
        (1, 1, 2, 2),
        (1, 2, 1, 1),
        (2, 3, 1, 1),
        (2, 4, 3, 3),
        (2, 4, 3, 3),
    ]
    stored_facts = spark.read.parquet(f"{tmp_path}/mart/fact_expense")
    assert not {"issuer", "name", "unit"} & set(stored_facts.columns)


def test_failed_load_leaves_no_gaps_in_surrogate_keys(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [item(bill_id, name=f"product {bill_id % 300}") for bill_id in range(900)]
    items = spark.read.parquet(
        write_parquet_file(tmp_path / "items.parquet", ITEM_ROW_SCHEMA, rows)
    )
    mart = ExpenseMart(spark, f"{tmp_path}/mart")
    with pytest.raises(Exception, match="lost"):
        mart.load(
            items.filter("bill_id < 100").withColumn("total", raise_error("lost")), 1
        )
    assert mart.facts().isEmpty() and mart.members(PRODUCTS).count() == 100
    mart.load(items, 1)
    assert to_sorted_tuples(mart.members(PRODUCTS), "product_key") == [
        (key,) for key in range(1, 301)
    ]
    assert to_sorted_tuples(
        mart.described_facts(), "bill_id", "name"
    ) == to_sorted_tuples(items, "bill_id", "name")
