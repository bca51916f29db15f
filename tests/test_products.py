"""Tests for the product catalog. The product names and their typos are synthetic."""

from collections import Counter, defaultdict
from random import Random
from statistics import median
from string import ascii_lowercase

import pytest

from tests.comparison import assert_same_rows, query
from tests.rows import ITEM_ROW_SCHEMA, make_df, item, to_sorted_tuples
from tillbook.matching.products import (
    compare_supplier_prices,
    build_product_catalog,
    product_catalog_matching,
    product_price_comparison,
)
from tillbook.operators.duckdb_sql import CURRENT_ITEMS

COMMON_NAMES = [
    "Jasmine rice 5kg",
    "Jasmine rice 1kg",
    "น้ำมันพืช 1 ลิตร",
    "Paper cup M",
    "Brown bread",
]
COMMON_NAMES += ["Crown bread", "Gasohol 95", "Eggs no. 1", "Battery AA", "Milk 1 l"]
VARIANTS = {
    "JASMINE  RICE 5 kg": ("Jasmine rice 5kg", "form"),
    "Jasmine rice 5kg lot 2211 🍚": ("Jasmine rice 5kg", "form"),
    "น้ำมันพืช ๑ ลิตร (2)": ("น้ำมันพืช 1 ลิตร", "form"),
    "Jasmin rice 1kg": ("Jasmine rice 1kg", "slip"),
    "น้ำมันพช 1 ลิตร": ("น้ำมันพืช 1 ลิตร", "slip"),
    "Jasmine rice 5kg promo": ("Jasmine rice 5kg", "remark"),
    "Jasmine rice 5k": ("Jasmine rice 5kg", "slip"),
    "Milk 1 ลิตร": ("Milk 1 l", "form"),
    "Milk 1000 ml": ("Milk 1 l", "form"),
    "Milc 1000ml": ("Milk 1 l", "slip"),
    **{
        name: (name, "standard") for name in ("Gasohol 91", "Eggs no. 2", "Battery AAA")
    },
    "Milk 1 ml": ("Milk 1 ml", "standard"),
    **{
        name: (name, "standard")
        for name in ("Jasmine rice 2kg", "Paper cup L", "🍜", "🍚")
    },
}


def build_catalog(spark, names: list[str]) -> dict:
    items = make_df(spark, ITEM_ROW_SCHEMA, [item(1, name=name) for name in names])
    return {row.name: row for row in build_product_catalog(items).collect()}


@pytest.fixture(scope="module")
def catalog(spark) -> dict:
    return build_catalog(spark, [*COMMON_NAMES * 5, *VARIANTS, "Market", "", None])


@pytest.mark.parametrize("name", VARIANTS)
def test_rare_name_resolves_to_expected_product(catalog, name):
    assert (catalog[name].product_name, catalog[name].matched_by) == VARIANTS[name]


def test_similar_common_names_are_not_merged(catalog):
    assert len({catalog[name].product_id for name in COMMON_NAMES}) == len(COMMON_NAMES)
    pack_sizes = [catalog[name].pack_size for name in COMMON_NAMES]
    assert pack_sizes == [
        "5000g",
        "1000g",
        "1000ml",
        "m",
        None,
        None,
        None,
        None,
        "aa",
        "1000ml",
    ]


def test_catalog_excludes_null_empty_and_issuer_names(catalog):
    assert catalog.keys() == {*COMMON_NAMES, *VARIANTS}


def test_random_typos_resolve_to_original_products(spark):
    rng = Random(2)
    products = ["".join(rng.choices(ascii_lowercase, k=12)) for _ in range(150)]
    product_by_typo = {}
    for name in products * 3:
        pos = rng.randrange(12)
        letter = rng.choice(["", *ascii_lowercase])
        product_by_typo[name[:pos] + letter + name[pos + rng.randint(0, 1) :]] = name
    matches = build_catalog(spark, [*products * 4, *product_by_typo])
    assert {
        name: matches[name].product_name for name in product_by_typo
    } == product_by_typo


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_supplier_prices_are_compared_with_market_median(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    matches = product_catalog_matching(spark, data_dir).collect()
    names_sql = (
        "SELECT name FROM bills_items WHERE name <> '' AND name IS DISTINCT FROM issuer"
    )
    assert {(row.name,): row.item_rows for row in matches} == Counter(
        query(data_dir, names_sql)
    )
    product_by_name = {row.name: (row.product_id, row.product_name) for row in matches}
    purchases_sql = f"""
        SELECT name, unit, issuer, price FROM {CURRENT_ITEMS}
        WHERE price > 0 AND issuer NOT IN ('', 'unknown')"""
    prices_by_product = defaultdict(lambda: defaultdict(list))
    for name, unit, issuer, price in query(data_dir, purchases_sql):
        if name in product_by_name:
            prices_by_product[*product_by_name[name], unit][issuer].append(price)
    expected = []
    for product, prices_by_issuer in prices_by_product.items():
        market_price = median(
            price
            for issuer_prices in prices_by_issuer.values()
            for price in issuer_prices
        )
        for issuer, issuer_prices in (
            prices_by_issuer.items() if len(prices_by_issuer) > 1 else ()
        ):
            price_stats = (
                median(issuer_prices),
                market_price,
                median(issuer_prices) / market_price,
            )
            expected.append(
                (
                    *product,
                    issuer,
                    len(prices_by_issuer),
                    len(issuer_prices),
                    *price_stats,
                )
            )
    assert_same_rows(
        to_sorted_tuples(product_price_comparison(spark, data_dir)), expected
    )


def test_price_comparison_is_robust_to_outliers(spark):
    prices = {"cheap": (9.0, 10.0, 1000.0), "dear": (12.0, 12.0, 13.0, 13.0)}
    rows = [
        item(1, issuer=issuer, price=price)
        for issuer in prices
        for price in prices[issuer]
    ]
    catalog = make_df(
        spark, "name string, product_id string, product_name string", [("rice",) * 3]
    )
    comparison = compare_supplier_prices(make_df(spark, ITEM_ROW_SCHEMA, rows), catalog)
    assert to_sorted_tuples(comparison, "price", "market_price") == [
        (10.0, 12.0),
        (12.5, 12.0),
    ]
