"""Generate edge-case tables with frequent nulls, ties, duplicates and malformed text.

All data is synthetic, and the invalid dates and JSON are intentional.
Values are sampled from short lists to force collisions on every key.
"""

from datetime import date, datetime, timedelta
from random import Random

FIRST_ID = 2**40

STORES = [7, 7, 7, 1, 2, 3, 0]
ISSUERS = [
    *["Harbour Market"] * 8,
    *[
        "harbour  market",
        "Harbour Marke",
        "Harbor Marke",
        "Café Noir 9",
        "Café Noir 9",
    ],
    *["ร้านป้าแดง", "ร้าน​ป้าแดง", "Mart", "Cart", "～", "😀"],
    *["unknown", "Unknown", "unknown ", "", None],
]
NAMES = [
    *["rice", "oil", "ไข่", "salt"] * 4,
    "Rice",
    "rice ",
    "～",
    "🍜",
    "x" * 3000,
    "",
    None,
]
TYPES = [
    "inventory",
    "inventory",
    "material",
    "rent",
    "none",
    "invesment",
    "Inventory",
    "o.k`",
]
AMOUNTS = [10.0, 10.0, 10.0, 11.0, 0.1, 0.2, 0.0, -0.0, -10.0, 19_990.0, 123_456_789.01]
DATES = [
    *[
        "1-6-2021",
        "01-06-2564",
        "1-มิถุนายน-2564",
        "30-6-2021",
        "1-กรกฏาคม-2564",
        "1-5-2021",
    ]
    * 3,
    *[
        "1-กรกฎาคม-2564",
        "29-2-2563",
        "29-2-2564",
        "5-9-64",
        "5-9-2565",
        "5-9-0",
        "10-10-1582",
    ],
    *[
        "0005-009-02021",
        "1-1-10000",
        "2021-06-01",
        "1/6/2021",
        " 1-6-2021",
        "1-6-2021\n",
    ],
    *[
        "๑-๖-๒๕๖๔",
        "1 Jun 64",
        "1-null-2564",
        "undefined",
        "UNDEFINED",
        "NaN-NaN-NaN",
        "",
        None,
    ],
]
JSON_NUMBERS = [
    "10",
    "0.25",
    "-4",
    "0",
    "1e2",
    '"7.5"',
    '" 3 "',
    '""',
    "null",
    '"1,000"',
    '"๕"',
]
JSON_NUMBERS += ['"NaN"', '"2d"', "true", "[1]"]
JSON_MEMBERS = {
    "name": [
        '"rice"',
        '"oil"',
        '"\\u0e44\\u0e02\\u0e48"',
        '"a\\"],{\\n"',
        '""',
        "null",
        "42",
    ],
    "amount": JSON_NUMBERS,
    "unit": ['"kg"', '""', "null"],
    "price": JSON_NUMBERS,
    "total": JSON_NUMBERS,
    "type": ['"ค่าเช่า"', '"วัสดุ"', '"วัสดุ "', '"ลงทุน"', '""', "null", "7"],
    "Total": ["99"],
    "note": ['{"total":5}', "false"],
}
BROKEN_ITEMS = [
    *[
        "[]",
        "[]",
        "[]",
        " []",
        "[ ]",
        "",
        "  ",
        None,
        "null",
        "7",
        "oops",
        '"[{}]"',
        "[null]",
    ],
    *[
        '[{"name":"rice"',
        '[{"name":"rice"},5]',
        '[{"total":1},null]',
        '[[{"total":1}]]',
        "{}",
    ],
    *[
        '{"name":"oil","price":2}',
        '[{"total":1}] x',
        "[{'total':1}]",
        '[{"total":1},]',
        "{},{}",
    ],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows, keyed by table name."""
    rng = Random(seed)
    return {
        "bills": [_random_bill(rng, FIRST_ID + 3 * i) for i in range(400)],
        "bills_extracted": _random_landed_bills(rng, 120),
        "bills_extracted_legacy": [
            _timestamps_to_dates(row) for row in _random_landed_bills(rng, 30)
        ],
        "bills_items": [row for i in range(300) for row in _random_loads(rng, i)],
        "extra_labels": [
            {"label": "ลงทุน", "type": "invesment"},
            {"label": "วัสดุ", "type": "equipment"},
        ],
        "month_names": [
            {"month_name": name, "month_number": number}
            for name, number in [("Jun", 6), ("มิถุนายน", 6), ("กรกฎาคม", 7)]
        ],
    }


def _random_timestamp(rng: Random, months: range) -> datetime:
    """Return a timestamp biased towards month-start, month-close and session-gap boundaries."""
    day = datetime(2021, rng.choice(months), rng.choice([1, 10]))
    return day + timedelta(
        seconds=rng.choice([0, 0, -1, 1800, 3600, 5400.000001, 172_801])
    )


def _random_items_json(rng: Random) -> str | None:
    def random_json_object() -> str:
        keys = rng.choices(list(JSON_MEMBERS), k=rng.randint(0, 9))
        return (
            "{"
            + ",".join(f'"{key}":{rng.choice(JSON_MEMBERS[key])}' for key in keys)
            + "}"
        )

    if rng.random() < 0.3:
        return rng.choice(BROKEN_ITEMS)
    return "[" + ", ".join(random_json_object() for _ in range(rng.randint(1, 4))) + "]"


def _random_bill(rng: Random, bill_id: int) -> dict:
    def biased_choice(default, *alternatives):
        return default if rng.random() < 0.88 else rng.choice(alternatives)

    price_columns = [
        "price",
        "discount_price",
        "service_price",
        "transport_price",
        "vat_price",
    ]
    return {
        "id": bill_id,
        "store_id": biased_choice(rng.choice(STORES), None),
        "bill_path": biased_choice(f"{rng.randrange(900)}.jpg", "", None),
        "type": biased_choice(0, 3, None),
        "date": rng.choice(DATES),
        "issuer": rng.choice(ISSUERS),
        "items": _random_items_json(rng),
        **{
            name: biased_choice(rng.choice(AMOUNTS), None)
            for name in [*price_columns, "total_price"]
        },
        "is_analyzed": biased_choice(1, 0, 2, None),
        "created_at": biased_choice(_random_timestamp(rng, range(5, 8)), None),
        "updated_at": biased_choice(_random_timestamp(rng, range(4, 12)), None),
        "deleted_at": biased_choice(None, _random_timestamp(rng, range(1, 12))),
    }


def _random_landed_bills(rng: Random, n_bills: int) -> list[dict]:
    rows = []
    for i in range(n_bills):
        bill = _random_bill(rng, FIRST_ID + 5 * i)
        run_timestamps = {
            _random_timestamp(rng, range(6, 8)) for _ in range(rng.randint(1, 5))
        }
        for run_timestamp in sorted(run_timestamps):
            bill = rng.choice([bill, _random_bill(rng, bill["id"])])
            updated_at = _random_timestamp(rng, range(5, 7))
            overrides = {
                "bill_path": "a.jpg",
                "is_analyzed": 1,
                "extract_timestamp": run_timestamp,
            }
            rows += [{**bill, **overrides, "updated_at": updated_at}] * rng.choice(
                [1, 1, 2]
            )
    rng.shuffle(rows)
    return rows


def _timestamps_to_dates(landed_bill: dict) -> dict:
    row = {**landed_bill, "extracted_timestamp": landed_bill["extract_timestamp"]}
    return row | {
        key: value.date() for key, value in row.items() if isinstance(value, datetime)
    }


def _random_loads(rng: Random, bill_index: int) -> list[dict]:
    def random_header() -> dict:
        day = date(2021, 1, 1) + timedelta(days=3 * rng.randrange(55))
        return {
            "store_id": rng.choice(STORES),
            "date": rng.choice([*[day] * 12, None, date(2562, 12, 31), date(64, 9, 5)]),
            "issuer": rng.choice(ISSUERS),
        }

    rows, default_header = [], random_header()
    for _ in range(rng.choice([1, 1, 2, 3])):
        run_timestamp = _random_timestamp(rng, range(1, 7))
        timestamps = {
            "extract_timestamp": run_timestamp,
            "transform_timestamp": run_timestamp,
        }
        bill_version = {
            "bill_id": FIRST_ID + 2 * bill_index,
            "updated_at": _random_timestamp(rng, range(1, 6)),
        }
        for _ in range(rng.randint(1, 6)):
            line_item = {
                "name": rng.choice(NAMES),
                "amount": rng.choice([1.0, 1.0, 2.5, 0.0, -1.0]),
                "unit": rng.choice(["kg", "kg", "none", ""]),
                "price": rng.choice(AMOUNTS),
                "total": rng.choice([10.0] * 20 + AMOUNTS),
                "type": rng.choice(TYPES),
            }
            rows.append(
                {
                    **bill_version,
                    **timestamps,
                    **line_item,
                    **(default_header if rng.random() < 0.9 else random_header()),
                }
            )
    return rows
