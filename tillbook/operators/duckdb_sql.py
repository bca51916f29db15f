"""DuckDB SQL reference implementation of the shared bill, item and outcome rules.

Each package defines its jobs' expected output in a module of this name. The queries favour
readability over speed and share no logic with the Spark code, which is tested against them.
"""

from tillbook.schemas import EXPENSE_TYPES

ELIGIBLE = "is_analyzed = 1 AND bill_path IS NOT NULL AND deleted_at IS NULL"
HAS_DATE_TEXT = (
    "coalesce(NOT contains(date, 'undefined') AND NOT contains(date, 'null'), false)"
)
ITEM_COLUMNS = "bill_id, store_id, date, issuer, name, amount, unit, price, total, type, updated_at"

WATERMARK = (
    "(SELECT coalesce(max(updated_at), TIMESTAMP '0001-01-01') FROM bills_items)"
)
ELIGIBLE_BILLS = f"(SELECT * FROM bills WHERE {ELIGIBLE})"
CHANGED_BILLS = f"(SELECT * FROM bills WHERE {ELIGIBLE} AND updated_at > {WATERMARK})"

IS_COUNTED = "issuer <> 'unknown' AND date IS NOT NULL AND name IS NOT NULL"
COUNTED_ITEMS = f"""(
    SELECT *, date_trunc('month', date)::DATE AS month FROM bills_items WHERE {IS_COUNTED})"""

LOAD_RANK = "rank() OVER (PARTITION BY bill_id ORDER BY updated_at DESC, transform_timestamp DESC)"
CURRENT_ITEMS = f"(SELECT * FROM bills_items QUALIFY {LOAD_RANK} = 1)"

LATEST_LANDED = """(
    SELECT * FROM bills_extracted
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC, extract_timestamp DESC) = 1)"""

LANDED_VERSIONS = """(
    SELECT * FROM bills_extracted
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY extract_timestamp DESC) = 1)"""

# Convert the same Buddhist years and Thai month names as the load jobs.
DATE_TEXT = """(date).replace('2564', '2021').replace('2563', '2020').replace('กันยายน', '9')
    .replace('สิงหาคม', '8').replace('มิถุนายน', '6').replace('กรกฏาคม', '7').replace('มกราคม', '1')"""


def make_date_sql(year: str, month: str, day: str) -> str:
    """Return SQL that builds a date from integer expressions, or null if the date is invalid."""
    return (
        f"try_cast(printf('%04d-%02d-%02d', nullif({year}, 0), {month}, {day}) AS DATE)"
    )


_DATE_PARTS = [
    f"try_cast(split_part({DATE_TEXT}, '-', {index}) AS INT)" for index in (3, 2, 1)
]

BILL_DATE = f"""CASE
    WHEN regexp_full_match({DATE_TEXT}, '0*[0-9]{{1,2}}-0*[0-9]{{1,2}}-0*[0-9]{{1,4}}')
    THEN {make_date_sql(*_DATE_PARTS)} END"""

REPAIRED_DATES = f"""(
    WITH pieces AS (
        SELECT id,
            regexp_split_to_array(translate(trim(date, ' '), '๐๑๒๓๔๕๖๗๘๙', '0123456789'), '[-/ ]+')
                AS written,
            if(regexp_full_match(written[1], '[0-9]{{4}}'), list_reverse(written), written) AS p
        FROM bills),
    numbers AS (
        SELECT id,
            CASE WHEN len(p) = 3 AND regexp_full_match(p[1], '[0-9][0-9]?') THEN p[1]::INT END AS d,
            CASE WHEN regexp_full_match(p[2], '[0-9][0-9]?') THEN p[2]::INT
                 ELSE month_number END AS m,
            CASE WHEN regexp_full_match(p[3], '[0-9]{{4}}') THEN p[3]::INT
                 WHEN regexp_full_match(p[3], '[0-9]{{2}}') THEN p[3]::INT + 2500 END AS y
        FROM pieces LEFT JOIN month_names ON month_name = p[2])
    SELECT id, {make_date_sql("if(y >= 2400, y - 543, y)", "m", "d")} AS repaired_date FROM numbers)"""

# Map the application's Thai expense labels to expense types.
EXPENSE_TYPE = """CASE
    WHEN label IN ('วัตถุดิบ', 'วัตถุดิบทางตรง', 'วัตถุดิบทางอ้อม', 'ทางตรง', 'ทางอ้อม') THEN 'inventory'
    WHEN label IN ('อุปกรณ์', 'อุปกรณ์ใช้งาน') THEN 'equipment'
    WHEN label IN ('วัสดุ', 'วัสดุใช้งาน') THEN 'material'
    WHEN label = 'สาธารณูปโภค' THEN 'utilities'
    WHEN label = 'บริหาร' THEN 'operation'
    WHEN label = 'ส่วนตัว' THEN 'personal'
    WHEN label = 'ค่าเช่า' THEN 'rent'
    WHEN label = 'ค่าตอบแทนพนักงาน' THEN 'employee'
    ELSE 'none' END"""

# DuckDB also accepts trailing commas, NaN and Infinity, which are not valid JSON.
ITEMS_JSON = r"""CASE
    WHEN json_valid(items) AND NOT regexp_matches(
        regexp_replace(items, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
    THEN items::JSON END"""

ITEM_OBJECTS = f"""CASE
    WHEN json_type({ITEMS_JSON}) = 'ARRAY'
     AND list_has_all(['OBJECT', 'NULL'], json_type({ITEMS_JSON}, '$[*]'))
    THEN json_extract({ITEMS_JSON}, '$[*]') END"""


def json_text_sql(key: str) -> str:
    """Return SQL for the last value of ``key`` in the JSON object ``item``, as text."""
    position = f"-list_position(list_reverse(json_keys(item)), '{key}')"
    return f"json_extract_string(item, '$.*')[{position}]"


def json_number_sql(key: str) -> str:
    """Return SQL for the last value of ``key`` in ``item`` as a finite number, or null."""
    text = json_text_sql(key)
    return rf"""CASE
        WHEN regexp_full_match({text}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
         AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def bill_lines_sql(bills: str) -> str:
    """Return SQL for each item of ``bills`` with its label and position, without date filtering."""
    return rf"""(
        SELECT * EXCLUDE (price, type, items, lines, item), id AS bill_id,
            CASE WHEN items = '[]' THEN issuer ELSE coalesce({json_text_sql("name")}, '') END AS name,
            coalesce({json_number_sql("amount")}, 1) AS amount,
            CASE WHEN items = '[]' THEN '' ELSE coalesce({json_text_sql("unit")}, 'none') END AS unit,
            coalesce({json_number_sql("price")}, 0) AS price,
            CASE WHEN items = '[]' THEN coalesce(total_price, 0)
                 ELSE coalesce({json_number_sql("total")}, {json_number_sql("price")}, 0) END AS total,
            {EXPENSE_TYPE} AS type
        FROM (
            SELECT *, {json_text_sql("type")} AS label
            FROM (
                SELECT *, unnest(lines) AS item, generate_subscripts(lines, 1)::INT AS line_no
                FROM (
                    SELECT *, CASE
                        WHEN items = '[]' THEN ['null'::JSON]
                        WHEN regexp_full_match(items, '[ \t\r\n]*') THEN []
                        WHEN json_type({ITEMS_JSON}) = 'OBJECT' THEN [{ITEMS_JSON}]
                        ELSE coalesce({ITEM_OBJECTS}, ['null'::JSON]) END AS lines
                    FROM {bills}))))"""


def bill_items_sql(bills: str) -> str:
    """Return SQL for the warehouse item rows of ``bills``, including the other bill columns."""
    return bill_lines_sql(
        f"""(SELECT * REPLACE (coalesce(store_id, 0) AS store_id, {BILL_DATE} AS date)
             FROM (SELECT * FROM {bills} WHERE {HAS_DATE_TEXT}))"""
    )


TYPE_SUMS = ", ".join(
    [
        f"round(coalesce(sum(total) FILTER (type = '{name}'), 0), 2) AS \"{name}\""
        for name in EXPENSE_TYPES
    ]
    + ["round(sum(total), 2) AS total"]
)


def daily_outcome_sql(items: str) -> str:
    """Return SQL that aggregates ``items`` into daily expenses per store."""
    return f"""
        SELECT store_id, date, {TYPE_SUMS} FROM {items}
        WHERE {IS_COUNTED} AND updated_at IS NOT NULL GROUP BY store_id, date"""
