"""Brute-force DuckDB reference queries for the exact matching jobs. For small tables only."""

from tillbook.operators.duckdb_sql import BILL_DATE, CURRENT_ITEMS

# Continues a WITH RECURSIVE clause that defines links(a, b) in both directions.
_COMPONENTS = """
    reach(node, other) AS (
        SELECT a, a FROM links UNION SELECT node, b FROM reach JOIN links ON other = a),
    components AS (SELECT node, min(other) AS component FROM reach GROUP BY node)"""

_BILL_GROUPS = """
    SELECT node AS id, component AS keep_id, count(*) OVER (PARTITION BY component) AS group_bills,
        node <> component AS is_duplicate
    FROM components"""

SPELLING_GROUPS_SQL = rf"""
    WITH RECURSIVE spellings AS (
        SELECT issuer, count(*) AS bills,
            regexp_replace(lower(nfc_normalize(issuer)), '[\t-\r\x85\pZ\x{{200B}}]', '', 'g')
                AS form
        FROM bills GROUP BY issuer HAVING form NOT IN ('', 'unknown')),
    forms AS (SELECT DISTINCT form, length(form) AS size FROM spellings),
    slips AS (
        SELECT x.form AS a, y.form AS b FROM forms x JOIN forms y ON x.size - y.size IN (0, 1)
        WHERE x.form = y.form OR (y.size >= 8 AND len(list_filter(range(x.size), lambda i:
            left(x.form, i) = left(y.form, i)
            AND right(x.form, x.size - i - 1) = right(y.form, x.size - i - 1))) > 0)),
    links AS (SELECT a, b FROM slips UNION ALL SELECT b, a FROM slips), {_COMPONENTS}
    SELECT issuer, bills, first(issuer) OVER (whole ORDER BY bills DESC, issuer) AS standard_issuer,
        count(*) OVER whole AS group_spellings, (sum(bills) OVER whole)::BIGINT AS group_bills
    FROM spellings JOIN components ON node = form WINDOW whole AS (PARTITION BY component)"""

REPEATED_RECEIPTS_SQL = f"""
    WITH RECURSIVE live AS (
        SELECT * REPLACE ({BILL_DATE} AS date) FROM bills WHERE deleted_at IS NULL),
    same_image AS (
        SELECT x.id AS a, y.id AS b FROM live x JOIN live y USING (bill_path)
        WHERE bill_path <> ''),
    same_header AS (
        SELECT x.id, y.id FROM live x JOIN live y USING (store_id, issuer, total_price, date)
        WHERE issuer NOT IN ('', 'unknown')),
    links AS (SELECT * FROM (FROM same_image UNION ALL FROM same_header) WHERE a <> b),
    {_COMPONENTS} {_BILL_GROUPS}"""

SIMILAR_BILLS_SQL = f"""
    WITH lines AS (
        SELECT *, count(*) OVER (PARTITION BY bill_id) AS size
        FROM (SELECT DISTINCT bill_id, name, total,
                  min(store_id) OVER (PARTITION BY bill_id) AS store_id
              FROM {CURRENT_ITEMS})
        WHERE name <> '' QUALIFY size >= 3)
    SELECT a.bill_id AS bill_a, b.bill_id AS bill_b, store_id,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM lines a JOIN lines b USING (store_id, name, total) WHERE a.bill_id < b.bill_id
    GROUP BY a.bill_id, b.bill_id, store_id, a.size, b.size
    HAVING count(*) * 10 >= (a.size + b.size - count(*)) * 7"""

SIMILAR_BILL_GROUPS_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT unnest([bill_a, bill_b]) AS a, unnest([bill_b, bill_a]) AS b
        FROM ({SIMILAR_BILLS_SQL})),
    {_COMPONENTS} {_BILL_GROUPS}"""
