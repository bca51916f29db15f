"""DuckDB SQL equivalents of the data quality checks, profiles and audits."""

from pyspark.sql.types import NumericType, StringType, StructField

from tillbook.operators.duckdb_sql import (
    BILL_DATE,
    COUNTED_ITEMS,
    CURRENT_ITEMS,
    DATE_TEXT,
    ELIGIBLE,
    ELIGIBLE_BILLS,
    EXPENSE_TYPE,
    HAS_DATE_TEXT,
    IS_COUNTED,
    ITEM_OBJECTS,
    ITEMS_JSON,
    LOAD_RANK,
    REPAIRED_DATES,
    bill_items_sql,
    bill_lines_sql,
    json_number_sql,
    json_text_sql,
)
from tillbook.schemas import BILL_SCHEMA

CLEANED_DATES_SQL = f"""
    SELECT id, {DATE_TEXT} AS date_text, {BILL_DATE} AS date
    FROM (SELECT * FROM bills WHERE {HAS_DATE_TEXT})"""

REPAIRED_DATES_SQL = f"""
    SELECT id, repaired_date,
        CASE WHEN repaired_date IS NULL THEN 'unreadable'
             WHEN repaired_date = {BILL_DATE} THEN 'same' ELSE 'repaired' END AS status
    FROM bills JOIN {REPAIRED_DATES} USING (id)"""

LABEL_USAGE_SQL = f"""
    SELECT label, {EXPENSE_TYPE} AS type, count(*) AS item_rows
    FROM (SELECT coalesce({json_text_sql("type")}, '') AS label
          FROM (SELECT unnest({ITEM_OBJECTS}) AS item FROM bills)
          WHERE json_type(item) = 'OBJECT')
    GROUP BY label"""

LABEL_SUGGESTIONS_SQL = f"""
    WITH objects AS (
        SELECT {json_text_sql("name")} AS name, {json_text_sql("type")} AS label, {EXPENSE_TYPE} AS type
        FROM (SELECT unnest({ITEM_OBJECTS}) AS item FROM bills)),
    usual AS (
        SELECT name, type AS vote FROM objects WHERE type <> 'none' AND name <> '' GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, type) = 1),
    voted AS (
        SELECT label, vote, count(vote) OVER (PARTITION BY label, vote) AS alike
        FROM objects LEFT JOIN usual USING (name) WHERE type = 'none' AND label <> '')
    SELECT label, count(*) AS item_rows, count(vote) AS votes,
        first(vote ORDER BY alike DESC, vote) AS suggested_type,
        max(alike) / nullif(votes, 0) AS agreement
    FROM voted GROUP BY label"""

RECLASSIFIED_SPEND_SQL = f"""
    SELECT store_id, i.type AS old_type, coalesce(e.type, i.type) AS new_type,
        count(*) AS item_rows, round(sum(total), 2) AS total
    FROM {bill_items_sql(ELIGIBLE_BILLS)} i LEFT JOIN extra_labels e USING (label) GROUP BY ALL"""

_BAD_NUMBER = " OR ".join(
    f"({json_text_sql(key)} <> '' AND {json_number_sql(key)} IS NULL)"
    for key in ("amount", "price", "total")
)

QUARANTINED_BILLS_SQL = f"""
    SELECT id, extract_timestamp, CASE
        WHEN store_id IS NULL THEN 'no_store'
        WHEN NOT {HAS_DATE_TEXT} THEN 'date_missing'
        WHEN {BILL_DATE} IS NULL THEN 'date_unreadable'
        WHEN coalesce(trim(items, ' '), '') = '' THEN 'items_missing'
        WHEN objects IS NULL OR list_contains(json_type({ITEMS_JSON}, '$[*]'), 'NULL')
            THEN 'items_malformed'
        WHEN len(list_filter(objects, lambda item: {_BAD_NUMBER})) > 0 THEN 'bad_number'
        WHEN items = '[]' AND total_price IS NULL THEN 'no_total' END AS reason
    FROM (SELECT *, {ITEM_OBJECTS} AS objects FROM bills_extracted) WHERE reason IS NOT NULL"""

INCONSISTENT_TOTALS_SQL = f"""
    WITH sums AS (SELECT id, sum(total) AS summed FROM {bill_lines_sql(ELIGIBLE_BILLS)} GROUP BY id)
    SELECT id, store_id,
        if(items = '[]', NULL, round(coalesce(summed, 0), 2)) AS items_total,
        if(items = '[]', NULL, round(coalesce(price, 0) - coalesce(summed, 0), 2)) AS items_gap,
        round(coalesce(total_price, 0) - (coalesce(price, 0) - coalesce(discount_price, 0)
            + coalesce(service_price, 0) + coalesce(transport_price, 0)
            + coalesce(vat_price, 0)), 2) AS header_gap
    FROM {ELIGIBLE_BILLS} LEFT JOIN sums USING (id)
    WHERE abs(items_gap) > 0.01 OR abs(header_gap) > 0.01"""


def _field_profile_sql(field: StructField) -> str:
    string_column = field.name if isinstance(field.dataType, StringType) else None
    numeric_column = field.name if isinstance(field.dataType, NumericType) else "NULL"
    empty_count_sql = (
        f"count(*) FILTER ({string_column} = '')" if string_column else "NULL"
    )
    return f"""
        SELECT '{field.name}' AS column_name, count(*) - count({field.name}) AS null_rows,
            count(DISTINCT {field.name}) AS distinct_values, ({empty_count_sql})::BIGINT AS empty_rows,
            max(length({string_column or "NULL::VARCHAR"})) AS max_length,
            min({numeric_column})::DOUBLE AS min_value, max({numeric_column})::DOUBLE AS max_value
        FROM bills"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _field_profile_sql(field) for field in BILL_SCHEMA
)

JSON_KEY_PROFILE_SQL = f"""
    WITH members AS (
        SELECT id, updated_at, json_keys(item) AS all_keys, unnest(all_keys) AS json_key,
            generate_subscripts(all_keys, 1) AS place, unnest(json_type(item, '$.*')) AS kind
        FROM (SELECT id, updated_at, unnest(json_extract({ITEMS_JSON}, '$[*]')) AS item
              FROM bills_extracted))
    SELECT json_key,
        CASE WHEN kind = 'VARCHAR' THEN 'string'
             WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             ELSE lower(kind) END AS json_type,
        count(*) AS objects, count(DISTINCT id) AS bills,
        min(updated_at) AS first_seen, max(updated_at) AS last_seen
    FROM members WHERE NOT list_contains(all_keys[place + 1:], json_key) GROUP BY ALL"""

EXTRACT_FUNNEL_SQL = f"""
    SELECT store_id, stage, count(*) AS bills,
        round(coalesce(sum(total_price), 0), 2) AS total_price
    FROM (
        SELECT coalesce(store_id, 0) AS store_id, total_price, CASE
            WHEN is_analyzed IS DISTINCT FROM 1 THEN 'not_analyzed'
            WHEN bill_path IS NULL THEN 'no_path'
            WHEN deleted_at IS NOT NULL THEN 'deleted'
            WHEN updated_at IS NULL THEN 'no_update_time'
            WHEN updated_at <= (SELECT max(updated_at) FROM bills_items) THEN 'not_after_mark'
            WHEN NOT {HAS_DATE_TEXT} THEN 'date_missing'
            WHEN {BILL_DATE} IS NULL THEN 'date_unreadable'
            WHEN issuer IS NULL OR issuer = 'unknown' THEN 'no_issuer'
            ELSE 'passed' END AS stage
        FROM bills)
    GROUP BY ALL"""

RECONCILIATION_SQL = f"""
    SELECT coalesce(id, loaded.bill_id) AS bill_id, updated_at AS source_updated_at,
        loaded_updated_at, coalesce(item_rows, 0) AS loaded_rows, CASE
            WHEN id IS NULL THEN 'warehouse_only'
            WHEN NOT coalesce({ELIGIBLE} AND updated_at IS NOT NULL, false)
                THEN if(item_rows > 0, 'withdrawn', 'not_eligible')
            WHEN item_rows IS NULL THEN 'not_loaded'
            WHEN updated_at > loaded_updated_at THEN 'outdated'
            WHEN updated_at < loaded_updated_at THEN 'ahead'
            ELSE 'in_sync' END AS status
    FROM bills FULL JOIN (
        SELECT bill_id, max(updated_at) AS loaded_updated_at, count(*) AS item_rows
        FROM bills_items GROUP BY bill_id) loaded ON id = loaded.bill_id"""

RUN_SUMMARIES_SQL = """
    WITH loads AS (
        SELECT transform_timestamp, count(*) AS n, count(*) - count(date) AS undated,
            max(updated_at) AS changed_at,
            max(max(updated_at)) OVER (PARTITION BY bill_id ORDER BY transform_timestamp
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known_until
        FROM bills_items GROUP BY bill_id, transform_timestamp)
    SELECT transform_timestamp, sum(n)::BIGINT AS item_rows, sum(undated)::BIGINT AS undated_rows,
        count(*) FILTER (known_until IS NULL) AS new_bills,
        count(*) FILTER (changed_at > known_until) AS edited_bills,
        count(*) FILTER (changed_at <= known_until) AS reloaded_bills,
        max(max(changed_at)) OVER (ORDER BY transform_timestamp) AS mark_after,
        lag(transform_timestamp) OVER (ORDER BY transform_timestamp) AS previous_run
    FROM loads GROUP BY transform_timestamp"""

OVERCOUNTS_SQL = f"""
    SELECT store_id, date, count(*) FILTER (superseded) AS superseded_rows,
        count(DISTINCT bill_id) FILTER (superseded) AS superseded_bills,
        round(sum(total) FILTER (superseded), 2) AS overcount,
        round(sum(total), 2) AS reported_total,
        round(coalesce(sum(total) FILTER (NOT superseded), 0), 2) AS current_total
    FROM (SELECT *, {LOAD_RANK} > 1 AS superseded FROM bills_items)
    WHERE {IS_COUNTED} GROUP BY ALL HAVING bool_or(superseded)"""

RESTATEMENTS_SQL = f"""
    WITH judged AS (
        SELECT store_id, month, total, transform_timestamp,
            month + INTERVAL 1 MONTH + INTERVAL 9 DAY AS closes_at,
            (SELECT min(o.transform_timestamp) FROM bills_items o
             WHERE o.bill_id = i.bill_id AND (o.updated_at > i.updated_at OR (
                 o.updated_at = i.updated_at AND o.transform_timestamp > i.transform_timestamp)))
                AS superseded_at
        FROM {COUNTED_ITEMS} i),
    sums AS (
        SELECT store_id, month, sum(total) FILTER (superseded_at IS NULL) AS at_end,
            sum(total) FILTER (transform_timestamp < closes_at
                AND coalesce(superseded_at >= closes_at, true)) AS at_close
        FROM judged GROUP BY ALL)
    SELECT store_id, month, round(coalesce(at_close, 0), 2) AS closed_total,
        round(coalesce(at_end, 0), 2) AS final_total,
        round(coalesce(at_end, 0) - coalesce(at_close, 0), 2) AS restated
    FROM sums WHERE coalesce(at_close, at_end) IS NOT NULL"""

MONETARY_UNIT_SAMPLE_SQL = f"""
    WITH laid_out AS (
        SELECT *, (sum(cents) OVER (ORDER BY id))::BIGINT AS running_cents
        FROM (SELECT id, store_id, round(total_price * 100)::BIGINT AS cents FROM {ELIGIBLE_BILLS})
        WHERE cents > 0)
    SELECT *, (running_cents + 5000000 - 1234567) // 5000000
        - (running_cents - cents + 5000000 - 1234567) // 5000000 AS hits
    FROM laid_out WHERE hits > 0"""

DECIMAL_SLIPS_SQL = f"""
    SELECT bill_id, store_id, name, unit, total, price, median(price) OVER product AS usual_price,
        if(price > usual_price, price / 100, price * 100) AS repaired_price
    FROM {CURRENT_ITEMS} WHERE price > 0 AND name <> '' AND name IS DISTINCT FROM issuer
    WINDOW product AS (PARTITION BY name, unit)
    QUALIFY count(*) OVER product >= 5
        AND repaired_price BETWEEN usual_price / 2 AND usual_price * 2"""

CORRECTION_BRIDGE_SQL = f"""
    WITH reported AS (
        SELECT store_id, date_trunc('month', date)::DATE AS month, total, bill_id, is_current
        FROM (SELECT *, {LOAD_RANK} = 1 AS is_current FROM bills_items) WHERE {IS_COUNTED}),
    live AS (
        SELECT * FROM reported
        WHERE is_current AND bill_id NOT IN (SELECT id FROM bills WHERE deleted_at IS NOT NULL)),
    states AS (
        SELECT store_id, month, coalesce(sum(COLUMNS('^as_')), 0) FROM (
            SELECT store_id, month, total AS as_reported FROM reported
            UNION ALL BY NAME
            SELECT store_id, month, total AS as_current FROM reported WHERE is_current
            UNION ALL BY NAME
            SELECT store_id, month, total AS as_live FROM live
            UNION ALL BY NAME
            SELECT store_id, total AS as_dated,
                if(year(month) < 2400, month, month - INTERVAL 543 YEAR)::DATE AS month
            FROM live)
        GROUP BY store_id, month)
    SELECT store_id, month, round(as_reported, 2) AS reported_total,
        round(as_current - as_reported, 2) AS superseded, round(as_live - as_current, 2) AS deleted,
        round(as_dated - as_live, 2) AS redated, round(as_dated, 2) AS corrected_total
    FROM states"""
