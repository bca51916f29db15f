"""DuckDB SQL queries that reproduce the results of the batch jobs."""

from tillbook.operators.duckdb_sql import (
    CHANGED_BILLS,
    CURRENT_ITEMS,
    DATE_TEXT,
    ELIGIBLE_BILLS,
    HAS_DATE_TEXT,
    IS_COUNTED,
    ITEM_COLUMNS,
    LANDED_VERSIONS,
    WATERMARK,
    LATEST_LANDED,
    REPAIRED_DATES,
    TYPE_SUMS,
    bill_items_sql,
    bill_lines_sql,
    daily_outcome_sql,
)

PENDING_BILLS_SQL = f"""
    SELECT {WATERMARK} AS high_water_mark,
        count(*) FILTER (updated_at > {WATERMARK}) AS pending_bills,
        count(*) FILTER (updated_at = {WATERMARK}) AS tied_bills
    FROM {ELIGIBLE_BILLS}"""

CHANGED_BILLS_SQL = f"SELECT * FROM {CHANGED_BILLS}"

LANDED_ITEMS_SQL = (
    f"SELECT {ITEM_COLUMNS}, extract_timestamp FROM {bill_items_sql('bills_extracted')}"
)

_LEGACY_BILLS = """(
    SELECT id, store_id, bill_path, type, date, '' AS issuer, items,
        COLUMNS('price$')::DOUBLE, is_analyzed, COLUMNS('_at$')::TIMESTAMP,
        extracted_timestamp::TIMESTAMP AS extract_timestamp
    FROM bills_extracted_legacy)"""

LEGACY_ITEMS_SQL = (
    f"SELECT {ITEM_COLUMNS}, extract_timestamp FROM {bill_items_sql(_LEGACY_BILLS)}"
)

DAILY_OUTCOME_SQL = daily_outcome_sql("bills_items")

INCREMENTAL_OUTCOME_SQL = daily_outcome_sql(bill_items_sql(CHANGED_BILLS))

CONFIGURED_OUTCOME_SQL = daily_outcome_sql(
    f"""(SELECT i.* REPLACE (repaired_date AS date, coalesce(e.type, i.type) AS type)
         FROM {bill_items_sql(CHANGED_BILLS)} i JOIN {REPAIRED_DATES} USING (id)
         LEFT JOIN extra_labels e ON e.label = coalesce(i.label, ''))"""
)

_LAST_KNOWN_STATES = f"""(
    SELECT * FROM (SELECT *, 1 AS layout FROM bills_extracted
                   UNION ALL SELECT *, 2 FROM {_LEGACY_BILLS})
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC, extract_timestamp DESC, layout,
            items DESC, date DESC, store_id DESC, total_price DESC) = 1)"""

REBUILT_OUTCOME_SQL = daily_outcome_sql(bill_items_sql(_LAST_KNOWN_STATES))

DESCRIBED_FACTS_SQL = """
    WITH batches AS (
        SELECT *, if(transform_timestamp < '2021-01-01', 1, 2) AS batch FROM bills_items),
    met AS (
        SELECT *, min(batch) OVER (PARTITION BY issuer) AS issuer_batch,
            min(batch) OVER (PARTITION BY name, unit) AS product_batch
        FROM batches)
    SELECT batch, bill_id, store_id, date,
        dense_rank() OVER (ORDER BY issuer_batch, issuer NULLS FIRST) AS issuer_key, issuer,
        dense_rank() OVER (ORDER BY product_batch, name NULLS FIRST, unit) AS product_key,
        name, unit, type, amount, price, total, updated_at
    FROM met"""

_FULL_LOAD = (
    f"(SELECT * FROM {ELIGIBLE_BILLS} WHERE updated_at > TIMESTAMP '0001-01-01')"
)

FULL_LOAD_OUTCOME_SQL = daily_outcome_sql(bill_items_sql(_FULL_LOAD))

SCHEDULED_OUTCOME_SQL = f"""
    SELECT CASE WHEN updated_at < '2021-07-01' THEN 1 WHEN updated_at < '2021-10-01' THEN 2
                ELSE 3 END AS run_no,
        store_id, date, {TYPE_SUMS}
    FROM {bill_items_sql(_FULL_LOAD)} WHERE {IS_COUNTED} GROUP BY ALL"""

CONTROL_TOTALS_SQL = f"""
    WITH items AS (
        SELECT store_id, count(*) AS item_rows, round(sum(total), 2) AS item_total
        FROM (SELECT store_id, total FROM bills_items
              UNION ALL SELECT store_id, total FROM {bill_items_sql(CHANGED_BILLS)})
        GROUP BY store_id)
    SELECT items.*, count(outcome.date) AS outcome_rows,
        round(coalesce(sum(outcome.total), 0), 2) AS outcome_total
    FROM items LEFT JOIN ({INCREMENTAL_OUTCOME_SQL}) outcome USING (store_id) GROUP BY ALL"""

RECORD_ITEMS_SQL = f"""
    SELECT * REPLACE ({DATE_TEXT} AS date)
    FROM (SELECT {ITEM_COLUMNS} FROM {bill_lines_sql(CHANGED_BILLS)} WHERE {HAS_DATE_TEXT})"""

LOADED_ITEMS_SQL = "SELECT * FROM bills_items"

OUTCOME_PER_RUN_SQL = f"""
    SELECT store_id, date, {TYPE_SUMS}, transform_timestamp AS process_timestamp
    FROM bills_items WHERE {IS_COUNTED} GROUP BY ALL"""

MERGED_LAYOUTS_SQL = f"""
    SELECT *, 'current' AS layout FROM bills_extracted
    UNION ALL SELECT * REPLACE (NULL AS issuer), 'legacy' FROM {_LEGACY_BILLS}"""

LATEST_STATES_SQL = f"""
    SELECT * FROM {LATEST_LANDED} JOIN (
        SELECT id, count(*) AS landed_rows, count(DISTINCT updated_at) AS versions
        FROM bills_extracted GROUP BY id) USING (id)"""

VERSION_HISTORY_SQL = f"""
    WITH starts AS (
        SELECT *, json_array(store_id, date, issuer, items, total_price + 0)::VARCHAR AS content
        FROM {LANDED_VERSIONS}
        QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY updated_at))
    SELECT id, (row_number() OVER bill)::INT AS version_no, updated_at AS valid_from,
        lead(updated_at) OVER bill AS valid_to, store_id, date, issuer, total_price
    FROM starts WINDOW bill AS (PARTITION BY id ORDER BY updated_at)"""

ITEM_CHANGES_SQL = f"""
    WITH versions AS (
        SELECT *, lag(updated_at) OVER bill AS previous_at, lead(updated_at) OVER bill AS next_at
        FROM {LANDED_VERSIONS} WINDOW bill AS (PARTITION BY id ORDER BY updated_at)),
    sums AS (
        SELECT bill_id, updated_at, previous_at, next_at, coalesce(name, '') AS name,
            round(sum(amount), 2) AS amount, round(sum(total), 2) AS total
        FROM {bill_lines_sql("versions")} GROUP BY 1, 2, 3, 4, 5),
    earlier AS (
        SELECT bill_id, next_at AS updated_at, name, amount AS old_amount, total AS old_total
        FROM sums WHERE next_at IS NOT NULL),
    later AS (
        SELECT bill_id, updated_at, name, amount AS new_amount, total AS new_total
        FROM sums WHERE previous_at IS NOT NULL)
    SELECT bill_id, updated_at, name,
        CASE WHEN old_total IS NULL THEN 'added' WHEN new_total IS NULL THEN 'removed'
             ELSE 'changed' END AS change,
        old_amount, old_total, new_amount, new_total
    FROM earlier FULL JOIN later USING (bill_id, updated_at, name)
    WHERE old_amount IS DISTINCT FROM new_amount OR old_total IS DISTINCT FROM new_total"""

_NOT_YET_LOADED = """NOT EXISTS (
    SELECT 1 FROM bills_items i WHERE i.bill_id = b.id AND i.updated_at >= b.updated_at)"""

UPSERTED_ITEMS_SQL = f"""
    WITH newer AS (SELECT * FROM {LATEST_LANDED} b WHERE {_NOT_YET_LOADED})
    SELECT {ITEM_COLUMNS} FROM bills_items WHERE bill_id NOT IN (SELECT id FROM newer)
    UNION ALL SELECT {ITEM_COLUMNS} FROM {bill_items_sql("newer")}"""

CURRENT_ITEMS_SQL = f"SELECT * FROM {CURRENT_ITEMS}"

PURGE_CORRECTIONS_SQL = daily_outcome_sql(
    """(SELECT * REPLACE (-total AS total) FROM bills_items
        WHERE bill_id IN (SELECT id FROM bills WHERE deleted_at IS NOT NULL))"""
)

MISSED_ITEMS_SQL = f"""
    WITH missed AS (
        SELECT * FROM {ELIGIBLE_BILLS} b
        WHERE updated_at <= (SELECT max(updated_at) FROM bills_items) AND {_NOT_YET_LOADED})
    SELECT {ITEM_COLUMNS} FROM {bill_items_sql("missed")}"""

MERGED_OUTCOME_SQL = f"""
    WITH added AS (SELECT {ITEM_COLUMNS} FROM {bill_items_sql(CHANGED_BILLS)}),
    everything AS (
        SELECT {ITEM_COLUMNS},
            if(bill_id IN (SELECT id FROM {CHANGED_BILLS}), 'out', 'stays') AS fate
        FROM bills_items UNION ALL SELECT *, 'in' FROM added),
    changes AS (
        SELECT store_id, date,
            CASE WHEN bool_and(fate = 'in') THEN 'inserted'
                 WHEN bool_and(fate = 'stays') THEN 'kept' ELSE 'updated' END AS change
        FROM everything WHERE {IS_COUNTED} GROUP BY ALL)
    SELECT * FROM ({daily_outcome_sql("(SELECT * FROM everything WHERE fate <> 'out')")})
    JOIN changes USING (store_id, date)"""

BACKFILLED_OUTCOME_SQL = f"""
    SELECT * FROM ({DAILY_OUTCOME_SQL}) WHERE date NOT BETWEEN '2021-05-01' AND '2021-06-30'
    UNION ALL SELECT * FROM ({daily_outcome_sql(bill_items_sql(ELIGIBLE_BILLS))})
    WHERE date BETWEEN '2021-05-01' AND '2021-06-30'"""
