"""DuckDB reference queries for each streaming job's output after all input is processed."""

from tillbook.operators.duckdb_sql import (
    ITEM_COLUMNS,
    LATEST_LANDED,
    bill_items_sql,
    daily_outcome_sql,
)

STREAMED_ITEMS_SQL = (
    f"SELECT {ITEM_COLUMNS}, extract_timestamp FROM {bill_items_sql('bills_extracted')}"
)

LATEST_ITEMS_SQL = (
    f"SELECT {ITEM_COLUMNS}, extract_timestamp FROM {bill_items_sql(LATEST_LANDED)}"
)

STREAMED_OUTCOME_SQL = daily_outcome_sql(bill_items_sql("bills_extracted"))

REVISED_OUTCOME_SQL = daily_outcome_sql(bill_items_sql(LATEST_LANDED))

DEDUPLICATED_BILLS_SQL = (
    "SELECT DISTINCT * EXCLUDE (extract_timestamp) FROM bills_extracted"
)

LAG_WINDOWS_SQL = """
    SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS landed_rows,
        count(*) FILTER (seconds > 172800) AS late_rows, max(seconds) AS max_lag_seconds
    FROM (
        SELECT time_bucket(INTERVAL 6 HOUR, updated_at) - to_hours(unnest([0, 6, 12, 18]))
                AS window_start,
            floor((epoch_us(extract_timestamp) - epoch_us(updated_at)) / 1e6)::BIGINT AS seconds
        FROM bills_extracted)
    GROUP BY window_start"""

UPLOAD_SESSIONS_SQL = """
    WITH breaks AS (
        SELECT *, if(created_at <= INTERVAL 30 MINUTE
            + lag(created_at) OVER (PARTITION BY store_id ORDER BY created_at), 0, 1) AS is_start
        FROM bills WHERE store_id IS NOT NULL AND created_at IS NOT NULL)
    SELECT store_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS bills,
        round(coalesce(sum(total_price), 0), 2) AS total_price
    FROM (SELECT *, sum(is_start) OVER (PARTITION BY store_id ORDER BY created_at) AS sitting
          FROM breaks)
    GROUP BY store_id, sitting"""

SPEND_LIMIT_ALERTS_SQL = """
    WITH running AS (
        SELECT store_id, date_trunc('month', created_at)::DATE AS month, id AS bill_id,
            created_at AS crossed_at, round(sum(total_price) OVER so_far, 2) AS spend,
            count(*) OVER so_far AS bills
        FROM bills
        WHERE deleted_at IS NULL AND store_id IS NOT NULL AND created_at IS NOT NULL
            AND total_price > 0
        WINDOW so_far AS (
            PARTITION BY store_id, date_trunc('month', created_at) ORDER BY created_at, id))
    SELECT * FROM running WHERE spend >= 20000
    QUALIFY row_number() OVER (PARTITION BY store_id, month ORDER BY bills) = 1"""
