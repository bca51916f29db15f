"""DuckDB SQL equivalents of the exact (non-approximate) reports."""

from tillbook.operators.duckdb_sql import (
    BILL_DATE,
    COUNTED_ITEMS,
    CURRENT_ITEMS,
    ELIGIBLE_BILLS,
    IS_COUNTED,
    REPAIRED_DATES,
    TYPE_SUMS,
    bill_lines_sql,
)

PERIOD_STATEMENT_SQL = f"""
    SELECT CASE grouping(store_id, year, month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'store' ELSE 'all' END AS level,
        store_id, year, month, {TYPE_SUMS}, count(DISTINCT bill_id) AS bills
    FROM (SELECT *, year(date)::INT AS year, month(date)::INT AS month FROM bills_items)
    WHERE {IS_COUNTED} GROUP BY ROLLUP (store_id, year, month) HAVING count(*) > 0"""

ROLLING_CALENDAR_SQL = f"""
    WITH spent AS (
        SELECT store_id, date, sum(total) AS spend FROM {COUNTED_ITEMS}
        WHERE date BETWEEN '2020-01-01' AND '2021-12-31' GROUP BY ALL),
    days AS (
        SELECT store_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM spent GROUP BY store_id),
    calendar AS (
        SELECT store_id, date, coalesce(spend, 0) AS spend
        FROM days LEFT JOIN spent USING (store_id, date))
    SELECT store_id, date, round(spend, 2) AS total,
        round(sum(spend) OVER (store ROWS 6 PRECEDING), 2) AS total_7d,
        round(sum(spend) OVER (store ROWS 29 PRECEDING), 2) AS total_30d,
        round(sum(spend) OVER (store ROWS day(date) - 1 PRECEDING), 2) AS month_to_date
    FROM calendar WINDOW store AS (PARTITION BY store_id ORDER BY date)"""

EXPENSE_MIX_SQL = f"""
    WITH monthly AS (
        SELECT store_id, month, type, round(sum(total), 2) AS spend
        FROM {COUNTED_ITEMS} GROUP BY ALL),
    shares AS (
        SELECT m.*, p.spend AS previous_spend,
            m.spend / nullif(greatest(round(sum(m.spend) OVER whole, 2), 0), 0) AS share
        FROM monthly m LEFT JOIN monthly p
            ON p.store_id = m.store_id AND p.type = m.type AND p.month = m.month - INTERVAL 1 MONTH
        WINDOW whole AS (PARTITION BY m.store_id, m.month))
    SELECT *, median(share) OVER (PARTITION BY month, type) AS peer_share FROM shares"""

_CURRENT_BY_REAL_MONTH = f"""(
    SELECT *, make_date(CASE WHEN year(date) < 100 THEN year(date) + 1957
        WHEN year(date) >= 2400 THEN year(date) - 543 ELSE year(date) END, month(date), 1) AS month
    FROM {CURRENT_ITEMS} WHERE {IS_COUNTED})"""

_STREAKS = """
    WITH monthly AS (
        SELECT store_id, issuer, type, month, round(sum(total), 2) AS spend,
            round(spend * 100)::BIGINT AS cents
        FROM {items} GROUP BY 1, 2, 3, 4 HAVING spend > 0),
    breaks AS (
        SELECT *, if(lag(month) OVER series = month - INTERVAL 1 MONTH
            AND abs(cents - lag(cents) OVER series) * 10 <= lag(cents) OVER series, 0, 1) AS starts
        FROM monthly WINDOW series AS (PARTITION BY store_id, issuer, type ORDER BY month)),
    streaks AS (
        SELECT *, sum(starts) OVER (PARTITION BY store_id, issuer, type ORDER BY month) AS streak
        FROM breaks)
    SELECT store_id, issuer, type, min(month) AS first_month, max(month) AS last_month,
        count(*)::INT AS months, avg(spend) AS mean_spend
    FROM streaks GROUP BY store_id, issuer, type, streak HAVING count(*) >= 3"""

RECURRING_PAYMENTS_SQL = _STREAKS.format(items=COUNTED_ITEMS)

MISSING_PAYMENTS_SQL = f"""
    WITH latest AS {_CURRENT_BY_REAL_MONTH},
    paid AS (
        SELECT store_id, issuer, type, month FROM latest
        GROUP BY ALL HAVING round(sum(total), 2) > 0),
    active AS (
        SELECT store_id, max(month) AS until FROM latest WHERE month <= updated_at GROUP BY ALL),
    ends AS (
        SELECT *, (SELECT min(p.month) FROM paid p WHERE p.month > s.last_month
                AND p.store_id = s.store_id AND p.issuer = s.issuer AND p.type = s.type)
                AS next_paid_month
        FROM ({_STREAKS.format(items="latest")}) s),
    later AS (
        SELECT *, unnest(range(last_month, until, INTERVAL 1 MONTH))::DATE AS month
        FROM ends JOIN active USING (store_id))
    SELECT store_id, issuer, type, month, months AS steady_months, mean_spend AS expected_spend,
        next_paid_month
    FROM later WHERE month > last_month AND coalesce(month < next_paid_month, true)"""

SPEND_SPIKES_SQL = f"""
    WITH daily AS (
        SELECT store_id, date, round(sum(total), 2) AS total FROM {COUNTED_ITEMS} GROUP BY ALL)
    SELECT d.store_id, d.date, d.total, count(*)::INT AS history_days, avg(h.total) AS history_mean,
        stddev_samp(h.total) AS history_sd, (d.total - history_mean) / history_sd AS score
    FROM daily d JOIN daily h
        ON h.store_id = d.store_id AND h.date BETWEEN d.date - 90 AND d.date - 1
    GROUP BY 1, 2, 3 HAVING count(*) >= 8 AND min(h.total) < max(h.total) AND score > 3"""

VAT_SUMMARY_SQL = f"""
    SELECT store_id, month, count(*) AS bills, count(*) FILTER (vat_price > 0) AS vat_bills,
        round(sum(COLUMNS('price$')), 2),
        round(sum(if(vat_price > 0, total_price - vat_price, 0)), 2) AS vat_base
    FROM (SELECT ifnull(COLUMNS('store_id|price$'), 0),
              date_trunc('month', {BILL_DATE})::DATE AS month
          FROM {ELIGIBLE_BILLS})
    WHERE month IS NOT NULL GROUP BY store_id, month"""

ENTRY_DELAYS_SQL = f"""
    SELECT * EXCLUDE (delays), delays[(len(delays) + 1) // 2]::INT AS median_days,
        delays[(9 * len(delays) + 9) // 10]::INT AS p90_days
    FROM (
        SELECT store_id, count(*) AS bills, count(*) FILTER (delay < 0) AS future_dated,
            count(*) FILTER (delay > 7) AS late_bills,
            list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
        FROM (SELECT *, created_at::DATE - {BILL_DATE} AS delay FROM bills)
        WHERE deleted_at IS NULL AND store_id IS NOT NULL AND delay IS NOT NULL
        GROUP BY store_id)"""

COHORT_RETENTION_SQL = """
    WITH active AS (
        SELECT store_id, date_trunc('month', updated_at)::DATE AS month FROM bills_items
        UNION SELECT store_id, date_trunc('month', updated_at)::DATE FROM bills_extracted),
    cohorts AS (
        SELECT store_id, min(month) AS cohort_month,
            count(*) OVER (PARTITION BY min(month)) AS cohort_stores
        FROM active WHERE store_id <> 0 GROUP BY store_id)
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
        count(*) AS active_stores, cohort_stores, count(*) / cohort_stores AS retention
    FROM active JOIN cohorts USING (store_id) GROUP BY cohort_month, months_since, cohort_stores"""


def _to_cents_sql(amount: str) -> str:
    return f"round(coalesce({amount}, 0) * 100)::HUGEINT"


ALLOCATED_CHARGES_SQL = f"""
    WITH lines AS (
        SELECT bill_id, line_no, name, type, {_to_cents_sql("total")} AS total_cents, charge
        FROM {bill_lines_sql(ELIGIBLE_BILLS)} JOIN (
            SELECT id, if(items = '[]', 0, {_to_cents_sql("service_price")} + {_to_cents_sql("transport_price")}
                + {_to_cents_sql("vat_price")} - {_to_cents_sql("discount_price")}) AS charge
            FROM bills) USING (id)),
    weighed AS (
        SELECT *, if(max(total_cents) OVER (PARTITION BY bill_id) > 0, greatest(total_cents, 0), 1)
            AS weight
        FROM lines),
    divided AS (
        SELECT *, abs(charge) * weight // sum(weight) OVER bill AS whole,
            abs(charge) * weight % sum(weight) OVER bill AS remainder
        FROM weighed WINDOW bill AS (PARTITION BY bill_id))
    SELECT bill_id, line_no, name, type, total_cents::BIGINT AS total_cents,
        (sign(charge) * (whole + (row_number() OVER (bill ORDER BY remainder DESC, line_no)
            <= abs(charge) - sum(whole) OVER bill)::INT))::BIGINT AS charge_cents
    FROM divided WINDOW bill AS (PARTITION BY bill_id)"""

TOP_ISSUERS_SQL = f"""
    WITH shares AS (
        SELECT *, spend / sum(spend) OVER (PARTITION BY store_id) AS share
        FROM (SELECT store_id, issuer, round(sum(total), 2) AS spend,
                  count(DISTINCT bill_id) AS bills
              FROM {COUNTED_ITEMS} GROUP BY ALL)
        WHERE spend > 0)
    SELECT store_id, (row_number() OVER (store ORDER BY spend DESC, issuer))::INT AS rank,
        issuer, spend, bills, share, sum(share * share) OVER store AS concentration
    FROM shares WINDOW store AS (PARTITION BY store_id) QUALIFY rank <= 5"""

ABC_CLASSES_SQL = """
    WITH names AS (
        SELECT store_id, name, round(sum(total), 2) AS spend, round(spend * 100)::BIGINT AS cents
        FROM bills_items WHERE name <> '' GROUP BY 1, 2 HAVING spend > 0)
    SELECT store_id, name, spend, (row_number() OVER ranks)::INT AS rank,
        sum(cents) OVER ranks / sum(cents) OVER store AS cumulative_share,
        CASE WHEN (sum(cents) OVER ranks - cents) * 100 < sum(cents) OVER store * 80 THEN 'A'
             WHEN (sum(cents) OVER ranks - cents) * 100 < sum(cents) OVER store * 95 THEN 'B'
             ELSE 'C' END AS abc_class
    FROM names
    WINDOW store AS (PARTITION BY store_id),
        ranks AS (PARTITION BY store_id ORDER BY spend DESC, name)"""

RESTOCK_INTERVALS_SQL = """
    WITH gaps AS (
        SELECT store_id, name, date,
            date - lag(date) OVER (PARTITION BY store_id, name ORDER BY date) AS gap
        FROM bills_items
        WHERE type IN ('inventory', 'material') AND name <> '' AND amount > 0
            AND date <= updated_at::DATE
        GROUP BY store_id, name, date)
    SELECT store_id, name, count(*)::INT AS purchase_days, max(date) AS last_date,
        quantile_disc(gap, 0.5)::INT AS median_gap_days, last_date + median_gap_days AS next_due
    FROM gaps GROUP BY store_id, name HAVING count(*) >= 4"""

FREQUENT_ITEM_PAIRS_SQL = """
    WITH lines AS (
        SELECT bill_id, name, count(*) OVER (PARTITION BY name) AS alone
        FROM bills_items WHERE name <> '' GROUP BY bill_id, name)
    SELECT a.name AS name_a, b.name AS name_b, count(*) AS bills,
        a.alone AS bills_a, b.alone AS bills_b,
        count(*) * (SELECT count(DISTINCT bill_id) FROM lines) / (a.alone * b.alone) AS lift
    FROM lines a JOIN lines b ON a.bill_id = b.bill_id AND a.name < b.name
    GROUP BY a.name, b.name, a.alone, b.alone HAVING count(*) >= 5"""

MARKET_PRICES_SQL = f"""
    SELECT name, unit, month, count(*) AS item_rows, count(DISTINCT store_id) AS stores,
        quantile_cont(price, 0.25) AS p25_price, quantile_cont(price, 0.5) AS median_price,
        quantile_cont(price, 0.75) AS p75_price, min(price) AS min_price,
        first(issuer ORDER BY price, issuer) AS cheapest_issuer
    FROM {COUNTED_ITEMS} WHERE name <> '' AND price > 0 AND amount > 0
    GROUP BY name, unit, month HAVING stores >= 3"""

PRICE_CHANGES_SQL = f"""
    SELECT *, lag(date) OVER series AS previous_date, lag(price) OVER series AS previous_price,
        price / previous_price AS price_ratio
    FROM (SELECT store_id, issuer, name, unit, date, max(price) AS price
          FROM {COUNTED_ITEMS} WHERE name <> '' AND price > 0 GROUP BY ALL)
    WINDOW series AS (PARTITION BY store_id, issuer, name, unit ORDER BY date)
    QUALIFY price <> previous_price"""

PRICE_AND_VOLUME_INDICES_SQL = """
    WITH monthly AS (
        SELECT store_id, name, unit, date_trunc('month', date)::DATE AS month,
            sum(amount) AS quantity, sum(total) AS spend
        FROM bills_items WHERE name <> '' AND amount > 0 AND total > 0 GROUP BY ALL)
    SELECT store_id, m.month, count(*) AS products, sum(p.spend) AS previous_spend,
        sum(m.spend) AS current_spend,
        sum(m.quantity * p.spend / p.quantity) AS spend_at_old_prices,
        current_spend / spend_at_old_prices AS price_index,
        spend_at_old_prices / previous_spend AS volume_index
    FROM monthly m JOIN monthly p USING (store_id, name, unit)
    WHERE p.month = m.month - INTERVAL 1 MONTH GROUP BY store_id, m.month"""

CHAINED_PRICE_INDEX_SQL = f"""
    WITH offers AS (
        SELECT type, issuer, name, unit, month, exp(avg(ln(price))) AS price
        FROM {_CURRENT_BY_REAL_MONTH} WHERE name <> '' AND price > 0 GROUP BY ALL),
    ratios AS (
        SELECT type, month, m.price / p.price AS ratio, round(ratio, 9) BETWEEN 0.25 AND 4 AS usable
        FROM offers m
        LEFT JOIN (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM offers) p
            USING (type, issuer, name, unit, month)),
    links AS (
        SELECT type, month, count(*) FILTER (usable) AS matched_offers,
            count(*) FILTER (NOT usable) AS misread_offers,
            exp(avg(ln(ratio)) FILTER (usable)) AS change, matched_offers < 10 AS is_thin
        FROM ratios GROUP BY type, month),
    bases AS (
        SELECT type, (min(month) - INTERVAL 1 MONTH)::DATE AS base_month
        FROM links WHERE NOT is_thin GROUP BY type)
    SELECT *, if(month >= base_month,
        product(if(is_thin, 1, change)) OVER (PARTITION BY type ORDER BY month), NULL) price_index
    FROM links LEFT JOIN bases USING (type)"""

JOURNAL_POSTINGS_SQL = f"""
    WITH charged AS (SELECT * FROM {ELIGIBLE_BILLS} WHERE items IS DISTINCT FROM '[]'),
    accounts AS (
        SELECT id, type AS account, round(sum(total ORDER BY line_no), 2) AS amount
        FROM {bill_lines_sql(ELIGIBLE_BILLS)} GROUP BY ALL
        UNION ALL SELECT id, 'service', round(service_price, 2) FROM charged
        UNION ALL SELECT id, 'transport', round(transport_price, 2) FROM charged
        UNION ALL SELECT id, 'vat', round(vat_price, 2) FROM charged
        UNION ALL SELECT id, 'discount', round(-discount_price, 2) FROM charged
        UNION ALL SELECT id, 'paid', round(-total_price, 2) FROM {ELIGIBLE_BILLS}),
    balanced AS (
        SELECT * FROM accounts
        UNION ALL SELECT id, 'difference', round(-sum(amount), 2) FROM accounts GROUP BY id)
    SELECT id AS bill_id, account, coalesce(store_id, 0) AS store_id, repaired_date AS date,
        coalesce(issuer, '') AS issuer, amount
    FROM balanced JOIN bills USING (id) JOIN {REPAIRED_DATES} USING (id) WHERE amount <> 0"""
