"""DuckDB reference query for price levels, the only model with an exact expected result."""

_ITERATION_CTES = ",".join(f"""
    product_{iteration} AS MATERIALIZED (
        SELECT * REPLACE (avg(value - effect) OVER (PARTITION BY name, unit) AS effect)
        FROM issuer_{iteration - 1}),
    issuer_{iteration} AS MATERIALIZED (
        SELECT * REPLACE (avg(value - effect) OVER (PARTITION BY issuer) AS effect)
        FROM product_{iteration})""" for iteration in range(1, 11))

PRICE_LEVELS_SQL = f"""
    WITH issuer_0 AS (
        SELECT issuer, name, unit, ln(price) AS value, 0.0::DOUBLE AS effect FROM bills_items
        WHERE price > 0 AND name <> '' AND issuer NOT IN ('', 'unknown')), {_ITERATION_CTES}
    SELECT issuer, count(*) AS item_rows, count(DISTINCT (name, unit)) AS products,
        exp(min(effect)) AS price_level
    FROM issuer_10 GROUP BY issuer"""
