-- Feed keys missing from the catalog (case-insensitive, trailing spaces ignored), numbered after the largest id.
WITH req AS (
    SELECT DISTINCT symbol, exchange, interval FROM feed_bars
),
firsts AS (
    SELECT symbol, exchange, interval, lower(rtrim(symbol)) AS ks, lower(rtrim(exchange)) AS ke,
           lower(rtrim(interval)) AS ki,
           row_number() OVER (PARTITION BY lower(rtrim(symbol)), lower(rtrim(exchange)), lower(rtrim(interval))
                              ORDER BY symbol, exchange, interval) AS r
    FROM req
),
known AS (
    SELECT DISTINCT lower(rtrim(symbol)) AS ks, lower(rtrim(exchange)) AS ke, lower(rtrim(interval)) AS ki
    FROM series
),
fresh AS (
    SELECT f.symbol, f.exchange, f.interval
    FROM firsts f
    WHERE f.r = 1 AND NOT EXISTS (
        SELECT 1 FROM known k WHERE k.ks = f.ks AND k.ke = f.ke AND k.ki = f.ki)
)
SELECT CAST((SELECT coalesce(max(series_id), 0) FROM series)
            + row_number() OVER (ORDER BY symbol, exchange, interval) AS BIGINT) AS series_id,
       symbol AS name, symbol, exchange, interval, true AS is_active, CAST(3 AS INTEGER) AS retry_max,
       TIMESTAMP '2024-07-01 00:00:00' AS created_at
FROM fresh
