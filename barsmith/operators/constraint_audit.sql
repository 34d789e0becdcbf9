-- Rows of series and bars that break not-null, length, primary-key or unique rules, one row per rule.
WITH s AS (
    SELECT CAST(series_id AS VARCHAR) AS row_id,
           (name IS NULL OR symbol IS NULL OR exchange IS NULL OR interval IS NULL) AS not_null,
           (coalesce(length(name) > 128, false) OR coalesce(length(symbol) > 64, false)
            OR coalesce(length(exchange) > 64, false) OR coalesce(length(interval) > 16, false)
            OR coalesce(length(currency) > 100, false) OR coalesce(length(unit) > 100, false)
            OR coalesce(length(note) > 256, false) OR coalesce(length(source) > 32, false)) AS too_long,
           count(*) OVER (PARTITION BY lower(rtrim(symbol)), lower(rtrim(exchange)), lower(rtrim(interval))) > 1
               AS duplicate_key,
           count(*) OVER (PARTITION BY series_id) > 1 AS duplicate_id
    FROM series
),
b AS (
    SELECT record_id AS row_id,
           record_id IS NULL AS not_null,
           false AS too_long,
           count(*) OVER (PARTITION BY series_id, ts) > 1 AS duplicate_key,
           record_id IS NOT NULL AND count(*) OVER (PARTITION BY record_id) > 1 AS duplicate_id
    FROM bars
),
u AS (
    SELECT 'series' AS table_name, * FROM s
    UNION ALL
    SELECT 'bars' AS table_name, * FROM b
)
SELECT table_name, row_id, 'not_null' AS rule FROM u WHERE not_null
UNION ALL SELECT table_name, row_id, 'too_long' FROM u WHERE too_long
UNION ALL SELECT table_name, row_id, 'duplicate_key' FROM u WHERE duplicate_key
UNION ALL SELECT table_name, row_id, 'duplicate_id' FROM u WHERE duplicate_id
