-- The catalog with last_success stamped for series whose first allowed attempt with rows and no error exists.
WITH p AS (
    SELECT series_id, coalesce(retry_max, 3) AS r
    FROM series
    WHERE is_active AND (source IS NULL OR source IN ('', 'TV', 'TE'))
),
ok AS (
    SELECT DISTINCT a.series_id
    FROM attempts a JOIN p ON a.series_id = p.series_id
    WHERE a.attempt BETWEEN 1 AND p.r AND coalesce(a.n_rows, 0) > 0 AND a.error IS NULL
)
SELECT s.series_id, s.name, s.symbol, s.exchange, s.interval, s.is_active,
       CASE WHEN ok.series_id IS NOT NULL THEN TIMESTAMP '2024-07-01 00:00:00' ELSE s.last_success END AS last_success,
       s.retry_max, s.created_at, s.currency, s.unit, s.note, s.source
FROM series s LEFT JOIN ok ON ok.series_id = s.series_id
