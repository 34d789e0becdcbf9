-- One run's change updates: full history for never-loaded active series, newest ten bars for the others.
WITH modes AS (
    SELECT DISTINCT series_id, CASE WHEN last_success IS NULL THEN 'full' ELSE 'recent' END AS mode
    FROM series WHERE is_active
),
b AS (
    SELECT b.record_id, b.series_id, b.ts, b.close, m.mode,
           row_number() OVER (PARTITION BY b.series_id ORDER BY b.ts DESC NULLS LAST, b.record_id DESC NULLS LAST) AS rn
    FROM bars b JOIN modes m ON m.series_id = b.series_id
),
p AS (
    SELECT record_id, series_id, ts, close, mode,
           lag(close) OVER (PARTITION BY series_id ORDER BY ts ASC NULLS FIRST, record_id ASC NULLS FIRST) AS prev
    FROM b WHERE mode = 'full' OR rn <= 11
)
SELECT record_id, series_id, ts,
       round_even((close - prev) * 1e6, 0) / 1e6 + 0.0 AS close_change,
       round_even((close - prev) / prev * 100 * 1e6, 0) / 1e6 + 0.0 AS close_change_pct,
       mode
FROM p
WHERE close IS NOT NULL AND prev IS NOT NULL AND prev <> 0
