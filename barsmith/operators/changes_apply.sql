-- The whole bars table with the run's refreshed change pairs written in; all else as stored.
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
    SELECT record_id, close,
           lag(close) OVER (PARTITION BY series_id ORDER BY ts ASC NULLS FIRST, record_id ASC NULLS FIRST) AS prev
    FROM b WHERE mode = 'full' OR rn <= 11
),
upd AS (
    SELECT record_id,
           round_even((close - prev) * 1e6, 0) / 1e6 + 0.0 AS cc,
           round_even((close - prev) / prev * 100 * 1e6, 0) / 1e6 + 0.0 AS ccp
    FROM p
    WHERE close IS NOT NULL AND prev IS NOT NULL AND prev <> 0
)
SELECT b.record_id, b.series_id, b.ts, b.open, b.high, b.low, b.close, b.volume,
       CASE WHEN u.record_id IS NOT NULL THEN u.cc ELSE b.close_change END AS close_change,
       CASE WHEN u.record_id IS NOT NULL THEN u.ccp ELSE b.close_change_pct END AS close_change_pct,
       b.created_at
FROM bars b LEFT JOIN upd u ON u.record_id = b.record_id
