-- Stored bars after merging the collapsed batch: matches take new prices, new keys become rows.
WITH n AS (
    SELECT series_id, seq, ts, open, high, low, close, volume,
           CASE WHEN n_fields = 6 THEN NULL ELSE close_change END AS close_change,
           CASE WHEN n_fields = 6 THEN NULL ELSE close_change_pct END AS close_change_pct
    FROM bar_batch
    WHERE series_id NOT IN (SELECT series_id FROM bar_batch WHERE n_fields NOT IN (6, 8))
      AND ts IS NOT NULL
),
g AS (
    SELECT series_id, ts,
           arg_max({'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume}, seq) AS p,
           arg_min({'cc': close_change, 'ccp': close_change_pct}, seq) AS c
    FROM n GROUP BY series_id, ts
),
k AS (
    SELECT series_id, ts, p.open AS open, p.high AS high, p.low AS low, p.close AS close, p.volume AS volume,
           c.cc AS close_change, c.ccp AS close_change_pct,
           md5(CAST(series_id AS VARCHAR) || ':' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f')) AS h
    FROM g
)
SELECT b.record_id, b.series_id, b.ts,
       CASE WHEN k.series_id IS NOT NULL THEN k.open ELSE b.open END AS open,
       CASE WHEN k.series_id IS NOT NULL THEN k.high ELSE b.high END AS high,
       CASE WHEN k.series_id IS NOT NULL THEN k.low ELSE b.low END AS low,
       CASE WHEN k.series_id IS NOT NULL THEN k.close ELSE b.close END AS close,
       CASE WHEN k.series_id IS NOT NULL THEN k.volume ELSE b.volume END AS volume,
       b.close_change, b.close_change_pct, b.created_at
FROM bars b LEFT JOIN k ON k.series_id = b.series_id AND k.ts = b.ts
UNION ALL
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-'
           || substr(h, 21, 12) AS record_id,
       series_id, ts, open, high, low, close, volume, close_change, close_change_pct,
       TIMESTAMP '2024-07-01 00:00:00' AS created_at
FROM k
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.series_id = k.series_id AND b.ts = k.ts)
