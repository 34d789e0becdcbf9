-- One row per (series_id, ts) of the accepted batch: prices of the highest seq, change values of the lowest.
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
           arg_min({'cc': close_change, 'ccp': close_change_pct}, seq) AS c,
           count(*) AS n_rows
    FROM n GROUP BY series_id, ts
)
SELECT series_id, ts, p.open AS open, p.high AS high, p.low AS low, p.close AS close, p.volume AS volume,
       c.cc AS close_change, c.ccp AS close_change_pct, n_rows
FROM g
