-- Accepted batch rows: series with any record not 6 or 8 fields wide are rejected whole; NULL ts dropped.
SELECT series_id, seq, ts, open, high, low, close, volume,
       CASE WHEN n_fields = 6 THEN NULL ELSE close_change END AS close_change,
       CASE WHEN n_fields = 6 THEN NULL ELSE close_change_pct END AS close_change_pct
FROM bar_batch
WHERE series_id NOT IN (SELECT series_id FROM bar_batch WHERE n_fields NOT IN (6, 8))
  AND ts IS NOT NULL
