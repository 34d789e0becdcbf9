-- Batch rows the normalization drops, with the reason.
WITH bad AS (SELECT DISTINCT series_id FROM bar_batch WHERE n_fields NOT IN (6, 8))
SELECT b.series_id, b.seq,
       CASE WHEN bad.series_id IS NOT NULL THEN 'bad_width' ELSE 'null_ts' END AS reason
FROM bar_batch b LEFT JOIN bad ON bad.series_id = b.series_id
WHERE bad.series_id IS NOT NULL OR b.ts IS NULL
