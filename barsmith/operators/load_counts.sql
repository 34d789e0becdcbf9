-- Accepted rows each series submits to the upsert.
SELECT series_id, count(*) AS n_submitted
FROM bar_batch
WHERE series_id NOT IN (SELECT series_id FROM bar_batch WHERE n_fields NOT IN (6, 8))
  AND ts IS NOT NULL
GROUP BY series_id
