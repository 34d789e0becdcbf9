-- Bars in (series_id, ts NULL first, record_id) order with the position made explicit.
SELECT record_id, series_id, ts, close,
       row_number() OVER (ORDER BY series_id, ts ASC NULLS FIRST, record_id ASC NULLS FIRST) AS pos
FROM bars
WHERE series_id IS NOT NULL
