-- Bars of active catalog series, each once, all columns unchanged.
SELECT * FROM bars b
WHERE b.series_id IN (SELECT series_id FROM series WHERE is_active)
