-- Catalog-bar rows with every series-1 bar of the same calendar date, except for series 1 and 2.
SELECT s.series_id, b.record_id, b.ts, b.close, z.record_id AS fx_record_id, z.close AS fx_rate
FROM series s
LEFT JOIN bars b ON b.series_id = s.series_id
LEFT JOIN bars z ON z.series_id = 1 AND CAST(z.ts AS DATE) = CAST(b.ts AS DATE) AND b.series_id NOT IN (1, 2)
