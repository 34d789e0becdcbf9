-- Every catalog row with each of its bars; a catalog row without bars appears once with NULL bar columns.
SELECT s.series_id, b.record_id, b.ts, b.close
FROM series s LEFT JOIN bars b ON b.series_id = s.series_id
