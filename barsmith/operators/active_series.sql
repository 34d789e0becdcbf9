-- Active catalog rows (is_active true; NULL is inactive) with the seven columns a load run reads.
SELECT series_id, symbol, exchange, interval, last_success, retry_max, source
FROM series
WHERE is_active
