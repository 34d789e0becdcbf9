-- Calendar date and first day of the month of every bar.
SELECT record_id, CAST(ts AS DATE) AS date, CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE) AS ym1
FROM bars
