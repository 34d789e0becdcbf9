-- Each series' bars numbered oldest-first and newest-first (NULL ts oldest, ties by record_id).
SELECT record_id, series_id, ts,
       CAST(row_number() OVER (PARTITION BY series_id ORDER BY ts ASC NULLS FIRST, record_id ASC NULLS FIRST) AS INTEGER) AS rn_asc,
       CAST(row_number() OVER (PARTITION BY series_id ORDER BY ts DESC NULLS LAST, record_id DESC NULLS LAST) AS INTEGER) AS rn_desc
FROM bars
WHERE series_id IS NOT NULL
