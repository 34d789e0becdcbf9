-- The eleven newest bars of each series; rn 1 is the newest.
WITH r AS (
    SELECT record_id, series_id, ts, close,
           row_number() OVER (PARTITION BY series_id ORDER BY ts DESC NULLS LAST, record_id DESC NULLS LAST) AS rn
    FROM bars
    WHERE series_id IS NOT NULL
)
SELECT record_id, series_id, ts, close, CAST(rn AS INTEGER) AS rn FROM r WHERE rn <= 11
