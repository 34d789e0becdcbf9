-- Changes over the whole history of every series, only bars where both values are defined.
WITH p AS (
    SELECT record_id, series_id, ts, close,
           lag(close) OVER (PARTITION BY series_id ORDER BY ts ASC NULLS FIRST, record_id ASC NULLS FIRST) AS prev
    FROM bars
    WHERE series_id IS NOT NULL
)
SELECT record_id, series_id, ts,
       round_even((close - prev) * 1e6, 0) / 1e6 + 0.0 AS close_change,
       round_even((close - prev) / prev * 100 * 1e6, 0) / 1e6 + 0.0 AS close_change_pct
FROM p
WHERE close IS NOT NULL AND prev IS NOT NULL AND prev <> 0
