-- Change and percentage change against the previous bar, 6 decimals ties to even; NULL after a NULL or zero close.
WITH p AS (
    SELECT record_id, series_id, ts, close,
           lag(close) OVER (PARTITION BY series_id ORDER BY ts ASC NULLS FIRST, record_id ASC NULLS FIRST) AS prev
    FROM bars
    WHERE series_id IS NOT NULL
)
SELECT record_id, series_id, ts,
       CASE WHEN close IS NOT NULL AND prev IS NOT NULL AND prev <> 0
            THEN round_even((close - prev) * 1e6, 0) / 1e6 + 0.0 END AS close_change,
       CASE WHEN close IS NOT NULL AND prev IS NOT NULL AND prev <> 0
            THEN round_even((close - prev) / prev * 100 * 1e6, 0) / 1e6 + 0.0 END AS close_change_pct
FROM p
