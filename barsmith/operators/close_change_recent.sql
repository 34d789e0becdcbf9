-- Changes of each series' ten newest bars, computed among its eleven newest bars only.
WITH r AS (
    SELECT record_id, series_id, ts, close,
           row_number() OVER (PARTITION BY series_id ORDER BY ts DESC NULLS LAST, record_id DESC NULLS LAST) AS rn
    FROM bars
    WHERE series_id IS NOT NULL
),
p AS (
    SELECT record_id, series_id, ts, close,
           lag(close) OVER (PARTITION BY series_id ORDER BY ts ASC NULLS FIRST, record_id ASC NULLS FIRST) AS prev
    FROM r WHERE rn <= 11
)
SELECT record_id, series_id, ts,
       round_even((close - prev) * 1e6, 0) / 1e6 + 0.0 AS close_change,
       round_even((close - prev) / prev * 100 * 1e6, 0) / 1e6 + 0.0 AS close_change_pct
FROM p
WHERE close IS NOT NULL AND prev IS NOT NULL AND prev <> 0
