-- Per catalog series: stored bar count, first and last bar time, last_success, days since the last bar.
WITH s AS (
    SELECT series_id, count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts
    FROM bars WHERE series_id IS NOT NULL GROUP BY series_id
)
SELECT c.series_id, c.is_active, coalesce(s.n_bars, 0) AS n_bars, s.first_ts, s.last_ts, c.last_success,
       CAST(datediff('day', CAST(s.last_ts AS DATE), DATE '2024-07-01') AS INTEGER) AS age_days
FROM series c LEFT JOIN s ON s.series_id = c.series_id
