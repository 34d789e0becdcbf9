-- Chart positions each chart series reads: every position at a first load, the ten highest otherwise.
WITH plan AS (
    SELECT series_id, 'https://charts.example.test/' || symbol AS url,
           CASE WHEN interval = 'Day' THEN '1d' ELSE '1w' END AS interval,
           last_success IS NULL AS initial
    FROM series
    WHERE is_active AND source = 'TE'
),
pts AS (
    SELECT DISTINCT p.series_id, p.initial, c.point_idx
    FROM chart_points c JOIN plan p ON p.url = c.url AND p.interval = c.interval
)
SELECT series_id, point_idx FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY point_idx DESC) AS r FROM pts
) WHERE initial OR r <= 10
