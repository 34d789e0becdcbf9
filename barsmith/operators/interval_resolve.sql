-- Interval code each routed series' source understands; unknown routes give no row.
WITH r AS (
    SELECT series_id, interval,
           CASE WHEN source IS NULL OR source = '' THEN 'TV'
                WHEN source IN ('TV', 'TE') THEN source END AS route
    FROM series
)
SELECT series_id, route, interval,
       CASE WHEN route = 'TV' THEN
                CASE WHEN interval IN ('1', '3', '5', '15', '30', '45', '1H', '2H', '3H', '4H', 'Day', 'Week', 'Month')
                     THEN interval ELSE 'Day' END
            ELSE CASE WHEN interval = 'Day' THEN '1d' ELSE '1w' END END AS resolved_interval
FROM r
WHERE route IS NOT NULL
