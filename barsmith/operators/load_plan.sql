-- Load mode (initial when last_success is NULL) and depth (feed 2000/10, chart all/10) per active series.
WITH r AS (
    SELECT series_id, interval, last_success,
           CASE WHEN source IS NULL OR source = '' THEN 'TV'
                WHEN source IN ('TV', 'TE') THEN source END AS route
    FROM series
    WHERE is_active
)
SELECT series_id, route,
       CASE WHEN route = 'TV' THEN
                CASE WHEN interval IN ('1', '3', '5', '15', '30', '45', '1H', '2H', '3H', '4H', 'Day', 'Week', 'Month')
                     THEN interval ELSE 'Day' END
            WHEN route = 'TE' THEN CASE WHEN interval = 'Day' THEN '1d' ELSE '1w' END END AS resolved_interval,
       CASE WHEN last_success IS NULL THEN 'initial' ELSE 'incremental' END AS mode,
       CAST(CASE WHEN route = 'TV' THEN CASE WHEN last_success IS NULL THEN 2000 ELSE 10 END
                 WHEN route = 'TE' THEN CASE WHEN last_success IS NULL THEN NULL ELSE 10 END END AS INTEGER) AS n_bars
FROM r
