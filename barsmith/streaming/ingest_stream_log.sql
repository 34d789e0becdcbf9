-- One log line for each fetch and active feed series with at least one dated row.
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS log_id,
       CAST(series_id AS VARCHAR) AS series_id, fetched_at, 'SUCCESS' AS status, 'Inserted ' || n || ' rows' AS message,
       TIMESTAMP '2024-07-01 00:00:00' AS created_at
FROM (
    SELECT p.series_id, f.fetched_at, count(DISTINCT f.seq) AS n,
           md5('fetch:' || p.series_id || ':' || strftime(f.fetched_at, '%Y-%m-%d %H:%M:%S.%f')) AS h
    FROM feed_bars f JOIN (
        SELECT series_id, symbol, exchange,
               CASE WHEN interval IN ('1', '3', '5', '15', '30', '45', '1H', '2H', '3H', '4H', 'Day', 'Week', 'Month')
                    THEN interval ELSE 'Day' END AS interval
        FROM series WHERE is_active AND (source IS NULL OR source = '' OR source = 'TV')
    ) p ON p.symbol = f.symbol AND p.exchange = f.exchange AND p.interval = f.interval
    WHERE f.datetime IS NOT NULL
    GROUP BY p.series_id, f.fetched_at
)
