-- Every version of each feed bar with the fetch it came with and the fetch that replaced it.
WITH p AS (
    SELECT series_id, symbol, exchange,
           CASE WHEN interval IN ('1', '3', '5', '15', '30', '45', '1H', '2H', '3H', '4H', 'Day', 'Week', 'Month')
                THEN interval ELSE 'Day' END AS interval
    FROM series WHERE is_active AND (source IS NULL OR source = '' OR source = 'TV')
),
fetched AS (
    SELECT p.series_id, f.datetime AS ts, f.fetched_at,
           CASE WHEN isfinite(f.open) THEN f.open END AS open, CASE WHEN isfinite(f.high) THEN f.high END AS high,
           CASE WHEN isfinite(f.low) THEN f.low END AS low, CASE WHEN isfinite(f.close) THEN f.close END AS close,
           CASE WHEN isfinite(f.volume) THEN f.volume END AS volume
    FROM feed_bars f JOIN p ON p.symbol = f.symbol AND p.exchange = f.exchange AND p.interval = f.interval
    WHERE f.datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.series_id, f.datetime, f.fetched_at ORDER BY f.seq DESC) = 1
),
versions AS (
    SELECT * FROM fetched
    WINDOW w AS (PARTITION BY series_id, ts ORDER BY fetched_at)
    QUALIFY row_number() OVER w = 1
        OR open IS DISTINCT FROM lag(open) OVER w OR high IS DISTINCT FROM lag(high) OVER w
        OR low IS DISTINCT FROM lag(low) OVER w OR close IS DISTINCT FROM lag(close) OVER w
        OR volume IS DISTINCT FROM lag(volume) OVER w
)
SELECT series_id, ts, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY series_id, ts ORDER BY fetched_at) AS valid_to,
       open, high, low, close, volume
FROM versions
