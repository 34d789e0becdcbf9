-- The feed's bar batch: chosen newest bars per series, seq from 0 oldest first, non-finite values as NULL.
WITH chosen AS (
    WITH plan AS (
        SELECT series_id, symbol, exchange,
               CASE WHEN interval IN ('1', '3', '5', '15', '30', '45', '1H', '2H', '3H', '4H', 'Day', 'Week', 'Month')
                    THEN interval ELSE 'Day' END AS interval,
               CASE WHEN last_success IS NULL THEN 2000 ELSE 10 END AS n_bars
        FROM series
        WHERE is_active AND (source IS NULL OR source = '' OR source = 'TV')
    ),
    v AS (
        SELECT p.series_id, p.n_bars, f.datetime, f.open, f.high, f.low, f.close, f.volume,
               row_number() OVER (PARTITION BY p.series_id, f.datetime ORDER BY f.fetched_at DESC, f.seq DESC) AS v
        FROM feed_bars f JOIN plan p ON p.symbol = f.symbol AND p.exchange = f.exchange AND p.interval = f.interval
        WHERE f.datetime IS NOT NULL
    ),
    r AS (
        SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY datetime DESC) AS rn FROM v WHERE v = 1
    )
    SELECT series_id, datetime, CAST(rn AS INTEGER) AS rn, open, high, low, close, volume
    FROM r WHERE rn <= n_bars
)
SELECT series_id,
       row_number() OVER (PARTITION BY series_id ORDER BY datetime) - 1 AS seq,
       datetime AS ts,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       CASE WHEN isfinite(volume) THEN volume END AS volume,
       CAST(NULL AS DOUBLE) AS close_change, CAST(NULL AS DOUBLE) AS close_change_pct
FROM chosen
