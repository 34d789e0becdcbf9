-- Bars after upserting bars built from ticks at each series' interval (no change refresh).
WITH k AS (
    SELECT *, md5(CAST(series_id AS VARCHAR) || ':' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f')) AS h FROM (SELECT series_id, ts, open, high, low, close, volume,
           CAST(NULL AS DOUBLE) AS close_change, CAST(NULL AS DOUBLE) AS close_change_pct
    FROM (
        WITH codes AS (
            SELECT DISTINCT series_id,
                   CASE WHEN interval IN ('1', '3', '5', '15', '30', '45', '1H', '2H', '3H', '4H', 'Day', 'Week', 'Month')
                        THEN interval ELSE 'Day' END AS code
            FROM series
        ),
        t AS (
            SELECT DISTINCT k.series_id, k.tick_id, k.ts, k.price, k.size, c.code
            FROM ticks k JOIN codes c ON c.series_id = k.series_id
            WHERE k.price IS NOT NULL
        ),
        bk AS (
            SELECT *,
                   CASE code
                       WHEN 'Day' THEN CAST(CAST(ts AS DATE) AS TIMESTAMP)
                       WHEN 'Week' THEN CAST(date_trunc('week', CAST(ts AS DATE)) AS TIMESTAMP)
                       WHEN 'Month' THEN CAST(date_trunc('month', CAST(ts AS DATE)) AS TIMESTAMP)
                       ELSE CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_seconds(CAST(
                                floor((hour(ts) * 3600 + minute(ts) * 60 + second(ts)) / L) * L AS BIGINT))
                   END AS bucket
            FROM (SELECT *, CASE code WHEN '1' THEN 60 WHEN '3' THEN 180 WHEN '5' THEN 300 WHEN '15' THEN 900
                                      WHEN '30' THEN 1800 WHEN '45' THEN 2700 WHEN '1H' THEN 3600 WHEN '2H' THEN 7200
                                      WHEN '3H' THEN 10800 WHEN '4H' THEN 14400 ELSE 86400 END AS L FROM t)
        )
        SELECT series_id, bucket AS ts,
               arg_min(price, (epoch_us(ts)::HUGEINT << 64) + tick_id) AS open,
               max(price) AS high,
               min(price) AS low,
               arg_max(price, (epoch_us(ts)::HUGEINT << 64) + tick_id) AS close,
               sum(size) AS volume
        FROM bk
        GROUP BY series_id, bucket
    ))
),
up AS (
    SELECT b.record_id, b.series_id, b.ts,
           CASE WHEN k.series_id IS NOT NULL THEN k.open ELSE b.open END AS open,
           CASE WHEN k.series_id IS NOT NULL THEN k.high ELSE b.high END AS high,
           CASE WHEN k.series_id IS NOT NULL THEN k.low ELSE b.low END AS low,
           CASE WHEN k.series_id IS NOT NULL THEN k.close ELSE b.close END AS close,
           CASE WHEN k.series_id IS NOT NULL THEN k.volume ELSE b.volume END AS volume,
           b.close_change, b.close_change_pct, b.created_at
    FROM bars b LEFT JOIN k ON k.series_id = b.series_id AND k.ts = b.ts
    UNION ALL
    SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS record_id, series_id, ts, open, high, low, close, volume, close_change, close_change_pct,
           TIMESTAMP '2024-07-01 00:00:00' AS created_at
    FROM k
    WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.series_id = k.series_id AND b.ts = k.ts)
)
SELECT * FROM up
