-- OHLCV bars per series at its feed interval from de-duplicated priced ticks of catalogued series.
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
