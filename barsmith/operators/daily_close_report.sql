-- Daily close per catalog series from de-duplicated priced ticks, day-on-day change
-- (6 decimals, ties to even) and the value in baht at series 1's close of the same day.
WITH t AS (
    SELECT DISTINCT k.series_id, k.tick_id, k.ts, k.price, k.size
    FROM ticks k
    WHERE k.price IS NOT NULL AND k.series_id IN (SELECT series_id FROM series)
),
daily AS (
    SELECT series_id, CAST(ts AS DATE) AS day,
           arg_max(price, (epoch_us(ts)::HUGEINT << 64) + tick_id) AS close
    FROM t
    GROUP BY series_id, CAST(ts AS DATE)
),
chg AS (
    SELECT series_id, day, close,
           lag(close) OVER (PARTITION BY series_id ORDER BY day) AS prev
    FROM daily
),
vals AS (
    SELECT series_id, day, close,
           CASE WHEN prev IS NOT NULL AND prev <> 0
                THEN round_even((close - prev) * 1e6, 0) / 1e6 + 0.0 END AS close_change,
           CASE WHEN prev IS NOT NULL AND prev <> 0
                THEN round_even((close - prev) / prev * 100 * 1e6, 0) / 1e6 + 0.0 END AS close_change_pct
    FROM chg
),
fx AS (SELECT day, close AS usd_thb FROM daily WHERE series_id = 1)
SELECT s.series_id, v.day, v.close, v.close_change, v.close_change_pct,
       CASE WHEN s.series_id NOT IN (1, 2) THEN fx.usd_thb END AS usd_thb,
       v.close * CASE WHEN s.series_id NOT IN (1, 2) THEN fx.usd_thb END AS close_thb
FROM series s
LEFT JOIN vals v ON v.series_id = s.series_id
LEFT JOIN fx ON fx.day = v.day AND s.series_id NOT IN (1, 2)
