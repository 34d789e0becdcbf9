-- The bars table after catalog rows with equal keys became one series, the one with the lowest id.
WITH s AS (
    SELECT series_id, min(series_id) OVER (PARTITION BY lower(rtrim(symbol)), lower(rtrim(exchange)), lower(rtrim(interval))) AS kept_id,
           CASE WHEN source IS NULL OR source IN ('', 'TV') THEN
                    CASE WHEN interval IN ('1', '3', '5', '15', '30', '45', '1H', '2H', '3H', '4H', 'Day', 'Week', 'Month')
                         THEN interval ELSE 'Day' END
                WHEN source = 'TE' THEN CASE WHEN interval = 'Day' THEN '1d' ELSE '1w' END END AS code
    FROM series
),
moves AS (
    SELECT s.series_id, s.kept_id, s.code IS NOT DISTINCT FROM k.code AS fits
    FROM s JOIN s k ON k.series_id = s.kept_id WHERE s.series_id <> s.kept_id
),
moved AS (
    SELECT b.* REPLACE (coalesce(m.kept_id, b.series_id) AS series_id), b.series_id AS own_id
    FROM bars b LEFT JOIN moves m ON m.series_id = b.series_id
    WHERE coalesce(m.fits, true)
    QUALIFY coalesce(m.kept_id, b.series_id) IS NULL OR b.ts IS NULL
         OR row_number() OVER (PARTITION BY coalesce(m.kept_id, b.series_id), b.ts ORDER BY b.series_id, b.record_id DESC) = 1
),
p AS (
    SELECT record_id, close,
           lag(close) OVER (PARTITION BY series_id ORDER BY ts ASC NULLS FIRST, record_id ASC NULLS FIRST) AS prev
    FROM moved WHERE series_id IN (SELECT series_id FROM moved WHERE series_id <> own_id)
),
upd AS (
    SELECT record_id,
           round_even((close - prev) * 1e6, 0) / 1e6 + 0.0 AS cc,
           round_even((close - prev) / prev * 100 * 1e6, 0) / 1e6 + 0.0 AS ccp
    FROM p
    WHERE close IS NOT NULL AND prev IS NOT NULL AND prev <> 0
)
SELECT b.record_id, b.series_id, b.ts, b.open, b.high, b.low, b.close, b.volume,
       CASE WHEN u.record_id IS NOT NULL THEN u.cc ELSE b.close_change END AS close_change,
       CASE WHEN u.record_id IS NOT NULL THEN u.ccp ELSE b.close_change_pct END AS close_change_pct,
       b.created_at
FROM moved b LEFT JOIN upd u ON u.record_id = b.record_id
