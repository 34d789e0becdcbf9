-- Bars after one batch run: feed and chart batches collapsed and upserted, then changes refreshed for
-- every active series with the catalog's modes from before the run.
WITH k AS (
    SELECT *, md5(CAST(series_id AS VARCHAR) || ':' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f')) AS h FROM (SELECT series_id, ts, p.open AS open, p.high AS high, p.low AS low, p.close AS close,
           p.volume AS volume, c.cc AS close_change, c.ccp AS close_change_pct
    FROM (
        SELECT series_id, ts,
               arg_max({'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume}, seq) AS p,
               arg_min({'cc': close_change, 'ccp': close_change_pct}, seq) AS c
        FROM (
        SELECT * FROM (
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
        ) UNION ALL SELECT * FROM (
        WITH plan AS (
            SELECT series_id, 'https://charts.example.test/' || symbol AS url,
                   CASE WHEN interval = 'Day' THEN '1d' ELSE '1w' END AS interval,
                   last_success IS NULL AS initial
            FROM series
            WHERE is_active AND source = 'TE'
        ),
        p AS (
            SELECT url, interval, point_idx, visible,
                   CAST(try_strptime(d.year || '-' || CAST(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(d.mon)) AS VARCHAR) || '-' || d.day,
                                     '%Y-%m-%d') AS DATE) AS label_date,
                   CASE WHEN regexp_matches(tooltip, '(?s)Open:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?).*?High:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?).*?Low:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?).*?Close:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?)') THEN
                       CAST(replace(replace(t.o, '+', ''), ',', '') AS DOUBLE) END AS open,
                   CASE WHEN regexp_matches(tooltip, '(?s)Open:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?).*?High:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?).*?Low:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?).*?Close:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?)') THEN
                       CAST(replace(replace(t.h, '+', ''), ',', '') AS DOUBLE) END AS high,
                   CASE WHEN regexp_matches(tooltip, '(?s)Open:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?).*?High:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?).*?Low:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?).*?Close:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?)') THEN
                       CAST(replace(replace(t.l, '+', ''), ',', '') AS DOUBLE) END AS low,
                   CASE WHEN regexp_matches(tooltip, '(?s)Open:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?).*?High:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?).*?Low:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?).*?Close:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?)') THEN
                       CAST(replace(replace(t.c, '+', ''), ',', '') AS DOUBLE) END AS close
            FROM (
                SELECT *, regexp_extract(date_label, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([A-Za-z]{3})[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{1,2})[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{4})[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', ['mon', 'day', 'year']) AS d,
                          regexp_extract(tooltip, '(?s)Open:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?).*?High:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?).*?Low:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?).*?Close:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?)', ['o', 'h', 'l', 'c']) AS t
                FROM chart_points
            )
        ),
        pts AS (
            SELECT pl.series_id, pl.initial, p.*,
                   dense_rank() OVER (PARTITION BY pl.series_id ORDER BY p.point_idx DESC) AS r
            FROM p JOIN plan pl ON pl.url = p.url AND pl.interval = p.interval
        )
        SELECT DISTINCT series_id, CAST(point_idx AS BIGINT) AS seq, CAST(label_date AS TIMESTAMP) AS ts,
               open, high, low, close, CAST(NULL AS DOUBLE) AS volume,
               CAST(NULL AS DOUBLE) AS close_change, CAST(NULL AS DOUBLE) AS close_change_pct
        FROM pts
        WHERE (initial OR r <= 10) AND CASE WHEN NOT coalesce(visible, false) THEN 'not_visible'
                        WHEN label_date IS NULL THEN 'bad_date'
                        WHEN open IS NULL THEN 'bad_tooltip' END IS NULL
        )
        ) GROUP BY series_id, ts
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
),
modes AS (
    SELECT DISTINCT series_id, CASE WHEN last_success IS NULL THEN 'full' ELSE 'recent' END AS mode
    FROM series WHERE is_active
),
ranked AS (
    SELECT u.record_id, u.series_id, u.ts, u.close, m.mode,
           row_number() OVER (PARTITION BY u.series_id ORDER BY u.ts DESC NULLS LAST, u.record_id DESC NULLS LAST) AS rn
    FROM up u JOIN modes m ON m.series_id = u.series_id
),
prevs AS (
    SELECT record_id, close,
           lag(close) OVER (PARTITION BY series_id ORDER BY ts ASC NULLS FIRST, record_id ASC NULLS FIRST) AS prev
    FROM ranked WHERE mode = 'full' OR rn <= 11
),
upd AS (
    SELECT record_id,
           round_even((close - prev) * 1e6, 0) / 1e6 + 0.0 AS cc,
           round_even((close - prev) / prev * 100 * 1e6, 0) / 1e6 + 0.0 AS ccp
    FROM prevs
    WHERE close IS NOT NULL AND prev IS NOT NULL AND prev <> 0
)
SELECT u.record_id, u.series_id, u.ts, u.open, u.high, u.low, u.close, u.volume,
       CASE WHEN d.record_id IS NOT NULL THEN d.cc ELSE u.close_change END AS close_change,
       CASE WHEN d.record_id IS NOT NULL THEN d.ccp ELSE u.close_change_pct END AS close_change_pct,
       u.created_at
FROM up u LEFT JOIN upd d ON d.record_id = u.record_id
