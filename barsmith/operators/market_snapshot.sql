-- Latest price of every catalog series, its change over a week, a month and a year, its one-year range and baht value.
WITH z AS (
    SELECT CAST(ts AS DATE) AS d, close FROM bars WHERE series_id = 1 AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY CAST(ts AS DATE) ORDER BY ts DESC, record_id DESC) = 1
),
priced AS (SELECT series_id, ts, record_id, close FROM bars WHERE ts IS NOT NULL AND close IS NOT NULL),
latest AS (
    SELECT series_id, ts, close FROM priced WHERE series_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ts DESC, record_id DESC) = 1
),
spans AS (
    SELECT l.series_id, span, p.close AS old
    FROM latest l
    CROSS JOIN (VALUES ('week', INTERVAL 7 DAY), ('month', INTERVAL 1 MONTH), ('year', INTERVAL 1 YEAR)) v(span, length)
    JOIN priced p ON p.series_id = l.series_id AND p.ts <= l.ts - v.length
    QUALIFY row_number() OVER (PARTITION BY l.series_id, span ORDER BY p.ts DESC, p.record_id DESC) = 1
),
pct AS (
    SELECT s.series_id, span, CASE WHEN old <> 0 THEN round_even((close - old) / old * 100 * 1e6, 0) / 1e6 + 0.0 END AS pct
    FROM spans s JOIN latest l ON l.series_id = s.series_id
),
ranges AS (
    SELECT l.series_id, max(b.high) AS high_year, min(b.low) AS low_year
    FROM latest l JOIN bars b ON b.series_id = l.series_id AND b.ts > l.ts - INTERVAL 1 YEAR AND b.ts <= l.ts
    GROUP BY l.series_id
)
SELECT c.series_id, l.ts, l.close,
       (SELECT max(pct) FROM pct p WHERE p.series_id = c.series_id AND span = 'week') AS pct_week,
       (SELECT max(pct) FROM pct p WHERE p.series_id = c.series_id AND span = 'month') AS pct_month,
       (SELECT max(pct) FROM pct p WHERE p.series_id = c.series_id AND span = 'year') AS pct_year,
       r.high_year, r.low_year, l.close * z.close AS close_thb
FROM series c
LEFT JOIN latest l ON l.series_id = c.series_id
LEFT JOIN ranges r ON r.series_id = c.series_id
LEFT JOIN z ON z.d = CAST(l.ts AS DATE) AND c.series_id NOT IN (1, 2)
