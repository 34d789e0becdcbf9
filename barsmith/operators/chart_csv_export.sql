-- Exported lines: good points of every capture under the chart base, with interval and export name.
SELECT interval, replace(substr(url, length('https://charts.example.test/') + 1), '/', '_') || '.csv' AS export_name,
       ts AS "DateTime", open AS "Open", high AS "High", low AS "Low", close AS "Close",
       CAST(NULL AS DOUBLE) AS "Volume"
FROM (
    WITH p AS (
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
    )
    SELECT url, interval, point_idx, CAST(label_date AS TIMESTAMP) AS ts, open, high, low, close
    FROM p
    WHERE CASE WHEN NOT coalesce(visible, false) THEN 'not_visible'
                    WHEN label_date IS NULL THEN 'bad_date'
                    WHEN open IS NULL THEN 'bad_tooltip' END IS NULL
)
WHERE starts_with(url, 'https://charts.example.test/')
