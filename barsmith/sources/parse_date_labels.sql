-- Date labels such as 'Jun 05 2024' (any letter case, Unicode white space) read into dates; NULL otherwise.
WITH m AS (
    SELECT url, interval, point_idx,
           regexp_extract(date_label,
               '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([A-Za-z]{3})[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{1,2})[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{4})[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$',
               ['mon', 'day', 'year']) AS p
    FROM chart_points
)
SELECT url, interval, point_idx,
       CAST(try_strptime(p.year || '-' || CAST(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug',
                                                              'sep', 'oct', 'nov', 'dec'], lower(p.mon)) AS VARCHAR)
                         || '-' || p.day, '%Y-%m-%d') AS DATE) AS label_date
FROM m
