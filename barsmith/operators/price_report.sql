-- The 23-column report: catalog, bars, calendar keys and prices in baht at series 1's close of the same date.
SELECT x.series_id AS "ID", x.name AS "Name", x.symbol AS "Symbol", x.exchange AS "Exchange",
       x.interval AS "Interval", y.ts AS "DateTime", CAST(y.ts AS DATE) AS "Date",
       CAST(date_trunc('month', CAST(y.ts AS DATE)) AS DATE) AS "YM1",
       y.open AS "Open", y.high AS "High", y.low AS "Low", y.close AS "Close",
       y.close_change AS "CloseChange", y.close_change_pct AS "CloseChangePct", y.volume AS "Volume",
       x.currency AS "Currency", x.unit AS "Unit", z.close AS "1USD_THB",
       y.open * z.close AS "Open_THB", y.high * z.close AS "High_THB", y.low * z.close AS "Low_THB",
       y.close * z.close AS "Close_THB", y.close_change * z.close AS "CloseChange_THB"
FROM series x
LEFT JOIN bars y ON y.series_id = x.series_id
LEFT JOIN bars z ON z.series_id = 1 AND CAST(z.ts AS DATE) = CAST(y.ts AS DATE) AND y.series_id NOT IN (1, 2)
