-- Monthly prices of every catalog series, the change on its previous month, and average prices, also in baht.
WITH z AS (
    SELECT CAST(ts AS DATE) AS d, close FROM bars WHERE series_id = 1 AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY CAST(ts AS DATE) ORDER BY ts DESC, record_id DESC) = 1
),
m AS (
    SELECT b.series_id, CAST(date_trunc('month', CAST(b.ts AS DATE)) AS DATE) AS ym1,
           first(b.open ORDER BY b.ts, b.record_id) FILTER (WHERE b.open IS NOT NULL) AS open,
           max(b.high) AS high, min(b.low) AS low,
           last(b.close ORDER BY b.ts, b.record_id) FILTER (WHERE b.close IS NOT NULL) AS close,
           sum(b.volume) AS volume, avg(b.close) AS avg_close, avg(b.close * z.close) AS avg_thb
    FROM bars b LEFT JOIN z ON z.d = CAST(b.ts AS DATE) AND b.series_id NOT IN (1, 2)
    WHERE b.ts IS NOT NULL AND b.series_id IS NOT NULL
    GROUP BY ALL
),
p AS (SELECT *, lag(close) OVER (PARTITION BY series_id ORDER BY ym1) AS prev FROM m)
SELECT s.series_id AS "ID", s.name AS "Name", p.ym1 AS "YM1", p.open AS "Open", p.high AS "High", p.low AS "Low",
       p.close AS "Close",
       CASE WHEN prev <> 0 THEN round_even((close - prev) * 1e6, 0) / 1e6 + 0.0 END AS "CloseChange",
       CASE WHEN prev <> 0 THEN round_even((close - prev) / prev * 100 * 1e6, 0) / 1e6 + 0.0 END AS "CloseChangePct",
       p.volume AS "Volume", s.currency AS "Currency", s.unit AS "Unit", p.avg_close AS "AvgClose",
       p.avg_thb AS "AvgClose_THB"
FROM series s JOIN p ON p.series_id = s.series_id
