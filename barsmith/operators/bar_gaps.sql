-- Bars whose previous bar in the series (by time) lies more than one step of the series' feed interval back.
WITH codes AS (
    SELECT DISTINCT ON (series_id) series_id,
           CASE WHEN interval IN ('1', '3', '5', '15', '30', '45', '1H', '2H', '3H', '4H', 'Day', 'Week', 'Month')
                THEN interval ELSE 'Day' END AS code
    FROM series
),
p AS (
    SELECT b.series_id, b.record_id, b.ts, c.code,
           lag(b.ts) OVER (PARTITION BY b.series_id ORDER BY b.ts, b.record_id) AS prev_ts
    FROM bars b JOIN codes c ON c.series_id = b.series_id
    WHERE b.ts IS NOT NULL
),
s AS (
    SELECT *,
           CAST(CASE code
               WHEN '1' THEN floor(datesub('minute', prev_ts, ts) / 1)
               WHEN '3' THEN floor(datesub('minute', prev_ts, ts) / 3)
               WHEN '5' THEN floor(datesub('minute', prev_ts, ts) / 5)
               WHEN '15' THEN floor(datesub('minute', prev_ts, ts) / 15)
               WHEN '30' THEN floor(datesub('minute', prev_ts, ts) / 30)
               WHEN '45' THEN floor(datesub('minute', prev_ts, ts) / 45)
               WHEN '1H' THEN floor(datesub('minute', prev_ts, ts) / 60)
               WHEN '2H' THEN floor(datesub('minute', prev_ts, ts) / 120)
               WHEN '3H' THEN floor(datesub('minute', prev_ts, ts) / 180)
               WHEN '4H' THEN floor(datesub('minute', prev_ts, ts) / 240)
               WHEN 'Week' THEN floor(date_diff('day', CAST(prev_ts AS DATE), CAST(ts AS DATE)) / 7)
               WHEN 'Month' THEN (year(ts) * 12 + month(ts)) - (year(prev_ts) * 12 + month(prev_ts))
               ELSE date_diff('day', CAST(prev_ts AS DATE), CAST(ts AS DATE)) END AS BIGINT) AS steps
    FROM p
    WHERE prev_ts IS NOT NULL
)
SELECT series_id, record_id, ts, prev_ts, code AS interval, steps FROM s WHERE steps > 1
