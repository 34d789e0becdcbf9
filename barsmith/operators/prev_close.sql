-- Close of the bar just before each bar in its series, whatever the gap; NULLs are not skipped.
SELECT record_id, series_id, ts, close,
       lag(close) OVER (PARTITION BY series_id ORDER BY ts ASC NULLS FIRST, record_id ASC NULLS FIRST) AS prev_close
FROM bars
WHERE series_id IS NOT NULL
