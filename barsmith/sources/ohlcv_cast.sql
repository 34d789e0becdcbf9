-- Typed feed rows: ts plus five doubles with NaN and infinities as NULL; rows without datetime dropped.
SELECT symbol, exchange, interval, datetime AS ts,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       CASE WHEN isfinite(volume) THEN volume END AS volume,
       fetched_at, seq
FROM feed_bars
WHERE datetime IS NOT NULL
