-- One run's log rows: series id as text, message cut to 2000 characters, id fixed by run, series and line.
WITH o AS (
    WITH p AS (
        SELECT series_id, source, coalesce(retry_max, 3) AS r,
               CASE WHEN source IS NULL OR source = '' THEN 'TV'
                    WHEN source IN ('TV', 'TE') THEN source END AS route
        FROM series WHERE is_active
    ),
    a AS (
        SELECT DISTINCT ON (series_id, attempt) series_id, attempt, n_rows, error FROM attempts
    ),
    known AS (SELECT series_id, r FROM p WHERE route IS NOT NULL),
    firstok AS (
        SELECT a.series_id, min(a.attempt) AS ok_attempt
        FROM a JOIN known k ON k.series_id = a.series_id
        WHERE a.attempt BETWEEN 1 AND k.r AND coalesce(a.n_rows, 0) > 0 AND a.error IS NULL
        GROUP BY a.series_id
    ),
    steps AS (
        SELECT k.series_id, k.r, f.ok_attempt, i.attempt
        FROM known k LEFT JOIN firstok f ON f.series_id = k.series_id,
             LATERAL (SELECT unnest(range(1, coalesce(f.ok_attempt, k.r) + 1)) AS attempt) i
    )
    SELECT series_id, 1 AS line, 'FAILED' AS status,
           'Unknown DHC_Source ''' || source || ''' — no fetcher registered' AS message
    FROM p WHERE route IS NULL
    UNION ALL
    SELECT s.series_id, CAST(s.attempt AS INTEGER) AS line,
           CASE WHEN s.attempt = s.ok_attempt THEN 'SUCCESS' ELSE 'ERROR' END AS status,
           CASE WHEN s.attempt = s.ok_attempt THEN 'Inserted ' || CAST(a.n_rows AS VARCHAR) || ' rows'
                ELSE 'Attempt ' || CAST(s.attempt AS VARCHAR) || '/' || CAST(s.r AS VARCHAR) || ': '
                     || coalesce(a.error, 'fetch_data returned empty — no data to insert') END AS message
    FROM steps s LEFT JOIN a ON a.series_id = s.series_id AND a.attempt = s.attempt
    UNION ALL
    SELECT k.series_id, CAST(greatest(k.r, 0) + 1 AS INTEGER) AS line, 'FAILED' AS status, 'Max retries reached' AS message
    FROM known k LEFT JOIN firstok f ON f.series_id = k.series_id
    WHERE f.ok_attempt IS NULL
)
SELECT lower(substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-'
             || substr(h, 21, 12)) AS log_id,
       series_id, status, message, created_at
FROM (
    SELECT md5('log:2024-07-01 00:00:00.000000:' || CAST(series_id AS VARCHAR) || ':' || CAST(line AS VARCHAR)) AS h,
           CAST(series_id AS VARCHAR) AS series_id, status, substr(message, 1, 2000) AS message,
           TIMESTAMP '2024-07-01 00:00:00' AS created_at
    FROM o
)
