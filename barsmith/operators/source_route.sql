-- Source adapter per catalog row: NULL or empty source is the feed, exact 'TV'/'TE' themselves, else unknown.
SELECT series_id, source,
       CASE WHEN source IS NULL OR source = '' THEN 'TV'
            WHEN source IN ('TV', 'TE') THEN source END AS route
FROM series
