-- Per registered source: latest stored publication time (epoch when none) and row count.
SELECT s.source,
       coalesce(max(n.pub_ts), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS mark,
       CAST(count(n.news_id) AS BIGINT) AS news_count
FROM feed_sources s LEFT JOIN news n ON n.source = s.source
WHERE s.source <> ''
GROUP BY s.source
