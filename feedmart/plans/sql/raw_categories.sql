-- Distinct raw names per registered source with row counts and time range.
SELECT n.source, n.raw_category, CAST(count(*) AS BIGINT) AS news_count,
       min(n.pub_ts) AS first_pub_ts, max(n.pub_ts) AS last_pub_ts
FROM news n WHERE n.source IN (SELECT source FROM feed_sources WHERE source <> '')
GROUP BY n.source, n.raw_category
