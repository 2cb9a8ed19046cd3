-- All-time and last-day counts per (category, registered source), zeros kept.
WITH reg AS (SELECT source, source_ord FROM feed_sources WHERE source <> ''),
live AS (SELECT source, raw_category, min(category_id) AS category_id FROM category_map
         WHERE category_id IN (SELECT category_id FROM news_categories) GROUP BY source, raw_category),
cn AS (SELECT n.news_id, n.source, l.category_id, n.pub_ts,
              CAST(timezone('UTC', n.pub_ts) AS DATE) AS day, r.source_ord
       FROM news n JOIN reg r ON n.source = r.source
       JOIN live l ON n.source = l.source AND n.raw_category = l.raw_category),
grid AS (SELECT c.category_id, r.source, r.source_ord FROM news_categories c, reg r)
SELECT g.category_id, g.source, g.source_ord,
       CAST(count(n.news_id) AS BIGINT) AS total_count,
       CAST(count(n.news_id) FILTER (WHERE n.pub_ts BETWEEN TIMESTAMPTZ '2025-05-31 00:00:00+00' AND TIMESTAMPTZ '2025-06-01 00:00:00+00') AS BIGINT) AS last_day_count
FROM grid g LEFT JOIN cn n ON g.category_id = n.category_id AND g.source = n.source
GROUP BY g.category_id, g.source, g.source_ord
