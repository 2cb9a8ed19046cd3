-- Per (category, source): rows / active days, rounded half away from zero.
WITH reg AS (SELECT source, source_ord FROM feed_sources WHERE source <> ''),
live AS (SELECT source, raw_category, min(category_id) AS category_id FROM category_map
         WHERE category_id IN (SELECT category_id FROM news_categories) GROUP BY source, raw_category),
cn AS (SELECT n.news_id, n.source, l.category_id, n.pub_ts,
              CAST(timezone('UTC', n.pub_ts) AS DATE) AS day, r.source_ord
       FROM news n JOIN reg r ON n.source = r.source
       JOIN live l ON n.source = l.source AND n.raw_category = l.raw_category),
grid AS (SELECT c.category_id, r.source FROM news_categories c, reg r),
pair AS (SELECT category_id, source, count(DISTINCT day) AS active_days, count(*) AS total_count
         FROM cn GROUP BY ALL)
SELECT g.category_id, g.source,
       CAST(coalesce(p.active_days, 0) AS BIGINT) AS active_days,
       CAST(coalesce(p.total_count, 0) AS BIGINT) AS total_count,
       CASE WHEN coalesce(p.active_days, 0) = 0 THEN 0.0
            ELSE CAST((200 * p.total_count + p.active_days) // (2 * p.active_days) AS DOUBLE) / 100
       END AS mean_per_day
FROM grid g LEFT JOIN pair p ON g.category_id = p.category_id AND g.source = p.source
