-- Daily histogram per (category, source); only days with news.
WITH reg AS (SELECT source, source_ord FROM feed_sources WHERE source <> ''),
live AS (SELECT source, raw_category, min(category_id) AS category_id FROM category_map
         WHERE category_id IN (SELECT category_id FROM news_categories) GROUP BY source, raw_category),
cn AS (SELECT n.news_id, n.source, l.category_id, n.pub_ts,
              CAST(timezone('UTC', n.pub_ts) AS DATE) AS day, r.source_ord
       FROM news n JOIN reg r ON n.source = r.source
       JOIN live l ON n.source = l.source AND n.raw_category = l.raw_category)
SELECT category_id, source, day, CAST(count(*) AS BIGINT) AS n FROM cn GROUP BY ALL
