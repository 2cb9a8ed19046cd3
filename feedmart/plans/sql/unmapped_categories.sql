-- Raw names of registered sources that reach no live category, with the reason.
WITH used AS (
  SELECT n.source, n.raw_category, count(*) AS news_count, max(n.pub_ts) AS last_pub_ts
  FROM news n WHERE n.source IN (SELECT source FROM feed_sources WHERE source <> '')
  GROUP BY n.source, n.raw_category),
pairs AS (
  SELECT m.source, m.raw_category,
         bool_or(m.category_id IS NOT NULL AND c.category_id IS NOT NULL) AS live,
         bool_or(m.category_id IS NOT NULL) AS has_id
  FROM category_map m LEFT JOIN news_categories c ON m.category_id = c.category_id
  GROUP BY m.source, m.raw_category)
SELECT u.source, u.raw_category,
       CASE WHEN p.source IS NULL THEN 'no_map_row'
            WHEN NOT p.has_id THEN 'null_category' ELSE 'retired_category' END AS reason,
       CAST(u.news_count AS BIGINT) AS news_count, u.last_pub_ts
FROM used u LEFT JOIN pairs p ON u.source = p.source AND u.raw_category = p.raw_category
WHERE p.live IS NULL OR NOT p.live
