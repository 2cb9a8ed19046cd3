-- Broken rules of the news and category-map tables, one row per (table, row, rule).
SELECT DISTINCT * FROM (
  SELECT 'news' AS table_name, news_id AS row_id, 'null' AS rule FROM news
  WHERE source IS NULL OR file_id IS NULL OR raw_category IS NULL OR title IS NULL OR link IS NULL OR pub_ts IS NULL
  UNION ALL
  SELECT 'news', news_id, 'length' FROM news
  WHERE length(raw_category) > 50 OR length(title) > 500 OR length(link) > 300
  UNION ALL
  SELECT 'news', news_id, 'duplicate_key' FROM news GROUP BY news_id HAVING count(*) > 1
  UNION ALL
  SELECT 'news', news_id, 'orphan_file' FROM news
  WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM feed_files)
  UNION ALL
  SELECT 'category_map', map_id, 'length' FROM category_map WHERE length(raw_category) > 50
  UNION ALL
  SELECT 'category_map', m.map_id, 'duplicate_name' FROM category_map m
  WHERE (SELECT count(*) FROM category_map o WHERE o.source = m.source AND o.raw_category = m.raw_category) > 1
  UNION ALL
  SELECT 'category_map', map_id, 'orphan_category' FROM category_map
  WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM news_categories))
